"""Read a table's landed files in a single pass that provides everything a load or preview needs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tillhouse.plans import curate
from tillhouse.plans.curate import ParentKeys, ScreenedBatch
from tillhouse.runtime.scratch import materialize_and_measure
from tillhouse.sources.headers import ACCEPTED
from tillhouse.sources.landed import LandedFiles, data_rows, get_file_statuses
from tillhouse.spec import TableSpec


@dataclass(frozen=True)
class FileScan:
    """The status of each of a table's ``files``, and their rows tagged with rule validation results."""

    files: DataFrame
    files_read: int
    files_refused: int
    batch: ScreenedBatch

    def checked_against(self, parent_keys: ParentKeys) -> ScreenedBatch:
        """Check foreign keys against ``parent_keys`` and return the batch with its orphaned rows also tagged."""
        return self.batch.check_parents(
            curate.prune_parent_keys(parent_keys, self.batch.accepted())
        )


def scan_files(files: LandedFiles, spec: TableSpec) -> FileScan:
    """Parse, cast and validate a table's files. This depends on no other table, so it can run before parents load.

    The rows are materialized once as Parquet, so later steps read only the columns they need.
    """
    is_data = col("record_no") > 0
    is_accepted = col("status") == ACCEPTED
    tagged, metrics = materialize_and_measure(
        curate.tag(spec, files.scan(spec), parents={}),
        files_read=count_if(~is_data & is_accepted),
        files_refused=count_if(~is_data & ~is_accepted),
        rows_read=count_if(is_data),
        rows_faulty=count_if(is_data & col("cause").isNotNull()),
    )
    batch = ScreenedBatch(
        spec, data_rows(tagged), metrics["rows_read"], metrics["rows_faulty"]
    )
    return FileScan(
        get_file_statuses(tagged),
        metrics["files_read"],
        metrics["files_refused"],
        batch,
    )
