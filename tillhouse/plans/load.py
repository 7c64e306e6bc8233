"""Load landed files into the curated tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.times import as_utc, timestamp_literal
from tillhouse.operators.frames import union_by_name
from tillhouse.plans import curate
from tillhouse.plans.curate import ScreenedBatch
from tillhouse.plans.lake import TableContents, Lake
from tillhouse.plans.scan import FileScan, scan_files
from tillhouse.plans.stages import stage
from tillhouse.retail import TABLES
from tillhouse.runtime.tasks import in_background
from tillhouse.sources.headers import ACCEPTED
from tillhouse.sources.landed import FILE_ORDER_COLUMNS, LandedFiles
from tillhouse.spec import TableSpec, with_time_formats

log = logging.getLogger(__name__)

BeforeMergeHook = Callable[[ScreenedBatch], None]
"""Called after a batch's rejects are quarantined. Raising aborts the load before the merge."""


@dataclass(frozen=True)
class TableLoadResult:
    """The result of loading one table. ``files`` holds the ``status`` of each input file."""

    spec: TableSpec
    files: DataFrame
    files_read: int
    files_refused: int
    rows_read: int
    rows_rejected: int
    rows_written: int

    @property
    def counts(self) -> dict[str, int]:
        """The file and row counts by name. Rows neither rejected nor written were duplicates."""
        return {
            name: value for name, value in vars(self).items() if isinstance(value, int)
        }


def load_tables(
    lake: Lake,
    files: LandedFiles,
    run_time: datetime,
    specs: Sequence[TableSpec] = TABLES,
    load_id: str | None = None,
    before_merge: BeforeMergeHook | None = None,
) -> list[TableLoadResult]:
    """Load each table's files as one batch, in the order of ``specs``, which must list parent tables first.

    All files are scanned concurrently in the background, but tables are written sequentially.
    The first failure raises ``StageError``; rejected files are recorded and do not fail the load.
    Pass a ``load_id`` to make quarantine writes idempotent, like the table writes.
    """
    results = []
    with in_background(
        lake.spark, *(partial(scan_files, files, spec) for spec in specs)
    ) as scan_futures:
        for spec, future in zip(specs, scan_futures):
            with stage(spec.name):
                results.append(
                    _load_scanned_table(
                        lake, future.result(), run_time, load_id, before_merge
                    )
                )
            log.info("Loaded %s: %s", spec.name, results[-1].counts)
    return results


def _load_scanned_table(
    lake: Lake,
    scan: FileScan,
    run_time: datetime,
    load_id: str | None,
    before_merge: BeforeMergeHook | None,
) -> TableLoadResult:
    spec = scan.batch.spec
    batch = scan.checked_against(curate.read_parent_keys(lake, spec))

    def record_rejected_files() -> None:
        if scan.files_refused:
            log.warning(
                "Refused %d files of %s; their causes are in the quarantine",
                scan.files_refused,
                spec.name,
            )
            lake.quarantine.note_refused(
                spec, scan.files.filter(col("status") != ACCEPTED), run_time, load_id
            )

    with in_background(
        lake.spark,
        partial(batch.quarantine, lake, run_time, load_id),
        record_rejected_files,
    ) as futures:

        def await_quarantine() -> None:
            for future in futures:
                future.result()
            if before_merge:
                before_merge(batch)

        rows_written = lake.table(spec).merge(
            batch.latest(FILE_ORDER_COLUMNS, timestamp_literal(run_time)),
            await_quarantine,
        )
    lake.publish(spec)
    rows_rejected = futures[0].result()
    return TableLoadResult(
        spec,
        scan.files,
        scan.files_read,
        scan.files_refused,
        batch.rows_read,
        rows_rejected,
        rows_written,
    )


def build_load_report(lake: Lake, results: Sequence[TableLoadResult]) -> DataFrame:
    """Return one row per load result, with its counts and the table's current row count."""
    return union_by_name(
        lake.published(result.spec).select(
            lit(result.spec.name).alias("table_name"),
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in result.counts.items()
            ),
            F.count("*").alias("table_rows"),
        )
        for result in results
    )


def load_folder(
    spark: SparkSession,
    database: str,
    raw_folder: str,
    table_folder: str,
    quarantine_folder: str,
    run_time: datetime | None = None,
    *,
    listing: DataFrame | None = None,
    baselines: TableContents | None = None,
    before_merge: BeforeMergeHook | None = None,
    time_formats: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Load all three tables from ``raw_folder/<table>/`` and return the report from ``build_load_report``.

    Pass a ``listing`` of ``file_path`` (relative to the folder), ``modified_at`` and ``size_bytes``,
    such as a storage inventory, to avoid listing the folder. Tables that do not exist yet start
    from their ``baselines``, or empty. ``time_formats`` lists additional formats by table name.
    """
    lake = Lake(spark, database, table_folder, quarantine_folder, baselines or {})
    if listing is None:
        files = LandedFiles.in_folder(spark, raw_folder, prefix="")
    else:
        files = LandedFiles(listing, raw_folder, prefix="")
    specs = with_time_formats(TABLES, time_formats or {})
    return build_load_report(
        lake,
        load_tables(lake, files, as_utc(run_time), specs, before_merge=before_merge),
    )
