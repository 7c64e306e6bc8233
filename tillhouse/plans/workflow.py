"""End-to-end workflow: load the raw zone, validate the tables, then archive the input files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import anti_join
from tillhouse.plans import archive, health
from tillhouse.plans.lake import Lake
from tillhouse.plans.load import TableLoadResult, load_tables
from tillhouse.plans.stages import StageError, stage
from tillhouse.retail import TABLES
from tillhouse.sources.file_tasks import with_file_sizes
from tillhouse.sources.headers import ACCEPTED
from tillhouse.sources.landed import LandedFiles
from tillhouse.spec import TableSpec

log = logging.getLogger(__name__)


@dataclass
class WorkflowReport:
    """Result of a workflow run. ``moves`` is None unless the run reached the archive stage."""

    files: LandedFiles
    loads: list[TableLoadResult] = field(default_factory=list)
    gate_passed: bool = False
    moves: DataFrame | None = None
    failure: StageError | None = None

    @property
    def gate_failed(self) -> bool:
        """Whether the run stopped because a table health check failed."""
        return bool(self.failure) and isinstance(
            self.failure.__cause__, health.UnhealthyTablesError
        )

    def raise_on_failure(self) -> None:
        """Raise the failed stage's error, if any."""
        if self.failure:
            raise self.failure

    def file_locations(self) -> DataFrame:
        """Return each landed file's final path and its size at that path."""
        paths_df = self.files.listing.select("file_path")
        if self.moves is None:
            paths_df = paths_df.withColumn("target_path", lit(None).cast("string"))
        else:
            paths_df = paths_df.join(
                self.moves.filter(col("error").isNull()), "file_path", "left"
            )
        locations_df = paths_df.select(
            "file_path",
            coalesce("target_path", "file_path").alias("final_path"),
            col("target_path").isNotNull().alias("archived"),
        )
        file_sizes_df = with_file_sizes(locations_df, self.files.root, "final_path")
        return file_sizes_df.withColumn("gate_passed", lit(self.gate_passed))


def run_workflow(
    lake: Lake,
    files: LandedFiles,
    run_time: datetime,
    specs: Sequence[TableSpec] = TABLES,
    max_age_hours: float = health.MAX_AGE_HOURS,
    refresh_catalog: bool = True,
    check_rows: bool = True,
    archive_prefix: str = archive.ARCHIVE_PREFIX,
) -> WorkflowReport:
    """Run the stages in order, stopping at the first failure, and return a report.

    Archiving runs last, so any earlier failure leaves the raw zone intact for a retry. Only files
    in the ``files`` snapshot are archived. Rejected files stay in place for their senders to correct.
    """
    if files.root is None or not files.prefix.strip("/"):
        raise ValueError("Archiving needs real files in a raw folder below the root")
    report = WorkflowReport(files)
    try:
        report.loads = load_tables(lake, files, run_time, specs)
        with stage("quality_gate"):
            lake_health = health.compute_lake_health(
                lake, run_time, max_age_hours, specs
            )
            health.require_passed(
                health.evaluate_quality_gate(lake_health, [spec.name for spec in specs])
            )
        if refresh_catalog:
            with stage("refresh_catalog"):
                for spec in specs:
                    lake.refresh(spec)
        if check_rows:
            with stage("row_check"):
                health.require_rows(
                    health.count_table_rows({s.name: lake.published(s) for s in specs})
                )
        report.gate_passed = True
        with stage("archive"):
            rejected_df = union_by_name(load.files for load in report.loads).filter(
                col("status") != ACCEPTED
            )
            raw_files_df = files.listing.filter(
                archive.is_file_under(col("file_path"), files.prefix)
            )
            to_archive_df = anti_join(raw_files_df, rejected_df, ["file_path"])
            report.moves = archive.archive_files(
                to_archive_df, files.root, run_time, archive_prefix
            )
            archive.require_moved(report.moves)
    except StageError as error:
        log.error("%s", error)
        report.failure = error
    return report
