"""Fixed timestamps and isolated lake helpers shared by the built-in jobs."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from tillhouse.operators.integrity import get_known_keys
from tillhouse.plans.curate import ParentKeys
from tillhouse.plans.lake import Lake
from tillhouse.runtime import folders
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.file_tasks import write_files
from tillhouse.sources.landed import LandedFiles
from tillhouse.spec import TableSpec

LOAD_TIME = datetime(2025, 7, 2, tzinfo=UTC)
"""When the pending data is loaded."""

SNAPSHOT_TIME = datetime(2025, 4, 2, tzinfo=UTC)
"""When the stored tables, the quarantine and the storage listings were captured."""


def create_isolated_lake(data: Dataset, *baseline_specs: TableSpec) -> Lake:
    """Create a lake with its own database, using the given tables' stored data as their baseline."""
    baselines = {spec: data.stored(spec) for spec in baseline_specs}
    return Lake.under(
        data.spark,
        create_scratch_folder(data.spark, "lake"),
        f"shop_{uuid4().hex}",
        baselines,
    )


def create_materialized_lake(data: Dataset, *specs: TableSpec) -> Lake:
    """Create a lake and copy the given stored tables into it as partitioned folders."""
    lake = create_isolated_lake(data)
    lake.copy_in({spec: data.stored(spec) for spec in specs})
    return lake


def create_landing_folder(data: Dataset) -> LandedFiles:
    """Write the dataset's ``landed_files`` rows as files in a new landing folder."""
    root = create_scratch_folder(data.spark, "landing")
    return LandedFiles(write_files(data.table("landed_files"), root), root)


def new_results_path(spark: SparkSession, name: str) -> str:
    """Return an export path for a job's result. The path does not exist yet."""
    return folders.join(create_scratch_folder(spark, "results"), name)


def get_all_parent_keys(data: Dataset, spec: TableSpec) -> ParentKeys:
    """Return a table's parent keys from both the stored parent tables and their valid feed lines."""
    return {
        fk: get_known_keys(
            fk.column, data.stored(parent), parent.valid(data.feed(parent))
        )
        for fk, parent in spec.foreign_keys.items()
    }
