"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.runtime import folders

_SCOPE_KEY = "tillhouse.scratch.scope"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _create_temp_folder(spark, tempfile.gettempdir(), "tillhouse")
    if not active_dir:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope``, or else the application, exits."""
    if scope_path := spark.sparkContext.getLocalProperty(_SCOPE_KEY):
        return folders.ManagedFolder(spark, scope_path, label).path
    return _create_temp_folder(spark, get_checkpoint_root(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block by this thread and its helper threads."""
    sc = spark.sparkContext
    folder = folders.ManagedFolder(spark, get_checkpoint_root(spark), "scope")
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    sc.setLocalProperty(_SCOPE_KEY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_KEY, outer_scope)
        folder.remove()


def _create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = folders.ManagedFolder(spark, parent, label)
    folder.remove_at_exit()
    return folder.path


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation and truncate the lineage."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect the named metrics in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return checkpoint_dataframe(observed_df), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet to a shared scratch folder and read them back.

    Unlike a checkpoint, Parquet gives the planner accurate size statistics. This matters for rows
    parsed from files: their size cannot be estimated, so a join might wrongly broadcast them.
    """
    path = folders.join(create_scratch_folder(rows.sparkSession, "table"), "rows")
    rows.write.parquet(path)
    return folders.read_parquet(rows.sparkSession, path, rows.schema)


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also collect the named metrics in the same pass."""
    return write_and_measure(
        rows,
        folders.join(create_scratch_folder(rows.sparkSession, "table"), "rows"),
        **metrics,
    )


def write_and_measure(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_and_measure``, but write to ``path``, which must not exist yet."""
    observed_df, observation = observe(rows, **metrics)
    observed_df.write.parquet(path)
    return folders.read_parquet(rows.sparkSession, path, rows.schema), observation.get


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named metrics to ``rows``. Call directly before the action so retries are not double-counted."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), observation
