"""Helpers for running corpus job steps with bounded memory and disk usage."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import folders
from tillhouse.runtime.scratch import create_scratch_folder, scratch_scope
from tillhouse.sinks.writers import export_parquet

_STEP_SETTINGS = {
    # Without this, shuffle files stay on disk until a later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker needs several times its batch size in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialize_step(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame in a scratch folder, using temporary config overrides that do not affect results."""
    spark = df.sparkSession
    previous_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        return export_parquet(
            df, folders.join(folder or create_scratch_folder(spark, "step"), "rows")
        )
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def run_steps(spark: SparkSession, pipeline: Callable[[], DataFrame]) -> DataFrame:
    """Run ``pipeline``, materialize its result and delete its intermediate tables."""
    folder = create_scratch_folder(spark, "outcome")
    with scratch_scope(spark):
        return materialize_step(pipeline(), folder)
