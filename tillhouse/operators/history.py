"""Row version history across batches, as a type 2 slowly changing dimension (SCD2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
)


def build_version_history(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build SCD2 history from existing rows and batch updates, adding a version when ``tracked_columns`` change.

    ``updates`` has at most one row per key and ``batch_no``, so the number of batches bounds the size
    of each key's window. A version is valid from ``from_batch`` (null for the existing row) until
    ``to_batch`` (null while it ``is_current``).
    """
    timeline = existing.select(
        *keys, *tracked_columns, lit(None).cast("int").alias("from_batch")
    ).unionByName(
        updates.select(*keys, *tracked_columns, col("batch_no").alias("from_batch"))
    )
    key_window = Window.partitionBy(*keys).orderBy(asc_nulls_first("from_batch"))
    tracked_values = struct(*tracked_columns)
    return (
        timeline.withColumn(
            "_changed", ~tracked_values.eqNullSafe(lag(tracked_values).over(key_window))
        )
        .filter("_changed")
        .select(
            *keys,
            row_number().over(key_window).alias("version_no"),
            *tracked_columns,
            "from_batch",
            lead("from_batch").over(key_window).alias("to_batch"),
        )
        .withColumn("is_current", col("to_batch").isNull())
    )
