"""Order-dependent calculations over groups of any size.

A window sends a whole group to one task. These operators instead range-partition the rows evenly,
compute within each partition, and pass just one row per partition across each boundary.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from tillhouse.runtime.scratch import checkpoint_dataframe


def _range_partition(
    df: DataFrame, order_cols: Sequence[str], num_partitions: int | None
) -> DataFrame:
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order_cols)
        if num_partitions
        else df.repartitionByRange(*order_cols)
    )
    # Range boundaries come from sampling, so checkpoint to keep them stable when the result is reused.
    return checkpoint_dataframe(
        partitioned_df.withColumn("_slice", spark_partition_id())
    )


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the struct ``previous``: the preceding row in the group, or null for a group's first row.

    ``order_cols`` must uniquely identify a row within its group. Spark sizes the partitions unless
    ``num_partitions`` is given.
    """
    partitioned_df = _range_partition(df, [*group_cols, *order_cols], num_partitions)
    value_cols = [name for name in df.columns if name not in (*group_cols, *order_cols)]
    row_struct = struct(*group_cols, *order_cols, *value_cols)
    boundary_rows = (
        partitioned_df.groupBy("_slice")
        .agg(array_distinct(array(F.min(row_struct), F.max(row_struct))).alias("ends"))
        .select("_slice", inline("ends"))
    )
    next_partition = lead("_slice").over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    overlap_rows = (
        boundary_rows.withColumn("_following", next_partition)
        .filter(col("_following") != col("_slice"))
        .select(
            *df.columns, col("_following").alias("_slice"), lit(True).alias("_borrowed")
        )
    )
    partition_window = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
    return (
        partitioned_df.withColumn("_borrowed", lit(False))
        .unionByName(overlap_rows)
        .withColumn(
            "previous", lag(struct(*order_cols, *value_cols)).over(partition_window)
        )
        .filter(~col("_borrowed"))
        .drop("_slice", "_borrowed")
    )


def with_exclusive_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    total_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``total_col``: the sum of ``value_col`` over the group's preceding rows, or 0.

    ``order_cols`` must uniquely identify a row within its group. If ``group_cols`` is empty, all
    rows form one group.
    """
    keyed_df = df.withColumn("_group", struct(lit(0), *group_cols))
    partitioned_df = _range_partition(
        keyed_df, [*group_cols, *order_cols], num_partitions
    )

    def sum_preceding(window):
        return coalesce(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    partition_offsets = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.sum(value_col).alias(value_col))
        .withColumn(
            "_carried", sum_preceding(Window.partitionBy("_group").orderBy("_slice"))
        )
        .drop(value_col)
    )
    local_totals = partitioned_df.withColumn(
        total_col,
        sum_preceding(Window.partitionBy("_group", "_slice").orderBy(*order_cols)),
    )
    return (
        local_totals.join(partition_offsets, ["_group", "_slice"])
        .withColumn(total_col, col(total_col) + col("_carried"))
        .drop("_group", "_slice", "_carried")
    )
