"""Exact column profiling and distribution comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    length,
    lit,
    stack,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField

from tillhouse.functions.numbers import nan_to_null
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_exclusive_running_total


def _to_typed_slots(field: StructField) -> list[Column]:
    """Return a column's name and its value in one of three typed slots, so large integers stay exact."""
    value = col(field.name)
    long_value = double_value = string_value = lit(None)
    if isinstance(field.dataType, IntegralType):
        long_value = value
    elif isinstance(field.dataType, NumericType):
        double_value = nan_to_null(value)
    else:
        string_value = value
    return [
        lit(field.name),
        long_value.cast("bigint"),
        double_value.cast("double"),
        string_value.cast("string"),
    ]


def profile_columns(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute null and distinct counts, top frequency and min/max per group and column, in one scan."""
    slots = [slot for name in columns for slot in _to_typed_slots(df.schema[name])]
    unpivot_expr = stack(lit(len(columns)), *slots).alias(
        "column_name", "whole", "real", "text"
    )
    frequencies = (
        df.select(*group_cols, unpivot_expr)
        .groupBy(*group_cols, "column_name", "whole", "real", "text")
        .count()
    )
    numeric_value = coalesce(col("whole").cast("double"), "real")
    has_value = numeric_value.isNotNull() | col("text").isNotNull()
    return frequencies.groupBy(*group_cols, "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(has_value, 0).otherwise(col("count"))).alias("null_count"),
        count_if(has_value).alias("distinct_count"),
        F.max(when(has_value, col("count")).otherwise(0)).alias("top_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.max(length("text")).alias("max_length"),
    )


def compute_ks_distance(
    samples: DataFrame, baseline: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each group of ``samples`` and ``baseline``.

    Returns the group with ``size``, ``mean``, ``baseline_mean`` and ``gap``. The two empirical
    CDFs are furthest apart at one of the group's own values or just below it, so the baseline
    is ranked once for all groups and is never replicated per group.
    """
    baseline_size, baseline_mean = baseline.agg(count("*"), avg(value_col)).first()
    value_counts = samples.groupBy(group_col, value_col).agg(count("*").alias("at"))
    # The list collected for each value has at most one entry per group.
    points = (
        union_by_name(
            [
                value_counts.select(value_col, struct(group_col, "at").alias("sample")),
                baseline.select(value_col, lit(True).alias("in_baseline")),
            ]
        )
        .groupBy(value_col)
        .agg(
            count("in_baseline").alias("baseline_at"),
            collect_list("sample").alias("samples"),
        )
    )
    ranked_df = with_exclusive_running_total(
        points, [], [value_col], "baseline_at", "baseline_below"
    )
    ranked_df = ranked_df.select(
        value_col, "baseline_at", "baseline_below", inline("samples")
    )
    ranked_df = with_exclusive_running_total(
        ranked_df, [group_col], [value_col], "at", "below"
    )
    group_sizes = value_counts.groupBy(group_col).agg(F.sum("at").alias("size"))

    def compute_cdf_gap(sample_count: Column, baseline_count: Column) -> Column:
        return F.abs(
            sample_count / col("size") - try_divide(baseline_count, lit(baseline_size))
        )

    gap_below_value = compute_cdf_gap(col("below"), col("baseline_below"))
    gap_at_value = compute_cdf_gap(
        col("below") + col("at"), col("baseline_below") + col("baseline_at")
    )
    return (
        lookup_join(ranked_df, group_sizes, group_col)
        .groupBy(group_col, "size")
        .agg(
            (F.sum(col(value_col) * col("at")) / col("size")).alias("mean"),
            lit(baseline_mean).cast("double").alias("baseline_mean"),
            F.max(greatest(gap_below_value, gap_at_value)).alias("gap"),
        )
    )
