"""Deduplication and top-N selection per key. Map-side reduction keeps shuffles small for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, count_distinct, desc, struct

from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.joins import semi_join


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit within each task before the shuffle, so no task has to receive a whole group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest values in the ``order_by`` columns for each key."""
    return top_n_per_group(
        df, keys, [desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key, with the key's original row count in ``copies``."""
    non_key_values = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        any_value(non_key_values).alias("_row"), count("*").alias("copies")
    )
    return deduplicated.select(*keys, "_row.*", "copies")


def find_conflicting_versions(
    df: DataFrame, keys: Sequence[str], compare_columns: Sequence[str], line_column: str
) -> DataFrame:
    """Return the keys whose rows differ in ``compare_columns``, where deduplication would lose data.

    Rows with the same ``line_column`` value are duplicates and count once. A first pass over only the
    key and line columns finds keys with multiple lines, so that only those few rows are compared in full.
    """
    has_multiple_lines = (F.min(line_column) < F.max(line_column)).alias("several")
    duplicate_keys = df.groupBy(*keys).agg(has_multiple_lines).filter("several")
    versions = (
        semi_join(df, duplicate_keys, keys)
        .groupBy(*keys, *compare_columns)
        .agg(count_distinct(line_column).alias("_lines"))
    )
    # Wrap values in a struct so that min and max treat null as the lowest value instead of skipping it.
    conflict_flags = {
        name: F.min(struct(name)) != F.max(struct(name)) for name in compare_columns
    }
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("_lines").alias("line_count"),
            count("*").alias("version_count"),
            concat_matching_names(conflict_flags).alias("conflicting_columns"),
        )
        .filter(col("version_count") > 1)
    )
