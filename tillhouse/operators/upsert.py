"""Upsert and change detection as plain DataFrame operations.

Merge keys are assumed to be non-null. A source that was just deduplicated is joined without another shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.text import concat_matching_names


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite matched rows entirely, including with nulls; insert new rows; keep the rest.

    Both sides must have the same columns and unique keys. ``merge_action`` records each row's outcome.
    """
    values = struct(*(name for name in target.columns if name not in keys))
    old, new = col("_old"), col("_new")
    action = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return (
        target.select(*keys, values.alias("_old"))
        .join(source.select(*keys, values.alias("_new")), list(keys), "full")
        .select(*keys, coalesce(new, old).alias("_row"), action.alias("merge_action"))
        .select(*keys, "_row.*", "merge_action")
    )


def with_stored_row(
    source: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the struct ``stored``: the given ``columns`` of the matching target row, or null for a new key."""
    return source.join(
        target.select(*keys, struct(*columns).alias("stored")), list(keys), "left"
    )


def filter_newer_than_stored(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the source rows that are new, or whose ``version_cols`` exceed the target row's."""
    is_newer = col("stored").isNull() | (struct(*version_cols) > col("stored"))
    return (
        with_stored_row(source, target, keys, version_cols)
        .filter(is_newer)
        .drop("stored")
    )


def preview_changes(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add the ``stored`` values, ``changed_columns`` and ``change_type`` to each source row."""
    stored = col("stored")
    changed_columns = concat_matching_names(
        {name: ~col(name).eqNullSafe(stored[name]) for name in compare_cols}
    )
    change_type = (
        when(stored.isNull(), "insert")
        .when(col("changed_columns").isNotNull(), "update")
        .otherwise("unchanged")
    )
    return (
        with_stored_row(source, target, keys, compare_cols)
        .withColumn("changed_columns", when(stored.isNotNull(), changed_columns))
        .withColumn("change_type", change_type)
    )


def count_partition_changes(
    source: DataFrame, target: DataFrame, keys: Sequence[str], partition_col: str
) -> DataFrame:
    """Count the keys that a merge inserts, updates in place, moves in and moves out, per partition."""
    new = col(partition_col)
    old = col("stored")[partition_col]

    def make_change(partition_value, kind):
        return struct(partition_value.alias(partition_col), lit(kind).alias("kind"))

    changes = (
        when(col("stored").isNull(), array(make_change(new, "inserted")))
        .when(new.eqNullSafe(old), array(make_change(new, "updated_in_place")))
        .otherwise(array(make_change(new, "moved_in"), make_change(old, "moved_out")))
    )
    change_kinds = ("inserted", "updated_in_place", "moved_in", "moved_out")
    return (
        with_stored_row(source, target, keys, [partition_col])
        .select(inline(changes))
        .groupBy(partition_col)
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in change_kinds))
    )
