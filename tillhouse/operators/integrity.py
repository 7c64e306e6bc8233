"""Foreign key checks: one join per parent, which tags rows instead of splitting them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, when

from tillhouse.operators.joins import lookup_join

RULE_CAUSE = "rule"
BEFORE_ANY_BATCH = -(2**31)


@dataclass(frozen=True)
class ForeignKey:
    """A ``column`` that references the same-named column of a parent table. Orphans are tagged with ``cause``."""

    column: str
    cause: str


def get_known_keys(
    key: str, stored_df: DataFrame, incoming_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per parent key with ``known_from``, the first ``batch_no`` that may reference it.

    Stored keys are unique and valid for every batch; ``incoming_df`` holds valid rows not yet merged.
    """
    stored_keys = stored_df.select(key, lit(BEFORE_ANY_BATCH).alias("known_from"))
    if incoming_df is None:
        return stored_keys
    incoming_keys = incoming_df.select(key, col("batch_no").alias("known_from"))
    return (
        stored_keys.unionByName(incoming_keys)
        .groupBy(key)
        .agg(F.min("known_from").alias("known_from"))
    )


def parent_is_missing(batch_col: str | None = None) -> Column:
    """Check whether the parent of a row joined to ``get_known_keys`` is unknown or arrives in a later batch."""
    is_unknown = col("known_from").isNull()
    return (
        is_unknown | (col("known_from") > col(batch_col)) if batch_col else is_unknown
    )


def tag_reject_causes(
    df: DataFrame, parents: Mapping[ForeignKey, DataFrame], batch_col: str | None = None
) -> DataFrame:
    """Add the reject ``cause`` to a DataFrame that has ``failed_rules``; it is null for valid rows.

    Rule failures take precedence, then missing parents in the given order, so a row with several
    violations is rejected once. ``parents`` maps each foreign key to its ``get_known_keys`` result.
    """
    df = df.withColumn("cause", when(col("failed_rules").isNotNull(), RULE_CAUSE))
    for key, parent_keys in parents.items():
        cause = coalesce("cause", when(parent_is_missing(batch_col), key.cause))
        df = (
            lookup_join(df, parent_keys, key.column)
            .withColumn("cause", cause)
            .drop("known_from")
        )
    return df


def accepted(tagged_df: DataFrame) -> DataFrame:
    """Return the rows from ``tag_reject_causes`` that have no reject cause."""
    return tagged_df.filter(col("cause").isNull()).drop("cause", "failed_rules")


def rejected(tagged_df: DataFrame, dedup_cols: Sequence[str]) -> DataFrame:
    """Return all rule failures from ``tag_reject_causes``, plus its orphans deduplicated on ``dedup_cols``.

    Each rule failure gets a unique ID to survive deduplication, so one pass handles both kinds.
    ``tagged_df`` must be checkpointed so that a retried task generates the same IDs.
    """
    failure_id = when(col("cause") == RULE_CAUSE, monotonically_increasing_id())
    rejected_df = tagged_df.filter(col("cause").isNotNull()).withColumn(
        "_copy", failure_id
    )
    return rejected_df.dropDuplicates([*dedup_cols, "_copy"]).drop("_copy")
