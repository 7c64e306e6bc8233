"""Mix sources to target weights by systematic sampling (Madow, 1949), using built-in Spark functions.

Sizes are word counts. Neither a source's documents nor the sources themselves are ever collected
into a single partition: all running totals are computed over evenly sized slices.
"""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.columns import word_count
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_exclusive_running_total
from tillhouse.runtime.scratch import checkpoint_and_measure, materialize

# Expected copy counts are summed as decimals so that results do not depend on summation order.
_COPIES_TYPE = "decimal(15,10)"
_IDENTITY_COLUMNS = ["doc_id", "source", "content"]


@dataclass(frozen=True)
class MixConfig:
    """Target size and source weights for a data mix.

    ``weights`` maps sources to weights; omitted sources get 0. A sequence of weights is instead
    assigned round-robin to the sources in code point order, nulls last. The target size is ``share``
    times the corpus word count. Each source is capped at ``most_copies`` times its own word count,
    and any shortfall is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    most_copies: int = 2
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row go into the mix.

    Returns one row per input row, with ``doc_id``, ``size``, ``source_size``, the source's ``target``,
    ``taken``, ``source`` and ``copies``.

    A document's expected copy count is its source's target divided by the source's size. These are
    accumulated within each source from a seeded offset, and each integer crossed yields one copy.
    Documents are sorted by size, so a source misses its target by less than its largest document.

    A null source is treated as its own source, and a null text has size 0. Ties in size are broken by
    hash. Rows with the same id, source and text are sampled as a unit and get the same copy count.
    Empty input returns no rows, and other columns are ignored.
    """
    row_plan = _sample_copy_counts(docs, config).withColumn(
        "repeat", explode(sequence(lit(1), "repeats"))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return row_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``plan_mix`` specifies, with all columns unchanged."""
    copy_counts = (
        _sample_copy_counts(docs, config)
        .filter(col("copies") > 0)
        .select(*_IDENTITY_COLUMNS, "copies")
    )
    rows = docs.select(
        "doc_id", "source", xxhash64("text").alias("content"), struct("*").alias("row")
    )
    replicated = lookup_join(rows, copy_counts, _IDENTITY_COLUMNS, "inner").select(
        "row", explode(sequence(lit(1), "copies"))
    )
    return replicated.select("row.*")


def compute_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``source`` and ``source_size`` with its ``target`` word count, allocated by water-filling.

    Redistributing until no source exceeds its limit converges to a single level of words per unit
    of weight. Sources saturate in order of limit / weight. For any source, assuming all earlier ones
    are saturated gives a lower bound on that level, and the largest of these bounds is exact.
    """
    limit = when(col("weight") > 0, col("source_size") * config.most_copies).otherwise(
        0
    )
    weighted = _with_weights(sources, config.weights).withColumn("limit", limit)
    weighted = weighted.withColumn("full_at", try_divide("limit", "weight"))
    for value_col in ("limit", "weight"):
        weighted = with_exclusive_running_total(
            weighted, [], ["full_at", "source"], value_col, f"{value_col}_before"
        )
    weighted, totals = checkpoint_and_measure(
        weighted, words=F.sum("source_size"), weight=F.sum("weight")
    )
    remaining_words = config.share * (totals["words"] or 0) - col("limit_before")
    remaining_weight = greatest(lit(totals["weight"]) - col("weight_before"), "weight")
    level = (
        weighted.filter(col("weight") > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    return weighted.select(
        "source", "source_size", least("limit", level * col("weight")).alias("target")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    flagged = sources.withColumns({"unnamed": col("source").isNull(), "one": lit(1)})
    indexed = with_exclusive_running_total(
        flagged, [], ["unnamed", "source"], "one", "place"
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("place") % len(weights)).cast("int"),
    )
    return indexed.select(*sources.columns, weight.alias("weight"))


def _sample_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_sizes = docs.select(
        "doc_id",
        "source",
        xxhash64("text").alias("content"),
        word_count("text").alias("size"),
    )
    grouped = doc_sizes.groupBy(*_IDENTITY_COLUMNS, "size")
    units = materialize(
        grouped.agg(count("*").alias("repeats"), F.sum("size").alias("words"))
    )
    targets = compute_targets(
        units.groupBy("source").agg(F.sum("words").alias("source_size")), config
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _COPIES_TYPE
    )
    units = lookup_join(units, targets, "source").withColumns(
        {
            "expected": expected_copies,
            "lot": xxhash64(lit(config.seed), *_IDENTITY_COLUMNS),
        }
    )
    cumulative = with_exclusive_running_total(
        units, ["source"], ["words", "lot", "doc_id", "content"], "expected", "before"
    )
    start = col("before") + lit(random.Random(config.seed).random()).cast(_COPIES_TYPE)
    return cumulative.withColumn(
        "copies", (floor(start + col("expected")) - floor(start)).cast("long")
    )
