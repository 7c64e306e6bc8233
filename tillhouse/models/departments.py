"""Department classification from product name tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import checkpoint_and_measure

# Smoothing pseudo-count: the number of word occurrences that weigh as much as the department size prior.
_PRIOR_COUNT = 4.0
_FIXED_POINT_SCALE = 1_000_000


def _tokenize(name: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(name), lit(r"[\p{L}\p{N}]+"), 0))


def _to_fixed_point(log_odds: Column) -> Column:
    """Convert to fixed point so sums are order-independent and identical names get identical predictions."""
    return F.round(log_odds * _FIXED_POINT_SCALE).cast("bigint").alias("points")


def predict_departments(products: DataFrame, labelled_products: DataFrame) -> DataFrame:
    """Add ``predicted_department`` using naive Bayes trained on the names of ``labelled_products``.

    The model is a table of weights per word and department that is joined, never collected. With
    this smoothing an unseen pair contributes exactly zero, so only the largest department and those
    that share a word with the name need to be scored.
    """
    name = col("product_name")
    training_data = labelled_products.filter((name != "") & (col("department") != ""))
    department_sizes, metrics = checkpoint_and_measure(
        training_data.groupBy("department").agg(count("*").alias("size")),
        total=F.sum("size"),
        most=F.max("size"),
        largest=F.max(struct("size", "department"))["department"],
    )
    if not metrics["total"]:
        return products.withColumn("predicted_department", lit(None).cast("string"))

    word_counts = (
        training_data.withColumn("word", explode(_tokenize(name)))
        .groupBy("word", "department")
        .count()
    )
    pseudo_count = _PRIOR_COUNT * col("size") / metrics["total"]
    word_weights = lookup_join(word_counts, department_sizes, "department").select(
        "word",
        "department",
        "size",
        _to_fixed_point(log1p(col("count") / pseudo_count)),
    )
    names = products.filter(name.isNotNull()).select(name).distinct()
    word_matches = lookup_join(
        names.withColumn("word", explode(_tokenize(name))),
        word_weights,
        "word",
        "inner",
    )
    fallback = names.withColumns(
        {
            "department": lit(metrics["largest"]),
            "size": lit(metrics["most"]),
            "points": lit(0),
        }
    )
    scores = (
        union_by_name([word_matches, fallback])
        .groupBy("product_name", "department", "size")
        .agg((F.sum("points") + _to_fixed_point(log("size"))).alias("score"))
    )
    predictions = top_n_per_group(
        scores, ["product_name"], [desc("score"), "department"], 1
    )
    return lookup_join(
        products,
        predictions.select(name, col("department").alias("predicted_department")),
        "product_name",
    )
