"""Customer segmentation by share of purchases per department."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_exclusive_running_total
from tillhouse.runtime.scratch import checkpoint_and_measure, checkpoint_dataframe
from tillhouse.runtime.tasks import run_concurrently

log = logging.getLogger(__name__)

_NUM_INITS = 3
# K-means converges when no centroid moves this far. The iteration limit only guards against non-convergence.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 300


def segment_by_department(
    items: DataFrame, products: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Return each customer's ``segment`` and the ``squared_distance`` from their profile to its centroid.

    A profile is the customer's share of items per department, with unknown products grouped under null.
    It is passed to k-means as a sparse vector with one dimension per department, regardless of cardinality.
    """
    enriched_items = lookup_join(
        items, products.select("product_id", "department"), "product_id"
    )
    counts = checkpoint_dataframe(
        enriched_items.groupBy("user_id", "department").count()
    )
    departments = counts.select("department", lit(1).alias("one")).distinct()
    indexed = with_exclusive_running_total(
        departments, [], ["department"], "one", "axis"
    )
    department_index, metrics = checkpoint_and_measure(indexed, size=count("*"))
    users = (
        lookup_join(counts, department_index, "department")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("item_count"),
            sort_array(collect_list(struct("axis", "count"))).alias("profile"),
        )
    )
    shares = transform(
        "profile",
        lambda entry: entry.withField("share", entry["count"] / col("item_count")),
    )
    users = _fit_kmeans(
        users.withColumn("profile", shares), metrics["size"], num_segments, seed
    )

    profile_entries = users.select(
        "user_id", "item_count", "segment", inline("profile")
    )
    share_sums = profile_entries.groupBy("segment", "axis").agg(
        F.sum("share").alias("total")
    )
    totals = lookup_join(share_sums, users.groupBy("segment").count(), "segment")
    means = checkpoint_dataframe(
        totals.select("segment", "axis", (col("total") / col("count")).alias("mean"))
    )
    centroids = lookup_join(
        means,
        means.groupBy("segment").agg(F.sum(col("mean") ** 2).alias("norm")),
        "segment",
    )
    # |p - m|^2 = |m|^2 + sum of p (p - 2m), so the sum only needs the non-zero entries of p.
    squared_distance = F.max("norm") + F.sum(
        col("share") * (col("share") - 2 * col("mean"))
    )
    return (
        lookup_join(profile_entries, centroids, ["segment", "axis"])
        .groupBy("user_id", "item_count", "segment")
        .agg(greatest(squared_distance, lit(0.0)).alias("squared_distance"))
    )


def _to_sparse_vector(size: int) -> Column:
    """Convert the profile to a sparse vector. A JSON round trip is the only way to do so without a Python UDF."""
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": col("profile.axis"),
        "values": col("profile.share"),
    }
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def _fit_kmeans(
    users: DataFrame, num_departments: int, num_segments: int, seed: int
) -> DataFrame:
    """Assign segments using the lowest-cost of several runs, since k-means often converges to a poor local optimum."""
    if num_departments < 2 or num_segments < 2:
        return users.withColumn("segment", lit(0))
    features = checkpoint_dataframe(
        users.withColumn("features", _to_sparse_vector(num_departments))
    )
    make_kmeans = partial(
        KMeans,
        k=num_segments,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        predictionCol="segment",
    )
    models = run_concurrently(
        features.sparkSession,
        *(partial(make_kmeans(seed=seed + i).fit, features) for i in range(_NUM_INITS))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning("The segments had not settled after %d iterations", _MAX_ITERATIONS)
    return best_model.transform(features).drop("features")
