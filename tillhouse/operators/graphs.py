"""Iterative graph algorithms implemented as joins and aggregations, with checkpoints between iterations."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import (
    checkpoint_and_measure,
    checkpoint_dataframe,
    materialize,
)
from tillhouse.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

_STEPS_PER_CHECKPOINT = 5
_ARROW_BATCHES_PER_CHUNK = 100
# Processing more links per task reduces the number of iterations.
_LINKS_PER_TASK = 1_000_000
# Each step shuffles one partial sum per task and target. Transitions are streamed, so tasks can be large.
_MOVES_PER_TASK = 4_000_000


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``node`` with its lowest reachable node as ``component``, and the component's ``size``.

    ``links`` has the integer columns ``a`` and ``b``. Each iteration contracts every node into the one
    with the minimum seeded hash in its neighbourhood, which shrinks the graph by a constant factor on
    average, so even a long chain needs only O(log n) iterations (Bögeholz, Brand and Todor,
    2020). The neighbourhood is the set of nodes reachable within one chunk of a task's links.
    """
    contractions = []
    while True:
        links = links.where(col("a") != col("b"))
        links = links.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
        links, metrics = checkpoint_and_measure(links, links=count("*"))
        if not metrics["links"]:
            break
        contraction = checkpoint_dataframe(
            links.coalesce(metrics["links"] // _LINKS_PER_TASK + 1)
            .withColumns(
                {
                    f"lot_{endpoint}": xxhash64(lit(len(contractions)), endpoint)
                    for endpoint in "ab"
                }
            )
            .mapInPandas(_contract_chunks, "node bigint, into bigint, lot bigint")
            .groupBy("node")
            .agg(min_by("into", "lot").alias("into"))
        )
        links = _relabel_nodes(
            _relabel_nodes(links, "a", contraction), "b", contraction
        )
        contractions.append(contraction)

    labelled = nodes.select("node", col("node").alias("label"))
    if contractions:
        roots = contractions.pop()
        for contraction in reversed(contractions):
            roots = _relabel_nodes(contraction, "into", roots)
        labelled = checkpoint_dataframe(_relabel_nodes(labelled, "label", roots))
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labelled, components, "label").drop("label")


def _contract_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the reachable node with the minimum hash (``lot``) within each bounded chunk of links."""
    for links in map(pd.concat, batched(batches, _ARROW_BATCHES_PER_CHUNK)):
        hashes = pd.concat([links.set_index("a").lot_a, links.set_index("b").lot_b])
        hashes = hashes[~hashes.index.duplicated()].sort_values()
        roots = _find_min_reachable(
            len(hashes),
            hashes.index.get_indexer(links.a),
            hashes.index.get_indexer(links.b),
        )
        yield pd.DataFrame(
            {
                "node": hashes.index,
                "into": hashes.index[roots],
                "lot": hashes.to_numpy()[roots],
            }
        )


def _find_min_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest node reachable from each 0-indexed node, given links between ``a[i]`` and ``b[i]``."""
    parent = np.arange(size)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _relabel_nodes(rows: DataFrame, column: str, contraction: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was contracted into, if any."""
    targets = contraction.select(
        col("node").alias(column), col("into").alias("_target")
    )
    return (
        lookup_join(rows, targets, column)
        .withColumn(column, coalesce("_target", column))
        .drop("_target")
    )


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its ``in_weight``, ``out_weight`` and PageRank ``score``.

    ``links`` has ``source``, ``target`` and a positive ``weight``. Dangling nodes (no outgoing links)
    always teleport. Iteration stops when a step's L1 change is at most ``tolerance`` times the total score.
    """
    links, link_metrics = checkpoint_and_measure(links, size=count("*"))
    endpoints = [
        nodes.select("node"),
        links.select(col("target").alias("node"), col("weight").alias("in_weight")),
        links.select(col("source").alias("node"), col("weight").alias("out_weight")),
    ]
    weights = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("in_weight", "out_weight")
    )
    num_salts = (floor(count("out_weight") / _LINKS_PER_TASK) + 1).alias("salts")
    nodes, node_metrics = checkpoint_and_measure(
        union_by_name(endpoints).groupBy("node").agg(*weights, num_salts),
        size=count("*"),
        dead_ends=count_if(col("out_weight") == 0),
    )
    if not node_metrics["size"]:
        return nodes.drop("salts").withColumn("score", lit(0.0))

    num_partitions = (
        link_metrics["size"] + node_metrics["size"]
    ) // _MOVES_PER_TASK + 1
    # Transitions never change, so partition and sort them once; each step then shuffles only scores.
    partitioned = _build_transitions(nodes, links, damping).repartition(
        max(num_partitions, 2), "source", "salt"
    )
    transitions = partitioned.sortWithinPartitions("source", "salt").persist()
    try:
        # Spark knows the partitioning and sort order of cached data only after it is materialized.
        transitions.count()
        scores = _run_power_iteration(
            transitions, nodes, node_metrics, damping, tolerance
        )
    finally:
        transitions.unpersist()
    return nodes.drop("salts").join(scores, "node")


def _build_transitions(nodes: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    """Compute each link's ``share`` of its source's score. Self-loops with a null share retain every node in each step."""
    sources = nodes.withColumnRenamed("node", "source")
    share = damping * col("weight") / col("out_weight")
    outgoing = lookup_join(links, sources, "source").select(
        "source", "target", "salts", share.alias("share")
    )
    self_loops = sources.withColumns(
        {"target": col("source"), "dead_end": col("out_weight") == 0}
    )
    transitions = union_by_name([outgoing, self_loops.drop("in_weight", "out_weight")])
    return materialize(
        transitions.withColumn("salt", pmod(xxhash64("target"), "salts"))
    )


def _run_power_iteration(
    moves: DataFrame,
    nodes: DataFrame,
    node_metrics: dict,
    damping: float,
    tolerance: float,
) -> DataFrame:
    scores = nodes.select(col("node").alias("source"), "salts", lit(1.0).alias("score"))
    mass = {
        "total": node_metrics["size"],
        "stuck": node_metrics["dead_ends"],
        "moved": node_metrics["size"],
    }
    while mass["moved"] > tolerance * mass["total"]:
        teleport = (
            (1 - damping) * mass["total"] + damping * mass["stuck"]
        ) / node_metrics["size"]
        # Rescale scores so that the teleport term is 1 and every step reuses the same generated code.
        scores = scores.withColumn("score", col("score") / teleport)
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = _walk(moves, scores)
        scores, mass = checkpoint_and_measure(
            scores,
            total=F.sum("score"),
            stuck=F.sum(when(col("dead_end"), col("score")).otherwise(0.0)),
            moved=F.sum(F.abs(col("score") - col("before"))),
        )
    return scores.select(
        col("source").alias("node"), (col("score") / mass["total"]).alias("score")
    )


def _walk(moves: DataFrame, scores: DataFrame) -> DataFrame:
    salted_scores = scores.select(
        "source", "score", explode(sequence(lit(0), col("salts") - 1)).alias("salt")
    )
    return (
        moves.join(salted_scores, ["source", "salt"], "left")
        .groupBy(col("target").alias("source"))
        .agg(
            F.sum(coalesce(col("share") * col("score"), lit(1.0))).alias("score"),
            F.max(when(col("share").isNull(), col("score"))).alias("before"),
            F.max(when(col("share").isNull(), col("salts"))).alias("salts"),
            bool_or("dead_end").alias("dead_end"),
        )
    )
