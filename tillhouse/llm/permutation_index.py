"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by a permutation prefix: its nearest pivots, ordered by distance. The
index is partitioned into shards of bounded size, each with a posting list per pivot, and queries
are run against every shard in blocks of bounded size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillhouse.llm.arrays import to_list_array
from tillhouse.llm.sampling import bottom_k_by_hash
from tillhouse.llm.steps import materialize_step
from tillhouse.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

_BATCH_ROWS = 1024
# A sampled vector is not used as a pivot if its cosine similarity to an earlier one exceeds this.
_SAME_DIRECTION_THRESHOLD = 0.98
# Among a shard's vectors with cosine similarity above this, only the first counts towards the batch size.
_NEAR_DUPLICATE_THRESHOLD = 0.9
# Footrule distances within this fraction of their standard deviation are treated as ties.
_TIE_TOLERANCE = 0.02

SearchResult = tuple[np.ndarray, np.ndarray]
"""Row indices and scores of a shard's top matches for one query."""

ShardSearcher = Callable[[pa.Table, pa.Table], Iterator[SearchResult]]


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-length ``pivots`` and the indexed ``entries`` (``vec_id``, ``embedding`` and its ordered ``pivots``)."""

    pivots: np.ndarray
    prefix: int
    entries: DataFrame


def build_index(
    vectors: DataFrame, pivots: int = 2048, prefix: int = 128, seed: int = 0
) -> PermutationIndex:
    """Sample up to ``pivots`` vectors as pivots and index each valid ``embedding`` by its ``prefix`` nearest.

    A row is dropped if its ``vec_id`` is null, or if its vector is null, is all zeros, contains a null
    or non-finite component, or does not have the most common dimension. Rows are deduplicated, and
    other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    mode_row = (
        valid_df.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    dimension = mode_row["size"] if mode_row else 1
    valid_df = valid_df.filter(F.size("embedding") == dimension)
    sample_df = bottom_k_by_hash(
        valid_df.select("embedding", xxhash64(lit(seed), "embedding").alias("_lot")),
        pivots,
    )
    pivot_vectors = _normalize_vectors(
        _to_matrix(sample_df.toArrow()["embedding"], dimension)
    )
    pivot_vectors = pivot_vectors[
        ~np.triu(pivot_vectors @ pivot_vectors.T > _SAME_DIRECTION_THRESHOLD, 1).any(
            axis=0
        )
    ]
    prefix = min(prefix, ceil(len(pivot_vectors) / 2))
    return PermutationIndex(
        pivot_vectors, prefix, _with_pivots(valid_df, pivot_vectors, prefix)
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    rerank: int = 256,
    shard_rows: int = 16384,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Within each shard, entries are ranked by the footrule distance between their permutation and the
    query's, weighted by vector norm. Candidates are then scored exactly in batches of ``rerank`` until
    a batch leaves the top ``k`` unchanged, so the candidate count is adaptive. Near duplicates and tied
    distances extend a batch, so a large cluster of them cannot hide lower-ranked candidates.

    ``score`` is the double-precision inner product, with ties broken by the smaller id. A query's own
    id is excluded from its results. Queries are validated like indexed rows; an empty index or query
    set returns no rows.
    """
    num_pivots = len(index.pivots)
    prefix = index.prefix
    dimension = index.pivots.shape[1]

    def search_shard(shard: pa.Table, block: pa.Table) -> Iterator[SearchResult]:
        # Keeping k + 1 duplicates is enough: ties go to the smaller id, and at most one has the query's id.
        retained_rows = _limit_duplicates(
            _to_matrix(shard["embedding"], dimension), k + 1
        )
        shard = shard.take(retained_rows)
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["embedding"], dimension)
        norms = np.hypot.reduce(np.abs(vectors), axis=1)
        is_distinct = _non_duplicate_mask(vectors)
        compute_footrule = _build_inverted_index(
            _to_matrix(shard["pivots"], prefix), num_pivots
        )
        permutations = _to_matrix(block["pivots"], prefix)
        query_rows = zip(
            block["vec_id"].to_numpy(),
            _to_matrix(block["embedding"], dimension),
            permutations,
        )
        for query_id, query, permutation in query_rows:
            distances = compute_footrule(permutation)
            # The mean distance represents no similarity, so a large norm only boosts closer-than-average entries.
            ranking = np.argsort(
                (distances - distances[is_distinct].mean()) * norms, kind="stable"
            )
            batches = _iter_candidate_batches(
                ranking[ids[ranking] != query_id], distances, is_distinct, rerank
            )
            top_rows, scores = _rerank(vectors, query, batches, k)
            yield retained_rows[top_rows], scores

    return _search_shards(index, queries, search_shard, k, shard_rows, block_rows)


def exact_search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    shard_rows: int = 16384,
    block_rows: int = 2048,
) -> DataFrame:
    """Run a brute-force search, giving the ground truth for measuring the ``recall`` of ``search``."""
    dimension = index.pivots.shape[1]

    def search_shard(shard: pa.Table, block: pa.Table) -> Iterator[SearchResult]:
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["embedding"], dimension)
        for query_id, query in zip(
            block["vec_id"].to_numpy(), _to_matrix(block["embedding"], dimension)
        ):
            yield _rerank(vectors, query, [np.flatnonzero(ids != query_id)], k)

    return _search_shards(index, queries, search_shard, k, shard_rows, block_rows)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``approx_df``, or 1 if ``exact_df`` is empty."""
    hits_df = exact_df.join(
        approx_df.select("query_id", "vec_id", lit(1.0).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits_df.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return typed_df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        pa.chunked_array(list_array)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(list_array), width)
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.hypot.reduce(np.abs(vectors), axis=1, keepdims=True)).astype(
        np.float32
    )


def _with_pivots(vectors: DataFrame, pivots: np.ndarray, prefix: int) -> DataFrame:
    @arrow_udf("array<int>")
    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _normalize_vectors(_to_matrix(embeddings, pivots.shape[1]))
        permutations = []
        for batch in np.array_split(unit_vectors, len(unit_vectors) // _BATCH_ROWS + 1):
            distances = -batch @ pivots.T
            nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
            permutations.append(
                np.take_along_axis(
                    nearest,
                    np.take_along_axis(distances, nearest, 1).argsort(axis=1),
                    1,
                )
            )
        return to_list_array(
            np.concatenate(permutations).ravel().astype(np.int32),
            np.full(len(unit_vectors), prefix),
        )

    return materialize_step(
        vectors.distinct().withColumn("pivots", find_nearest_pivots("embedding"))
    )


def _build_inverted_index(
    permutations: np.ndarray, num_pivots: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a posting list per pivot and return a function computing a query's footrule distance to every row.

    A pivot missing from a prefix is assigned the position just past its end. Two disjoint prefixes
    then have distance ``prefix * (prefix + 1)``, and each shared pivot subtracts twice the smaller of
    its two weights, where a weight is ``prefix - position``. Only the posting lists of the query's own
    pivots therefore need to be read.
    """
    num_rows, prefix = permutations.shape
    postings = np.argsort(
        permutations.ravel().astype(np.min_scalar_type(num_pivots)), kind="stable"
    ).astype(np.int32)
    offsets = np.cumsum(np.bincount(permutations.ravel(), minlength=num_pivots))[:-1]
    rows = np.split(postings // prefix, offsets)
    weights = np.split(prefix - postings % prefix, offsets)

    def compute_footrule(permutation: np.ndarray) -> np.ndarray:
        pivot_ids = permutation.tolist()
        query_weights = np.repeat(
            np.arange(prefix, 0, -1, dtype=np.int32),
            [len(rows[pivot]) for pivot in pivot_ids],
        )
        overlap = np.minimum(
            np.concatenate([weights[pivot] for pivot in pivot_ids]), query_weights
        )
        return prefix * (prefix + 1) - 2 * np.bincount(
            np.concatenate([rows[pivot] for pivot in pivot_ids]), overlap, num_rows
        )

    return compute_footrule


def _limit_duplicates(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the sorted row indices of the first ``max_copies`` occurrences of each distinct vector."""
    group_ids = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    rows = group_ids.argsort(kind="stable")
    return np.sort(
        rows[
            np.arange(len(rows)) - group_ids[rows].searchsorted(group_ids[rows])
            < max_copies
        ]
    )


def _non_duplicate_mask(vectors: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the vectors that are not near duplicates of any earlier vector."""
    unit_vectors = _normalize_vectors(vectors)
    masks = []
    for start in range(0, len(unit_vectors), _BATCH_ROWS):
        stop = start + _BATCH_ROWS
        masks.append(
            ~np.tril(
                unit_vectors[start:stop] @ unit_vectors[:stop].T
                > _NEAR_DUPLICATE_THRESHOLD,
                start - 1,
            ).any(axis=1)
        )
    return np.concatenate(masks)


def _iter_candidate_batches(
    ranking: np.ndarray, distances: np.ndarray, is_distinct: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Split a ranking after every ``size`` non-duplicate rows, extending a batch while all its distances are tied."""
    start = 0
    tolerance = _TIE_TOLERANCE * distances[is_distinct].std()
    for stop in np.flatnonzero(is_distinct[ranking])[size::size]:
        if np.ptp(distances[ranking[start:stop]]) > tolerance:
            yield ranking[start:stop]
            start = stop
    yield ranking[start:]


def _rerank(
    vectors: np.ndarray, query: np.ndarray, batches: Iterable[np.ndarray], k: int
) -> SearchResult:
    top_rows = np.zeros(0, np.int64)
    scores = np.zeros(0)
    for batch in batches:
        previous_count = len(top_rows)
        # Unlike a matrix product, a row-wise sum gives equal vectors exactly equal scores.
        top_rows = np.append(top_rows, batch)
        scores = np.append(scores, (vectors[batch] * query).sum(axis=1))
        top_positions = np.lexsort((top_rows, -scores))[:k]
        top_rows = top_rows[top_positions]
        scores = scores[top_positions]
        if (top_positions < previous_count).all():
            break
    return top_rows, scores


def _search_shards(
    index: PermutationIndex,
    queries: DataFrame,
    search_shard: ShardSearcher,
    k: int,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    valid_queries = _filter_valid_vectors(queries).filter(
        (F.size("embedding") == index.pivots.shape[1]) & lit(index.prefix > 0)
    )
    valid_queries = _with_pivots(valid_queries, index.pivots, index.prefix)
    num_shards = index.entries.count() // shard_rows + 1
    num_blocks = valid_queries.count() // block_rows + 1

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed_df = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")
        )
        return bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        ).groupBy("shard", "block")

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        results = list(search_shard(shard, block)) if len(shard) else []
        row_indices = np.concatenate(
            [np.zeros(0, np.int64), *(rows for rows, _ in results)]
        )
        return pa.table(
            {
                "query_id": np.repeat(
                    block["vec_id"].to_numpy()[: len(results)],
                    [len(rows) for rows, _ in results],
                ),
                "vec_id": shard["vec_id"].to_numpy()[row_indices],
                "score": np.concatenate(
                    [np.zeros(0), *(scores for _, scores in results)]
                ),
            }
        )

    grouped_queries = bucket_and_replicate(
        valid_queries, "block", num_blocks, "shard", num_shards
    )
    cogrouped = bucket_and_replicate(
        index.entries, "shard", num_shards, "block", num_blocks
    ).cogroup(grouped_queries)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        cogrouped.applyInArrow(
            search_cogroup, "query_id long, vec_id long, score double"
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
