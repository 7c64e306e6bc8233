"""Tests that permutation index search has high nearest-neighbor recall and returns exact scores."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support.compare import collect_sorted_tuples
from tillhouse.llm import permutation_index, queries


def table(spark, rows):
    ids, embeddings = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_neighbors(vectors: np.ndarray, k: int) -> dict[tuple[int, int], float]:
    top_k_scores = {}
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        top_k_scores |= {
            (query_id, vec_id): scores[vec_id]
            for vec_id in [n for n in np.argsort(-scores).tolist() if n != query_id][:k]
        }
    return top_k_scores


def test_job_has_high_recall_and_exact_scores(spark, data_dir):
    embeddings = pd.read_parquet(data_dir / "sf0.1" / "embeddings.parquet").sort_values(
        "vec_id"
    )
    expected = brute_force_neighbors(np.stack(embeddings.embedding).astype(float), 20)
    actual = collect_sorted_tuples(
        queries.nearest_neighbours(spark, str(data_dir / "sf0.1"))
    )
    hits = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in expected
    }
    assert len(hits) >= 0.97 * len(expected) and hits == pytest.approx(
        {pair: expected[pair] for pair in hits}, abs=1e-14
    )
    assert [rank for _, rank, *_ in actual] == list(range(1, 21)) * (
        len(expected) // 20
    )


def test_recall_with_multiple_shards_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32)) * rng.lognormal(sigma=0.7, size=(6000, 1))
    vectors_df = table(spark, list(enumerate(vectors)))
    index = permutation_index.build_index(vectors_df)
    query_df = vectors_df.where("vec_id % 20 = 0")
    exact_df = permutation_index.exact_search(
        index, query_df, shard_rows=2000, block_rows=100
    )
    assert collect_sorted_tuples(exact_df, "query_id", "vec_id") == sorted(
        brute_force_neighbors(vectors, 20)
    )
    approx_df = permutation_index.search(
        index, query_df, rerank=32, shard_rows=2000, block_rows=100
    )
    assert permutation_index.recall(approx_df, exact_df) >= 0.95


@pytest.mark.parametrize("noise", [0, 0.05])
def test_recall_with_large_cluster_of_duplicates(spark, noise):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(16000, 64))
    vectors[1::3] = vectors[1] + noise * vectors[1::3]
    vectors[::60] += 0.35 * vectors[1]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = table(spark, list(enumerate(vectors)))
    index = permutation_index.build_index(vectors_df)
    query_df = vectors_df.where("vec_id % 60 = 0")
    exact_df = permutation_index.exact_search(index, query_df)
    approx_df = permutation_index.search(index, query_df)
    missed_pairs = set(collect_sorted_tuples(exact_df, "query_id", "vec_id")) - set(
        collect_sorted_tuples(approx_df, "query_id", "vec_id")
    )
    worst_recall = (
        1
        - max(Counter(query_id for query_id, _ in missed_pairs).values(), default=0)
        / 20
    )
    assert worst_recall >= 0.8


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [np.nan, 1],
        [-np.inf, 1],
        [1, 1, 1],
    ]
    valid_rows = [
        (0, [1, 0]),
        (9, [2, 1]),
        (7, [2, 5]),
        (7, [2, 5]),
        (8, [-1, 0]),
        (6, [1e200, 0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*valid_rows, *enumerate(invalid_vectors, 20), (None, [1, 0])]),
        "pivots shard block score",
    )
    neighbors_df = permutation_index.search(
        permutation_index.build_index(vectors_df),
        vectors_df.where("vec_id = 0 OR vec_id >= 20"),
    )
    assert collect_sorted_tuples(neighbors_df) == [
        (0, 1, 6, 1e200),
        (0, 2, 7, 2.0),
        (0, 3, 9, 2.0),
        (0, 4, 8, -1.0),
    ]


def test_returns_smallest_ids_among_duplicate_vectors(spark):
    vectors_df = table(spark, [(n, [1, 2]) for n in range(900)])
    neighbors_df = permutation_index.search(
        permutation_index.build_index(vectors_df),
        vectors_df.where("vec_id = 1"),
        k=3,
        shard_rows=400,
    )
    assert collect_sorted_tuples(neighbors_df, "rank", "vec_id") == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    index = permutation_index.build_index(table(spark, rows))
    assert (
        collect_sorted_tuples(
            permutation_index.search(index, table(spark, [(0, [1.0])]))
        )
        == []
    )
