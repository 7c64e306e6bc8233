"""Tests that the filtered, partitioned Jaccard join finds the same connected components as brute force."""

import random
from itertools import combinations

import duckdb
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import collect_sorted_tuples
from tillhouse.llm import jaccard, queries, queries_sql
from tillhouse.llm.sieve import build_bitmap_filter


def build_shingle_sets(texts, width: int) -> list[set]:
    word_lists = map(words_of, texts)
    return [
        {tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in word_lists
    ]


def brute_force_components(
    texts, width: int, percent: int
) -> list[tuple[int, int, int]]:
    shingles = build_shingle_sets(texts, width)
    component_ids = list(range(len(shingles)))
    for a, b in combinations(range(len(shingles)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            merged_ids = {component_ids[a], component_ids[b]}
            component_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in component_ids
            ]
    return [(n, len(shingles[n]), component_ids[n]) for n in range(len(shingles))]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts through successive small edits, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    variants = [
        generate_text(n, size).split() for n, size in enumerate([6, 25, 60, 120])
    ]
    for _ in range(260):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 2)] = rng.choices(
                "abcdefgh", k=rng.randint(0, 2)
            )
        variants.append(words)
    rng.shuffle(variants)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize(
    "similarity",
    [
        jaccard.SimilarityConfig(4, 85),
        jaccard.SimilarityConfig(),
        jaccard.SimilarityConfig(1, 93, 4),
    ],
)
def test_components_match_brute_force(spark, similarity):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "b a",
        "É",
        "é",
        *generate_near_duplicates(similarity.width),
    ]
    components_df = jaccard.find_components(
        create_documents_df(spark, make_document_rows(texts)).repartition(3), similarity
    )
    assert collect_sorted_tuples(components_df) == brute_force_components(
        texts, similarity.width, similarity.percent
    )


def test_join_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = [None, *generate_near_duplicates(7)]
    shingles = build_shingle_sets(texts, 5)
    pairs_df, membership_df = jaccard.similarity_join(
        create_documents_df(spark, make_document_rows(texts))
    )
    canonical_ids = [
        shingles.index(shingle_set) if shingle_set else None for shingle_set in shingles
    ]
    overlaps = (
        (a, b, shingles[a] & shingles[b], shingles[a] | shingles[b])
        for a, b in combinations(sorted(set(canonical_ids[1:])), 2)
    )
    expected = [
        (a, b, len(intersection), len(intersection) / len(union))
        for a, b, intersection, union in overlaps
    ]
    assert collect_sorted_tuples(pairs_df) == [
        pair for pair in expected if pair[3] >= 0.8
    ]
    assert collect_sorted_tuples(membership_df) == list(enumerate(canonical_ids))


def test_threshold_is_exact_for_short_and_long_texts(spark):
    def make_numbered_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 3))

    sizes = {
        "a": (20, 17),
        "b": (20, 16),
        "c": (100_000, 85_000),
        "d": (100_000, 84_999),
    }
    texts = [
        make_numbered_text(prefix, size)
        for prefix, pair in sizes.items()
        for size in pair
    ]
    components_df = jaccard.find_components(
        create_documents_df(spark, make_document_rows(texts)),
        jaccard.SimilarityConfig(4, 85),
    )
    assert [component for *_, component in collect_sorted_tuples(components_df)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
    ]


def test_job_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_dir / "sf0.01" / "documents.parquet")
        ).create_view("documents")
        expected = sorted(connection.sql(queries_sql.NEAR_DUPLICATES).fetchall())
    assert (
        collect_sorted_tuples(queries.near_duplicates(spark, str(data_dir / "sf0.01")))
        == expected
    )


def test_deduplicate_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        *make_document_rows([text + " end", text, "short", None, ""]) * 2,
        {"doc_id": None, "text": text},
        {"text": "no id"},
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "row row_key digest stays"
    )
    deduplicated_df = jaccard.deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "row_key") == [
        (n, "mine") for n in (None, 0, 2, 3, 3, 4, 4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(jaccard.find_components(create_documents_df(spark, [])))
        == []
    )


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(40_000).filter(
        build_bitmap_filter(spark.range(1000), "id")("id")
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1000 and filtered_df.count() < 3000
    )
