"""Tests that SimHash fingerprints match a weighted-vote reference and block tables find all near-duplicate pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.datasets import create_long_df
from tillhouse.llm import simhash

SPARK_SEED = 42


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    votes = [0] * 64
    for word, count in Counter(words_of((text or "").lower())).items():
        length = min(len(word), 15)
        term_id = xxhash.xxh64_intdigest(word.encode(), SPARK_SEED) & ~15 | length
        term_hash = xxhash.xxh64_intdigest(term_id.to_bytes(8, "little"), SPARK_SEED)
        for bit in range(64):
            votes[bit] += (
                count.bit_length() * length * (1 if term_hash >> bit & 1 else -1)
            )
    return to_signed_int64(sum(1 << bit for bit in range(64) if votes[bit] > 0))


@pytest.fixture(scope="module")
def clustered():
    """Return fingerprints clustered around three centers, including duplicates."""
    rng = random.Random(1)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(240)
    )
    return [to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks]


def test_fingerprints_match_reference_regardless_of_extra_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "aa bb",
        generate_text(1, 300),
        generate_text(2, 80_000),
        "again " * 70_000,
    ]
    rows = [
        *make_document_rows(texts),
        *make_document_rows(texts[:5]),
        {"doc_id": None, "text": "no id"},
    ]
    fingerprints_df = simhash.compute_fingerprints(
        with_conflicting_columns(
            create_documents_df(spark, rows), "hash weight terms content fingerprint"
        )
    )
    assert collect_sorted_tuples(fingerprints_df) == [
        (None, reference_simhash("no id")),
        *((n, reference_simhash(text)) for n, text in enumerate(texts)),
    ]


def test_hamming_distance_is_small_for_edits_and_large_for_unrelated_texts():
    original = generate_text(1, 2000)
    assert (
        hamming_distance(
            reference_simhash(original), reference_simhash(original + " one more")
        )
        <= 3
    )
    assert (
        hamming_distance(
            reference_simhash(original),
            reference_simhash(generate_text(2, 2000, "ba ce di fo gu")),
        )
        > 20
    )


@pytest.mark.parametrize(("radius", "blocks", "tile"), [(3, 6, 1024), (4, 5, 7)])
def test_near_pairs_match_brute_force(spark, clustered, radius, blocks, tile):
    pairs_df = simhash.find_near_pairs(
        create_long_df(spark, "doc_id fingerprint", enumerate(clustered)),
        radius,
        blocks,
        tile,
    )
    all_pairs = combinations(sorted(set(clustered)), 2)
    assert collect_sorted_tuples(pairs_df) == [
        (a, b, hamming_distance(a, b))
        for a, b in all_pairs
        if hamming_distance(a, b) <= radius
    ]


def test_neighbor_counts_include_duplicates_and_propagate_nulls(spark, clustered):
    neighbors_df = simhash.with_neighbours(
        create_long_df(spark, "doc_id fingerprint", enumerate([*clustered, None])),
        tile=16,
    )
    neighbor_ids = [
        [
            n
            for n, other in enumerate(clustered)
            if hamming_distance(fingerprint, other) <= 3
        ]
        for fingerprint in clustered
    ]
    expected = [
        *((n, len(ids) - 1, ids[0]) for n, ids in enumerate(neighbor_ids)),
        (len(clustered), None, None),
    ]
    assert (
        collect_sorted_tuples(neighbors_df, "doc_id", "n_near", "first_near_id")
        == expected
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    assert (
        collect_sorted_tuples(
            simhash.with_neighbours(
                simhash.compute_fingerprints(create_documents_df(spark, []))
            )
        )
        == []
    )
    simhash.with_neighbours(
        simhash.compute_fingerprints(
            create_documents_df(spark, make_document_rows("ab"))
        )
    ).explain()
    assert "Python" not in capsys.readouterr().out


def test_block_tables_are_not_broadcast_despite_small_size_estimate(
    spark, clustered, tmp_path, capsys
):
    create_long_df(spark, "doc_id fingerprint", enumerate(clustered)).write.parquet(
        str(tmp_path / "prints")
    )
    pairs_df = simhash.find_near_pairs(
        spark.read.parquet(str(tmp_path / "prints")), simhash.NEAR_DUPLICATE_RADIUS, 8
    )
    assert pairs_df.collect()
    pairs_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
