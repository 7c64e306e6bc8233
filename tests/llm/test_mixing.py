"""Tests that source mixing meets per-source targets and samples documents according to the plan."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_document_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import collect_rows, collect_sorted_tuples
from tillhouse.llm import mixing, queries

SOURCES = ["", "B", "a", "hot", "é", "￿", "🙂", None]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("word " * rng.choice([1, 5, 5, 40]) for _ in range(900)),
        "long " * 3000,
    ]
    return [
        row | {"source": rng.choice([*SOURCES, *["hot"] * 5])}
        for row in make_document_rows(texts)
    ]


def reference_targets(sizes: dict, weights: dict, budget_ratio: float) -> dict:
    capped = {}
    while True:
        scale = (budget_ratio * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 2.0 * sizes[s]
            for s in sizes
            if s not in capped and scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= newly_capped


def test_each_source_is_within_one_document_of_its_redistributed_target(spark, corpus):
    plan_rows = collect_rows(
        mixing.plan_mix(create_documents_df(spark, corpus), queries.TRAINING_MIX)
    )
    word_counts = {row["doc_id"]: len(words_of(row["text"])) for row in corpus}
    assert {row["doc_id"]: row["size"] for row in plan_rows} == word_counts
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    targets = reference_targets(sizes, dict(zip(SOURCES, [3, 1, 2] * 3)), 1.5)
    assert (
        0
        < sum(targets[source] == 2 * sizes[source] for source in SOURCES)
        < len(SOURCES)
    )
    for source, rows in rows_by_source.items():
        sampling_rate = targets[source] / sizes[source]
        [(source_size, target)] = {(row["source_size"], row["target"]) for row in rows}
        assert source_size == sizes[source] and target == pytest.approx(targets[source])
        assert all(
            abs(row["copies"] - sampling_rate) < 1
            and row["taken"] == row["copies"] * row["size"]
            for row in rows
        )
        assert abs(sum(row["copies"] for row in rows) - sampling_rate * len(rows)) < 1
        assert abs(sum(row["taken"] for row in rows) - targets[source]) < max(
            row["size"] for row in rows
        )


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark, corpus):
    rows = [
        *corpus,
        *corpus[:50],
        {"doc_id": None, "text": "no id"},
        {"doc_id": None, "text": "none either"},
    ]
    config = mixing.MixConfig(
        {"hot": 1, None: 1, "absent": 5}, share=0.5, most_copies=3, seed=4
    )
    expected = Counter()
    for row in collect_rows(mixing.plan_mix(create_documents_df(spark, rows), config)):
        expected[row["doc_id"], row["source"], "mine"] += row["copies"]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows[::-1]).repartition(5),
        "copies size content row col",
    )
    mixed_df = mixing.mix_documents(docs, config)
    assert (
        mixed_df.columns == docs.columns
        and Counter(collect_sorted_tuples(mixed_df, "doc_id", "source", "copies"))
        == +expected
    )
    assert {source for _, source, _ in +expected} == {"hot", None}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_zero_targets_and_copies(spark, texts):
    plan_df = mixing.plan_mix(
        create_documents_df(spark, make_document_rows(texts)), queries.TRAINING_MIX
    )
    assert collect_sorted_tuples(plan_df, "target", "copies") == [(0.0, 0)] * len(texts)
