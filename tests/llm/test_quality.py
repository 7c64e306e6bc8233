"""Tests that the quality classifier is accurate on held-out documents and uses their full text as its only input."""

import zlib

import pandas as pd
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.datasets import create_long_df
from tillhouse.llm import quality, queries
from tillhouse.llm.sampling import sample_texts


def generate_low_quality_text(seed: int, size: int) -> str:
    """Generate synthetic low-quality text in uppercase with excessive punctuation."""
    return generate_text(seed, size).upper().replace(" ", "!! ")


EXAMPLES = make_document_rows(
    [
        generate_low_quality_text(n, 60) if n % 4 == 0 else generate_text(n, 60)
        for n in range(120)
    ]
)
LABELS = {n: int(n % 4 > 0) for n in range(120)}


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_long_df(
        spark,
        "doc_id quality",
        [*LABELS.items(), (1, 0), (2, None), (None, 1), (3, 7), (999, 0)],
    )
    return quality.train(
        with_conflicting_columns(
            create_documents_df(spark, EXAMPLES * 2), "quality size"
        ),
        labels_df,
        steps=5000,
    )


def test_classifies_held_out_documents_accurately(spark, data_dir):
    scores = queries.quality_scores(spark, str(data_dir / "sf0.1")).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(data_dir / "sf0.1" / "labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.97


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    flipped_labels = {
        doc_id: 1 - label if zlib.crc32(str(doc_id).encode()) % 5 == 0 else label
        for doc_id, label in LABELS.items()
    }
    original_df = queries.quality_scores(
        spark, write_corpus(tmp_path / "first", EXAMPLES, LABELS)
    )
    flipped_df = queries.quality_scores(
        spark, write_corpus(tmp_path / "second", EXAMPLES[::-1], flipped_labels)
    )
    assert collect_by_doc_id(flipped_df) == collect_by_doc_id(original_df)


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 2000),
        generate_text(1, 2000) + " " + generate_low_quality_text(2, 400_000),
        "x",
    ]
    scored_df = quality.with_scores(
        with_conflicting_columns(
            create_documents_df(spark, make_document_rows(texts)), "score"
        ),
        model,
    )
    scores = [score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[3] == scores[-1]
    )
    assert scores[-3] > 0.9 and scores[-2] < 0.1


def test_accepted_rows_are_unchanged(spark, model):
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            make_document_rows(
                [generate_text(500, 80), generate_low_quality_text(501, 80)]
            )
            * 2,
        ),
        "score",
    )
    assert (
        collect_sorted_tuples(quality.accepted(docs, model, 0.3), "doc_id", "score")
        == [(0, "mine")] * 2
    )


def test_empty_training_set_yields_score_of_one_half(spark):
    untrained_model = quality.train(
        create_documents_df(spark, []),
        create_long_df(spark, "doc_id quality", [(1, 1)]),
    )
    assert collect_sorted_tuples(
        quality.with_scores(
            create_documents_df(spark, make_document_rows(["any text"])),
            untrained_model,
        ),
        "score",
    ) == [(0.5,)]
    assert (
        collect_sorted_tuples(
            quality.with_scores(create_documents_df(spark, []), untrained_model)
        )
        == []
    )


def test_sample_respects_row_and_size_limits_without_truncating_texts(spark):
    texts = [*(f"{n:010}" for n in range(50)), "too long " * 100]
    texts_df = create_documents_df(spark, make_document_rows(texts * 2)).select("text")
    assert len(sample_texts(texts_df, 7, 10_000, seed=1)) == 7
    sample = sample_texts(texts_df, 100, 205, seed=1)["text"].to_pylist()
    assert len(set(sample)) == 20 and set(sample) < set(texts)
