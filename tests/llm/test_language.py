"""Tests for word-based language identification, with backoff to the longest known n-grams for unseen words."""

import zlib

import pandas as pd
import pyarrow as pa

from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples
from tillhouse.llm import language, queries

NORTH = "ka ri mo tu ne"
SOUTH = "χα λο πε σι"


def predict_languages(spark, texts, training_rows) -> list[tuple[str, float]]:
    docs = with_conflicting_columns(
        create_documents_df(spark, make_document_rows(texts, lang="misleading")),
        "figures label word row score",
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            language.identify(
                docs,
                with_conflicting_columns(
                    create_documents_df(spark, training_rows), "label count"
                ),
            )
        )
    ]


def test_classifies_held_out_documents_accurately(spark, data_dir):
    predictions = queries.document_languages(spark, str(data_dir / "sf0.01")).toPandas()
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(data_dir / "sf0.01" / "documents.parquet")
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.99 and predictions.score.between(0, 1).all()


def test_prefers_known_words_and_backs_off_to_ngrams(spark):
    training_rows = [
        {"text": generate_text(1, 500, NORTH), "lang": "north"},
        {"text": generate_text(2, 500, SOUTH) + " karikarikari" * 3, "lang": "south"},
        {"text": generate_text(3, 5000, SOUTH), "lang": None},
        {"text": None, "lang": "north"},
    ]
    expected = {
        "Karikarikari!": "south",
        "motunemotunemo": "north",
        "ΧΑΛΟΧΑΛΟΧΑΛΟ": "south",
        "ππππ": "south",
        f"{generate_text(4, 100, NORTH)} {generate_text(5, 60_000, SOUTH)}": "south",
        "mo" * 100_000: "north",
        **dict.fromkeys([None, "", "12 ... 🙂 ́"], "und"),
    }
    predictions = predict_languages(spark, list(expected), training_rows * 2)
    assert [lang for lang, _ in predictions] == list(expected.values())
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for lang, score in predictions
    )


def test_breaks_ties_alphabetically(spark):
    training_rows = [{"text": "same words", "lang": lang} for lang in ("b", "a")]
    assert predict_languages(spark, ["same", "漢字"], training_rows) == [("a", 0.5)] * 2


def test_handles_unlabelled_training_data_and_empty_input(spark):
    assert predict_languages(spark, ["words"], [{"text": "unlabelled"}]) == [
        ("und", 0.0)
    ]
    assert predict_languages(spark, [], [{"text": "words", "lang": "a"}]) == []


def test_tokenizes_into_lowercase_letter_sequences():
    words = language.letter_words(pa.array(["L'Été, 42x", None, "42x"]))
    assert words.vocabulary.take(words.codes).to_pylist() == ["l", "été", "x", "x"]
    assert words.rows.tolist() == [0, 0, 0, 2]
