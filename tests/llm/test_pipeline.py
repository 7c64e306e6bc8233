"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.compare import collect_rows
from tillhouse.llm.byte_bpe import default_tokenizer_path
from tillhouse.llm.queries import read_table
from tillhouse.runtime.scratch import materialize

# The card number and low-quality texts are synthetic test data.
CARD_NUMBER = "4111111111111111"
HIGH_QUALITY_TEXTS = [
    f"{generate_text(n, 200)} {CARD_NUMBER}" if n < 10 else generate_text(n, 200)
    for n in range(60)
]
LOW_QUALITY_TEXTS = [generate_text(n, 100).replace(" ", "### ") for n in range(20)]
DUPLICATE_TEXTS = [HIGH_QUALITY_TEXTS[20], HIGH_QUALITY_TEXTS[21] + " with an edit"]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = make_document_rows(
        [
            *HIGH_QUALITY_TEXTS,
            *LOW_QUALITY_TEXTS,
            *DUPLICATE_TEXTS,
            *EDGE_CASE_TEXTS,
            generate_text(99, 50_000),
        ]
    )
    rows = [
        row | {"source": ["a", "b", None][row["doc_id"] % 3]}
        for row in [*rows, rows[30]]
    ]
    rows.append({"text": generate_text(98, 200)})
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        rows,
        {n: int(n < len(HIGH_QUALITY_TEXTS)) for n in range(80)},
    )
    docs = with_conflicting_columns(
        read_table(spark, corpus_dir, "documents"), "score row_key replaced copies ids"
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        stage_outputs.append(collect_rows(docs))
    return stage_outputs


def ids_in(rows) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_drops_low_quality_documents_then_deduplicates(outputs):
    accepted_ids, deduplicated_ids = map(ids_in, outputs[:2])
    assert set(range(60)) <= set(accepted_ids) and not set(range(60, 80)) & set(
        accepted_ids
    )
    assert accepted_ids - deduplicated_ids == Counter([30, 80, 81])


def test_replaces_pii_consistently_and_leaves_other_rows_unchanged(outputs):
    input_rows_by_id = {row["doc_id"]: row for row in outputs[1]}
    changed_rows = [row for row in outputs[2] if row != input_rows_by_id[row["doc_id"]]]
    assert set(ids_in(changed_rows)) == set(range(10))
    [pseudonym] = {row["text"][-len(CARD_NUMBER) :] for row in changed_rows}
    assert pseudonym != CARD_NUMBER


def test_upsamples_whole_rows_and_encodes_every_copy(outputs):
    pseudonymized, mixed, encoded = outputs[2:]
    assert (
        all(row in pseudonymized for row in mixed) and max(ids_in(mixed).values()) == 2
    )
    assert {
        row[name]
        for row in mixed
        for name in ("score", "row_key", "replaced", "copies", "ids")
    } == {"mine"}
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    texts_by_id = {row["doc_id"]: row["text"] or "" for row in mixed}
    assert ids_in(encoded) == ids_in(mixed)
    assert all(
        row["ids"] == tokenizer.encode(texts_by_id[row["doc_id"]]).ids
        for row in encoded
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [])))
        == []
    )
