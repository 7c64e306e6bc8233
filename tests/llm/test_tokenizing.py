"""Chunked encoding and token counting match the reference tokenizer's full-text output exactly."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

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
from tillhouse.llm import byte_bpe, chunk_reuse, queries, token_counts

TEXT_FRAGMENTS = [
    *"a Z7'.<|>\n\t\x1c\x85 　é漢。²🙂́_",
    "  ",
    "'ll",
    "'s",
    "the",
    "1999",
    "...",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=60
).map("".join)
LONG_TEXTS = [
    generate_text(1, 40_000),
    "a" * 70_000,
    "漢字" * 20_000,
    " " * 50_000 + "x",
    "<|endoftext|>" * 3000,
    "7" * 40_000,
]
HYPOTHESIS_SETTINGS = settings(
    max_examples=1500, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def path():
    return byte_bpe.default_tokenizer_path()


@pytest.fixture(scope="module")
def whole_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def codec(path):
    return byte_bpe.ByteBpe(Path(path).read_text(encoding="utf-8"))


@HYPOTHESIS_SETTINGS
@given(text=TEXT_STRATEGY, chunk_bytes=st.integers(1, 12))
def test_merged_chunk_encodings_match_full_text_encoding(
    codec, whole_ids, text, chunk_bytes
):
    chunks = chunk_reuse.split_into_chunks(text.encode(), chunk_bytes)
    assert b"".join(chunks) == text.encode()
    assert chunk_reuse.merge_chunk_encodings(codec, chunks, {}).tolist() == whole_ids(
        text
    )


@HYPOTHESIS_SETTINGS
@given(
    text=TEXT_STRATEGY, chunk_bytes=st.integers(4, 24), overlap_bytes=st.integers(1, 6)
)
def test_chunked_token_counts_match_full_text_encoding(
    codec, whole_ids, text, chunk_bytes, overlap_bytes
):
    assert token_counts.count_tokens(codec, text.encode(), chunk_bytes, overlap_bytes)[
        0
    ] == len(whole_ids(text))


def test_interior_chunks_are_independent_of_passage_offset():
    passage = generate_text(3, 3000).encode()
    standalone, embedded = (
        chunk_reuse.split_into_chunks(data, 512)
        for data in (passage, b"Something first. %b End." % passage)
    )
    assert len(standalone) > 20 and set(standalone[1:-1]) <= set(embedded)


def test_encodes_over_a_million_spaces(codec, whole_ids):
    text = " " * 1_100_000 + "x"
    assert codec.encode(text.encode()).tolist() == whole_ids(text)


def test_round_trip_preserves_text_and_reuses_shared_chunks(spark, whole_ids, tmp_path):
    passage = generate_text(2, 2000)
    texts = [
        f"First. {passage}",
        f"{passage} Second.",
        generate_text(3, 2000),
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
    ]
    rows_by_id = collect_by_doc_id(
        queries.bpe_round_trip(spark, write_corpus(tmp_path, make_document_rows(texts)))
    )
    for doc_id, text in enumerate(texts):
        ids, row = whole_ids(text), rows_by_id[doc_id]
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
        )
        assert (
            row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        )
    assert [
        rows_by_id[n]["n_chunks"] - rows_by_id[n]["n_reused"] <= 2 for n in (0, 1)
    ] == [True] * 2 and not rows_by_id[2]["n_reused"]


def test_token_counting_widens_overlap_only_when_needed(spark, whole_ids, tmp_path):
    texts = [*LONG_TEXTS, *EDGE_CASE_TEXTS, " a" * 1024, " a" * 1025]
    rows_by_id = collect_by_doc_id(
        queries.document_token_counts(
            spark, write_corpus(tmp_path, make_document_rows(texts))
        )
    )
    for doc_id, text in enumerate(texts):
        n_tokens = len(whole_ids(text))
        row = rows_by_id[doc_id]
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len((text or "").encode()),
            n_tokens,
            n_tokens > 1024,
        )
    assert (
        rows_by_id[0]["n_chunks"] > 10
        and not rows_by_id[0]["n_widenings"]
        and rows_by_id[1]["n_widenings"]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [{"doc_id": None, "text": "no id"}, *make_document_rows(["twice over"]) * 2]],
)
def test_preserves_rows_with_null_ids_duplicates_and_conflicting_columns(
    spark, path, whole_ids, rows
):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "ids key data shared n_tokens"
    )
    expected = [(row["doc_id"], whole_ids(row["text"])) for row in rows]
    assert (
        collect_sorted_tuples(chunk_reuse.encode(docs_df, path), "doc_id", "ids")
        == expected
    )
    counts_df = token_counts.with_token_counts(docs_df, path)
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(ids)) for doc_id, ids in expected
    ]


def test_decoding_handles_null_unknown_and_truncated_ids(spark, path, whole_ids):
    id_lists = [
        None,
        [],
        [None, 99_999, *whole_ids("a<|endoftext|>")],
        whole_ids("🙂")[:-1],
    ]
    decoded_df = chunk_reuse.decode(
        spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>"),
        path,
    )
    assert [
        text for _, text in collect_sorted_tuples(decoded_df, "doc_id", "text")
    ] == ["", "", "a<|endoftext|>", "�"]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        byte_bpe.broadcast_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
