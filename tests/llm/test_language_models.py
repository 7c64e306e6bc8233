"""Tests that the context-mixing model learns a valid distribution and that the unigram baseline is exact."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, median

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
    write_corpus,
)
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tillhouse.llm import context_mixing, lexicon, queries
from tillhouse.llm.arrays import folded_words

CORPUS = make_document_rows(
    [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 150) for n in range(90)),
        generate_text(1, 50_000),
        "w" * 300,
        "w" * 300,
    ]
)


def is_held_out(row: dict) -> bool:
    return zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.train(create_documents_df(spark, CORPUS[:100:2]))


def score_texts(spark, model, texts, column="score") -> list[float]:
    docs = with_conflicting_columns(
        create_documents_df(spark, make_document_rows(texts)), "score bits_per_byte"
    )
    return [
        score
        for _, score in collect_sorted_tuples(
            context_mixing.with_scores(docs, model), "doc_id", column
        )
    ]


def iter_bit_contexts(text: str | None):
    """Yield each bit's position in its byte, the preceding bits of that byte, its value and its five contexts."""
    data = b" " * 7 + " ".join(words_of(text)).encode() + b"\n"
    for offset in range(7, len(data)):
        contexts = [
            *(data[offset - order : offset] for order in (1, 2, 3, 4)),
            data[offset - 7 : offset].rpartition(b" ")[2],
        ]
        for bit_pos in range(8):
            yield bit_pos, (256 | data[offset]) >> 8 - bit_pos, data[
                offset
            ] >> 7 - bit_pos & 1, list(enumerate(contexts))


def reference_score(model, counts: Counter, text: str | None) -> float:
    score = 0.0
    for bit_pos, node, bit, contexts in iter_bit_contexts(text):
        bit_counts = [
            (counts[context, node, 0], counts[context, node, 1]) for context in contexts
        ]
        logits = [
            min(max(math.log((ones + 0.3) / (zeros + 0.3)), -12), 12)
            for zeros, ones in bit_counts
        ]
        order4_bucket, word_bucket = (
            sum(sum(pair) >= threshold for threshold in (1, 4, 32, 256))
            for pair in bit_counts[-2:]
        )
        weights = model.weights[
            :, (order4_bucket * 5 + word_bucket) * 8 + bit_pos
        ].tolist()
        mixed_logit = min(max(math.sumprod(weights, logits), -12), 12)
        corrected_logit = mixed_logit + float(
            model.corrections[node * 25 + int(mixed_logit + 12.5)]
        )
        score -= math.log10(1 + math.exp(-corrected_logit if bit else corrected_logit))
    return score


def test_scores_use_exact_context_counts_regardless_of_sharding_or_broadcast(
    spark, monkeypatch
):
    # Synthetic random text produces many rare contexts.
    noise = [
        "".join(random.Random(n).choices("abcdefgh01é\x00  ", k=300)) for n in range(44)
    ]
    training_texts = [*EDGE_CASE_TEXTS, generate_text(1, 500), *noise[:40]]
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 50), "unheard of", *noise[38:]]
    counts = Counter(
        (context, node, bit)
        for text in training_texts
        for _, node, bit, contexts in iter_bit_contexts(text)
        for context in contexts
    )
    model = context_mixing.train(
        create_documents_df(spark, make_document_rows(training_texts)),
        learner_events=2**12,
    )
    scores = score_texts(spark, model, texts)
    assert scores == pytest.approx(
        [reference_score(model, counts, text) for text in texts], rel=1e-5
    )

    monkeypatch.setattr(context_mixing, "_SHARD_EVENTS", 2**8)
    for broadcast_bytes in (0, 2**12):
        scored_df = context_mixing.with_scores(
            create_documents_df(spark, make_document_rows(texts)),
            model,
            broadcast_bytes=broadcast_bytes,
        )
        assert collect_sorted_tuples(scored_df, "doc_id", "score") == list(
            enumerate(scores)
        )


def test_baseline_is_exact_and_held_out_texts_do_not_leak_into_training(
    spark, tmp_path
):
    rows = [*CORPUS, CORPUS[20]]
    counts = Counter(
        token
        for row in rows
        if not is_held_out(row)
        for token in [*words_of(row["text"]), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for row in rows:
        tokens = [*words_of(row["text"]), None]
        token_stats = {
            "n_tokens": len(tokens),
            "n_known": sum(t in counts for t in tokens),
            "train_tokens": counts.total(),
        }
        base_score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        expected.append(
            {
                "doc_id": row["doc_id"],
                "held_out": is_held_out(row),
                **token_stats,
                "base_score": base_score,
            }
        )
    actual = queries.language_model_scores(
        spark, write_corpus(tmp_path / "first", rows)
    ).toArrow()
    assert_same_rows(actual.drop_columns(["score", "bits_per_byte"]), expected)

    modified_rows = [
        row | {"text": "something else"} if is_held_out(row) else row for row in rows
    ]
    rescored_df = queries.language_model_scores(
        spark, write_corpus(tmp_path / "second", modified_rows)
    )
    assert_same_rows(
        rescored_df.filter("NOT held_out"),
        [row for row in actual.to_pylist() if not row["held_out"]],
    )


def test_in_distribution_bits_per_byte_is_close_to_entropy(spark, model):
    in_distribution, out_of_distribution = score_texts(
        spark,
        model,
        [generate_text(999, 2000), generate_text(999, 2000, "xy zq wh")],
        "bits_per_byte",
    )
    # Each word has one of four lengths and averages 2.5 syllables (drawn from ten) and 6 bytes.
    entropy = (2 + 2.5 * math.log2(10)) / 6
    assert 0.98 * entropy < in_distribution < 1.05 * entropy and out_of_distribution > 4


def test_mixer_weights_depend_on_all_texts_but_not_on_partitioning(spark):
    def train_weights(rows, num_partitions: int) -> list:
        docs = create_documents_df(spark, rows).repartition(num_partitions)
        return context_mixing.train(docs, learner_events=2**13).weights.tolist()

    long_doc_rows = make_document_rows([generate_text(2, 1000, "xy zq wh") * 400])
    assert (
        train_weights(CORPUS + long_doc_rows, 1)
        == train_weights(long_doc_rows + CORPUS, 5)
        != train_weights(CORPUS, 1)
    )


def test_probabilities_of_distinct_texts_sum_to_at_most_one(spark):
    bernoulli_model = context_mixing.train(
        create_documents_df(spark, make_document_rows(["a", "a", "a", "b"] * 200))
    )
    probabilities = [
        10**score
        for score in score_texts(
            spark, bernoulli_model, ["a", "b", "", "c", "a a", "ab"]
        )
    ]
    assert sum(probabilities) <= 1 and probabilities[:2] == pytest.approx(
        [0.75, 0.25], abs=0.05
    )


def test_score_covers_full_text_and_ignores_case_and_spacing(spark, model):
    passage = generate_text(7, 1000) + " "
    scores = score_texts(
        spark,
        model,
        [None, " ", "Kari  MO\n", "kari mo", passage, passage * 2, passage * 1000],
    )
    assert scores[0] == scores[1] < 0 and scores[2] == scores[3]
    assert scores[6] == pytest.approx(
        scores[4] + 999 * (scores[5] - scores[4]), rel=1e-9
    )


def test_model_is_comparable_to_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_df = queries.language_model_scores(spark, str(data_dir / "sf0.01")).filter(
        "held_out"
    )
    [(score_ratio, median_bits_per_byte)] = collect_sorted_tuples(
        held_out_df.agg(F.sum("score") / F.sum("base_score"), median("bits_per_byte"))
    )
    assert score_ratio < 1.05 and median_bits_per_byte < 2.3


def test_empty_training_set_yields_eight_bits_per_byte(spark, tmp_path):
    held_out_row = next(row for row in CORPUS[10:] if is_held_out(row))
    [row] = collect_by_doc_id(
        queries.language_model_scores(
            spark, write_corpus(tmp_path / "one", [held_out_row])
        )
    ).values()
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0)
    assert row["bits_per_byte"] == pytest.approx(8)
    assert (
        collect_sorted_tuples(
            queries.language_model_scores(spark, write_corpus(tmp_path / "none", []))
        )
        == []
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 130, 2**20])
def test_word_score_sums_are_independent_of_broadcast_size(spark, broadcast_bytes):
    entries = [("a", 100, [1.0]), ("b", 10, [10.0]), ("c", 1, [100.0])]
    lexicon_df = spark.createDataFrame(
        entries, "word string, count long, figures array<double>"
    )
    docs = create_documents_df(
        spark, make_document_rows(["a A b c c new", None])
    ).select("doc_id", "text")
    sums_df = lexicon.sum_word_scores(
        docs,
        folded_words,
        lexicon_df,
        1,
        lambda unknown_df: unknown_df.withColumn("figures", lit([0.5])),
        broadcast_bytes,
    )
    assert collect_sorted_tuples(sums_df) == [(0, 6, [212.5]), (1, 0, [0.0])]
