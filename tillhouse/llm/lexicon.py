"""Corpus word counts and per-document sums of word scores, for vocabularies of any size."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    zip_with,
)

from tillhouse.llm.arrays import Splitter, to_list_array, iter_batch_slices
from tillhouse.llm.steps import materialize_step
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

_MAX_BROADCAST_WORD_LENGTH = 56
_BYTES_PER_SCORE = 8


def count_words(docs: DataFrame, tokenize: Splitter) -> DataFrame:
    """Return the ``count`` of each ``word`` in ``text``, grouped by the integer ``label``."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = []
            for chunk in (
                batch[row_slice] for row_slice in iter_batch_slices(batch["text"])
            ):
                words = tokenize(chunk["text"])
                keys = (
                    chunk["label"].to_numpy().astype(np.int64)[words.rows] << 32
                    | words.codes
                )
                keys, counts = np.unique(keys, return_counts=True)
                chunk_counts.append(
                    pa.table(
                        {
                            "label": keys >> 32,
                            "word": words.vocabulary.take(keys % 2**32),
                            "n": counts,
                        }
                    )
                )
            batch_counts = (
                pa.concat_tables(chunk_counts)
                .group_by(["label", "word"], use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from batch_counts.select(["label", "word", "n_sum"]).to_batches()

    partial_counts = docs.select("label", "text").mapInArrow(
        count_per_batch, "label long, word string, n_sum long"
    )
    return partial_counts.groupBy("label", "word").agg(F.sum("n_sum").alias("count"))


def sum_word_scores(
    docs: DataFrame,
    tokenize: Splitter,
    lexicon: DataFrame,
    num_scores: int,
    score_oov: Callable[[DataFrame], DataFrame],
    broadcast_bytes: int = 2**25,
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``figures``, the element-wise sum of its words' score arrays.

    ``lexicon`` is a materialized table of ``word``, ``count`` and ``figures`` (``num_scores`` values
    per word). ``score_oov`` adds ``figures`` to a table of out-of-vocabulary words. The most frequent
    words, up to ``broadcast_bytes``, are broadcast and looked up in each task. The rest are joined,
    so the limit never affects the result and hot keys stay out of the join.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
        _select_top_words(lexicon, num_scores, broadcast_bytes)
    )

    def score_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_words, scores = broadcast_lexicon.value
        index = pd.Index(frequent_words.to_numpy(zero_copy_only=False), dtype=object)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            words, num_rows = tokenize(chunk["text"]), len(chunk)
            positions = index.get_indexer(
                words.vocabulary.to_numpy(zero_copy_only=False)
            )
            sums = [
                np.bincount(words.rows, column[words.codes], num_rows)
                for column in scores[positions].T
            ]
            is_rare = (positions < 0)[words.codes]
            rare_words = words.vocabulary.take(words.codes[is_rare])
            new_columns = {
                "n_words": pa.array(np.bincount(words.rows, minlength=num_rows)),
                "figures": to_list_array(
                    np.stack(sums, axis=1, dtype=np.float64).ravel(),
                    np.full(num_rows, num_scores),
                ),
                "rare": to_list_array(
                    rare_words, np.bincount(words.rows[is_rare], minlength=num_rows)
                ),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in chunk.schema.names if name != "text"}
                | new_columns
            )

    schema = (
        docs.drop("text").schema.toDDL()
        + ", n_words long, figures array<double>, rare array<string>"
    )
    # Materialize the generated ids before use so they stay stable.
    partial_scores = materialize_step(
        docs.mapInArrow(score_frequent_words, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_occurrences = partial_scores.select("row", explode("rare").alias("word"))
    known_words = lexicon.select("word", "figures")
    oov_words = materialize_step(
        rare_occurrences.select("word")
        .distinct()
        .join(known_words, "word", "left_anti")
    )
    rare_scores = (
        lookup_join(
            rare_occurrences,
            known_words.unionByName(score_oov(oov_words)),
            "word",
            "inner",
        )
        .groupBy("row")
        .agg(
            array(*(F.sum(col("figures")[i]) for i in range(num_scores))).alias("rest")
        )
    )
    total_scores = coalesce(zip_with("figures", "rest", lambda x, y: x + y), "figures")
    return (
        partial_scores.drop("rare")
        .join(rare_scores, "row", "left")
        .withColumn("figures", total_scores)
        .drop("row", "rest")
    )


def _select_top_words(
    lexicon: DataFrame, num_scores: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent short words guaranteed to fit in ``max_bytes``, and their scores plus a final zero row."""
    short_words = lexicon.where(octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    bucketed = short_words.withColumn("grade", floor(4 * log2("count")))
    capacity = max_bytes // (_MAX_BROADCAST_WORD_LENGTH + _BYTES_PER_SCORE * num_scores)
    selected_buckets = []
    for bucket, num_words in sorted(
        bucketed.groupBy("grade").agg(count("*")).collect(), reverse=True
    ):
        capacity -= num_words
        if capacity >= 0:
            selected_buckets.append(bucket)
    table = (
        bucketed.where(col("grade").isin(selected_buckets))
        .select("word", "figures")
        .toArrow()
    )
    scores = (
        table["figures"].combine_chunks().flatten().to_numpy().reshape(-1, num_scores)
    )
    return table["word"].combine_chunks(), np.pad(scores, ((0, 1), (0, 0)))
