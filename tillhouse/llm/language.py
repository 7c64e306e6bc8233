"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
(OOV) word is scored by the mean log frequency of its longest known n-grams. Counts are exact and
cover all training texts. They stay in DataFrames, so the vocabulary can be arbitrarily large.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    concat,
    element_at,
    explode,
    length,
    lit,
    log10,
    rint,
    sequence,
    sqrt,
    substring,
    transform,
    when,
)

from tillhouse.llm.arrays import EncodedWords, to_list_array, split_words
from tillhouse.llm.columns import let, sanitize_utf8
from tillhouse.llm.lexicon import count_words, sum_word_scores
from tillhouse.llm.steps import materialize_step
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"

# Pseudocount for terms unseen in a language, relative to the largest language's total count.
_ABSENT_PSEUDOCOUNT = 0.2
# Log frequencies are rounded to multiples of 1 / scale, so their sums are exact in any order.
_QUANTIZATION_SCALE = 2**16
# Scripts without spaces produce very long runs of letters, which are split into words of this length.
_MAX_WORD_LENGTH = 32


def identify(
    docs: DataFrame, training_docs: DataFrame, max_ngram_width: int = 5
) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and a confidence ``score`` from 0 to 1.

    The candidate languages are the values of ``lang`` in ``training_docs``; unlabelled rows are
    ignored. Words are lowercased runs of letters and marks. The result is ``und`` with score 0 if the
    text has no letters or there are no candidate languages. Ties go to the language that sorts first.
    Duplicate rows are counted separately, and other columns are ignored.
    """
    labelled = training_docs.filter(col("lang").isNotNull())
    languages = sorted(
        row["lang"] for row in labelled.select("lang").distinct().collect()
    )
    if not languages:
        return docs.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )

    label = (array_position(lit(languages), col("lang")) - 1).alias("label")
    label_counts = count_words(
        labelled.select(label, sanitize_utf8().alias("text")), letter_words
    )
    lang_indices = range(len(languages))
    counts_by_lang = array(
        *(
            F.sum(when(col("label") == i, col("count")).otherwise(0))
            for i in lang_indices
        )
    )
    word_counts = materialize_step(
        label_counts.groupBy("word").agg(
            F.sum("count").alias("count"), counts_by_lang.alias("counts")
        )
    )
    doc_scores = sum_word_scores(
        docs.select("doc_id", sanitize_utf8().alias("text")),
        letter_words,
        _with_log_frequencies(word_counts, lang_indices),
        len(languages),
        lambda oov_words: _back_off(
            oov_words, word_counts, lang_indices, max_ngram_width
        ),
    )

    best_score = array_max("figures")
    has_words = col("n_words") > 0
    # Words are not independent evidence, so divide score margins by the square root of the word count.
    margins = transform("figures", lambda score: (score - best_score) / sqrt("n_words"))
    normalizer = aggregate(
        margins, lit(0.0), lambda acc, margin: acc + F.pow(10.0, margin)
    )
    best_lang = element_at(
        lit(languages), array_position("figures", best_score).cast("int")
    )
    return doc_scores.select(
        "doc_id",
        when(has_words, best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_words, 1 / normalizer).otherwise(0.0).alias("score"),
    )


def letter_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts into lowercased runs of letters and marks. The regexes run once per distinct token."""
    tokens = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\p{L}\p{M}]+", " "
    )
    if (pc.max(pc.utf8_length(normalized)).as_py() or 0) > _MAX_WORD_LENGTH:
        normalized = pc.replace_substring_regex(
            normalized, f"[^ ]{{{_MAX_WORD_LENGTH}}}", r"\0 "
        )
    runs = split_words(normalized)
    has_letter = pc.match_substring_regex(runs.vocabulary, r"\p{L}").to_numpy(
        zero_copy_only=False
    )[runs.codes]
    codes_by_token = to_list_array(
        runs.codes[has_letter],
        np.bincount(runs.rows[has_letter], minlength=len(normalized)),
    )
    word_codes = codes_by_token.take(tokens.codes)
    rows = np.repeat(tokens.rows, word_codes.value_lengths().to_numpy())
    return EncodedWords(rows, word_codes.flatten().to_numpy(), runs.vocabulary)


def _sum_counts(lang_indices: Sequence[int]) -> Column:
    return array(*(F.sum(col("counts")[i]) for i in lang_indices)).alias("counts")


def _with_log_frequencies(df: DataFrame, lang_indices: Sequence[int]) -> DataFrame:
    """Add ``figures``, the row's log10 relative frequency in each language, computed from ``counts``."""
    totals = [
        float(total or 1) for total in df.agg(_sum_counts(lang_indices)).first()[0]
    ]

    def log_frequency(lang_index: int) -> Column:
        count = col("counts")[lang_index]
        frequency = when(count > 0, count / totals[lang_index]).otherwise(
            _ABSENT_PSEUDOCOUNT / max(totals)
        )
        return rint(log10(frequency) * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE

    return df.withColumn("figures", array(*map(log_frequency, lang_indices)))


def _char_ngrams(width: int) -> Column:
    """Return the character n-grams of the space-padded ``word``, including the truncated ones at the end."""
    return let(
        concat(lit(" "), "word", lit(" ")),
        lambda padded: transform(
            sequence(lit(1), length(padded)), lambda pos: substring(padded, pos, width)
        ),
    )


def _back_off(
    oov_words: DataFrame,
    word_counts: DataFrame,
    lang_indices: Sequence[int],
    max_width: int,
) -> DataFrame:
    """Score each OOV word by the mean ``figures`` of its longest known n-grams, at worst just its padding spaces."""
    scored = [oov_words.limit(0).withColumn("figures", lit(None).cast("array<double>"))]
    ngrams = word_counts.select(
        explode(_char_ngrams(max_width)).alias("gram"), "counts"
    )
    for width in range(max_width, 0, -1):
        if oov_words.isEmpty():
            break
        # Every n-gram is a prefix of a longer one, so roll up the counts instead of rescanning the words.
        ngrams = materialize_step(
            ngrams.groupBy(substring("gram", 1, width).alias("gram")).agg(
                _sum_counts(lang_indices)
            )
        )
        model = _with_log_frequencies(
            ngrams.filter(length("gram") == width), lang_indices
        ).drop("counts")
        matched = lookup_join(
            oov_words.select("word", explode(_char_ngrams(width)).alias("gram")),
            model,
            "gram",
            "inner",
        )
        means = (
            rint(avg(col("figures")[i]) * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
            for i in lang_indices
        )
        scored.append(
            materialize_step(
                matched.groupBy("word").agg(array(*means).alias("figures"))
            )
        )
        oov_words = materialize_step(oov_words.join(scored[-1], "word", "left_anti"))
    return union_by_name(scored)
