"""A smoothed unigram model over exact word counts, used as a baseline for other language models."""

from math import log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit

from tillhouse.llm.arrays import folded_words
from tillhouse.llm.columns import sanitize_utf8
from tillhouse.llm.lexicon import count_words, sum_word_scores
from tillhouse.llm.steps import materialize_step


def score_documents(
    docs_df: DataFrame,
    train_df: DataFrame,
    *passthrough_columns: Column | str,
    smoothing: float = 0.1
) -> DataFrame:
    """Score each row, returning ``doc_id``, passthrough columns, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    A text's tokens are its ASCII-lowercased words plus an end-of-text token. Given ``N`` training
    tokens and vocabulary size ``V``, a token seen ``c`` times adds log10((c + s) / (N + s * (V + 1)))
    to the score, where ``s`` is ``smoothing``. Null or empty text has only the end-of-text token.
    Duplicate rows count each time, and every score is 0 if the training set is empty.
    """
    counts_df = materialize_step(
        count_words(
            train_df.select(lit(0).alias("label"), sanitize_utf8().alias("text")),
            folded_words,
        )
    )
    end_token_count = train_df.count()
    word_count, vocab_size = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    denominator = (
        word_count
        + end_token_count
        + smoothing * (vocab_size + min(end_token_count, 1) + 1)
    )

    lexicon_df = counts_df.withColumn(
        "figures", array(lit(1.0), F.log10((col("count") + smoothing) / denominator))
    )
    texts_df = docs_df.select(
        "doc_id", *passthrough_columns, sanitize_utf8().alias("text")
    )
    oov_scores = array(lit(0.0), lit(log10(smoothing / denominator)))
    totals_df = sum_word_scores(
        texts_df,
        folded_words,
        lexicon_df,
        2,
        lambda df: df.withColumn("figures", oov_scores),
    )
    return totals_df.select(
        *texts_df.drop("text").columns,
        (col("n_words") + 1).alias("n_tokens"),
        (col("figures")[0].cast("long") + min(end_token_count, 1)).alias("n_known"),
        lit(word_count + end_token_count).cast("long").alias("train_tokens"),
        (col("figures")[1] + log10((end_token_count + smoothing) / denominator)).alias(
            "base_score"
        ),
    )
