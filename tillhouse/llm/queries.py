"""Predefined corpus jobs. Each reads ``documents``, ``labels`` or ``embeddings`` from a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, xxhash64

from tillhouse.llm import (
    chunk_reuse,
    context_mixing,
    jaccard,
    language,
    mixing,
    permutation_index,
    pseudonyms,
    quality,
    token_counts,
    unigram,
)
from tillhouse.llm.byte_bpe import default_tokenizer_path
from tillhouse.llm.columns import assign_fold
from tillhouse.llm.steps import materialize_step
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime import folders
from tillhouse.runtime.tasks import ensure_parallelism

QUALITY_THRESHOLD = 0.3
TOKEN_LIMIT = 1024
TRAINING_MIX = mixing.MixConfig(weights=(3, 1, 2), share=1.5, most_copies=2)
PSEUDONYM_SECRET_CONF = "spark.tillhouse.pseudonyms.secret"

# For demo runs only. This key is public and provides no protection.
_DEMO_KEY = "tillhouse-trial-key"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the dataset folder."""
    return spark.read.parquet(
        folders.escape_glob(folders.join(sf_dir, f"{name}.parquet"))
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key set in the session's ``PSEUDONYM_SECRET_CONF``, falling back to the public demo key."""
    return spark.conf.get(PSEUDONYM_SECRET_CONF, _DEMO_KEY)


def train_quality_model(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> quality.QualityModel:
    """Train a quality classifier on the dataset's labels, holding out one of five folds."""
    return quality.train(
        docs_df, read_table(spark, sf_dir, "labels").filter(assign_fold(5) != 0)
    )


def encode_documents(docs_df: DataFrame) -> DataFrame:
    """Tokenize each text into ``ids`` and ``n_tokens``, with digests of the ids and the decoded text."""
    encoded_df = chunk_reuse.encode(docs_df, default_tokenizer_path(), digests=True)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors_df = read_table(spark, sf_dir, "embeddings")
    return permutation_index.search(
        permutation_index.build_index(vectors_df),
        vectors_df.filter(col("vec_id") % 20 == 0),
        k=20,
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allocate words per document for a training mix 1.5 times the corpus size, with at most two copies of each."""
    return mixing.plan_mix(read_table(spark, sf_dir, "documents"), TRAINING_MIX)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests to verify both steps."""
    encoded_df = encode_documents(
        ensure_parallelism(read_table(spark, sf_dir, "documents"))
    )
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_chunks", "n_reused"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality and flag the held-out fold (one of five)."""
    docs_df = read_table(spark, sf_dir, "documents")
    scored_df = quality.with_scores(
        ensure_parallelism(docs_df), train_quality_model(spark, docs_df, sf_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        (assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 85% Jaccard similarity on four-word shingles."""
    return jaccard.find_components(
        ensure_parallelism(read_table(spark, sf_dir, "documents")),
        jaccard.SimilarityConfig(width=4, percent=85),
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document and list the PII types that were replaced."""
    pseudonymized_df = pseudonyms.pseudonymize(
        read_table(spark, sf_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized_df.select(
        "doc_id", "text", size("replaced").cast("long").alias("n_replaced"), "replaced"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a context-mixing model and a unigram baseline, both trained on nine of ten folds."""
    docs_df = ensure_parallelism(read_table(spark, sf_dir, "documents")).withColumn(
        "content", xxhash64("text")
    )
    train_df = docs_df.filter(assign_fold(10) != 0)
    mixing_scores_df = context_mixing.with_scores(
        docs_df, context_mixing.train(train_df), "doc_id", "content"
    )
    mixing_scores_df = materialize_step(mixing_scores_df).dropDuplicates(
        ["doc_id", "content"]
    )
    joined_df = lookup_join(
        unigram.score_documents(docs_df, train_df, "content"),
        mixing_scores_df,
        ["doc_id", "content"],
    )
    held_out = (assign_fold(10) == 0).alias("held_out")
    metric_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return joined_df.select("doc_id", held_out, *metric_columns)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in every document and flag those that exceed a 1,024-token context window."""
    counts_df = token_counts.with_token_counts(
        ensure_parallelism(read_table(spark, sf_dir, "documents")),
        default_tokenizer_path(),
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document and flag the held-out fold (one of three)."""
    docs_df = ensure_parallelism(read_table(spark, sf_dir, "documents"))
    predictions_df = language.identify(docs_df, docs_df.filter(assign_fold(3) != 1))
    return predictions_df.select(
        "doc_id", (assign_fold(3) == 1).alias("held_out"), "lang_pred", "score"
    )
