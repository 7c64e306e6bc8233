"""Convert raw documents to training tokens: filter, deduplicate, pseudonymize, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, for any schema. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.llm import jaccard, mixing, pseudonyms, quality, queries
from tillhouse.runtime import folders
from tillhouse.runtime.scratch import create_scratch_folder, scratch_scope
from tillhouse.runtime.tasks import ensure_parallelism
from tillhouse.sinks.writers import export_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the dataset's labels. Null text is scored as empty text."""
    model = queries.train_quality_model(
        spark, queries.read_table(spark, sf_dir, "documents"), sf_dir
    )
    return quality.accepted(ensure_parallelism(docs), model, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, plus all documents with no words.

    Two documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    """
    return jaccard.deduplicate(docs, jaccard.SimilarityConfig(width=5, percent=80))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with same-length pseudonyms, so ``n_chars`` remains valid. Nulls are preserved."""
    return docs.withColumn(
        "text",
        pseudonyms.pseudonymize_text(col("text"), queries.get_pseudonym_key(spark)),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its weight. Repeated documents keep their ID."""
    return mixing.mix_documents(docs, queries.TRAINING_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and digests of the IDs and decoded text. Null text yields no tokens."""
    return queries.encode_documents(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("pii_pseudonyms", pseudonymize),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each output to shared storage for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    output_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = export_parquet(
                stage(spark, docs, sf_dir), folders.join(output_dir, name)
            )
    return docs
