"""Batch and streaming readers for a folder of Parquet tables, each named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse.runtime import folders
from tillhouse.spec import TableSpec

FEED_ORDER_COLUMNS = ("batch_no", "line_id")
"""Columns that sort feed lines in the order they were sent."""

# By default a file stream skips new files that are more than a week older than the latest one.
_MAX_FILE_AGE = "36500d"

_FEED_FIELDS = [
    StructField("line_id", LongType()),
    StructField("batch_no", IntegerType()),
    StructField("landed_at", TimestampType()),
]

_SCHEMAS = {
    "landed_files": "file_path string, modified_at timestamp, file_bytes binary",
    "sheet_rows": (
        "row_id bigint, sheet_id bigint, table_name string, "
        "header array<string>, cells array<string>"
    ),
    "quarantine_lines": "entry_id bigint, table_name string, json_text string",
    "bucket_objects": (
        "bucket_name string, object_key string, size_bytes bigint, last_modified timestamp"
    ),
    "catalog_entries": (
        "bucket_name string, table_name string, table_path string, updated_at timestamp"
    ),
}


def build_feed_schema(spec: TableSpec) -> StructType:
    """Build a feed's schema: ingestion metadata followed by the table's source columns."""
    source_fields = [
        StructField(field.name, field.dataType) for field in spec.source_schema
    ]
    return StructType(_FEED_FIELDS + source_fields)


@dataclass(frozen=True)
class Dataset:
    """The tables of one shop. Each may be a single file or a folder of files."""

    spark: SparkSession
    folder: str
    micro_batch_bytes: int = 64 * 2**30

    def table(self, name: str) -> DataFrame:
        """Read a fixed-schema table: landed files, sheet rows, quarantine lines or a storage listing."""
        return folders.read_parquet(self.spark, self._path(name), _SCHEMAS[name])

    def stored(self, spec: TableSpec) -> DataFrame:
        """Read the curated table written by earlier runs."""
        return folders.read_parquet(
            self.spark, self.stored_path(spec), spec.table_schema
        )

    def stored_path(self, spec: TableSpec) -> str:
        """Return the path of the ``stored`` table."""
        return self._path(f"stored_{spec.name}")

    def damaged(self, spec: TableSpec) -> DataFrame:
        """Read a curated table corrupted by interrupted merges and manual edits, with a ``row_id`` for each row."""
        schema = StructType([StructField("row_id", LongType()), *spec.table_schema])
        return folders.read_parquet(
            self.spark, self._path(f"damaged_{spec.name}"), schema
        )

    def feed(self, spec: TableSpec) -> DataFrame:
        """Read the pending feed lines, inferring the schema so the delivered columns can be validated."""
        return self.spark.read.parquet(
            folders.escape_glob(self._path(f"feed_{spec.name}"))
        )

    def table_stream(self, name: str) -> DataFrame:
        """Read ``table`` as a stream that picks up new files."""
        return self._stream(name, _SCHEMAS[name])

    def feed_stream(self, spec: TableSpec) -> DataFrame:
        """Read ``feed`` as a stream that picks up new files."""
        return self._stream(f"feed_{spec.name}", build_feed_schema(spec))

    def _path(self, name: str) -> str:
        return folders.join(self.folder, f"{name}.parquet")

    def _stream(self, name: str, schema: StructType | str) -> DataFrame:
        # A file stream accepts a single file only if its path is a glob pattern.
        pattern = folders.join(folders.escape_glob(self.folder), f"{{{name}}}.parquet")
        reader = self.spark.readStream.schema(schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        return reader.option("maxBytesPerTrigger", self.micro_batch_bytes).parquet(
            pattern
        )
