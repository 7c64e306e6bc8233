"""File header validation shared by all source formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, struct, when

from tillhouse.operators import conform
from tillhouse.spec import TableSpec

ACCEPTED = "accepted"
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"
MALFORMED = "malformed"
IGNORED = "ignored"

FILE_COLUMNS = ("file_path", "modified_at", "status", "missing_columns")


def validate_headers(
    files_df: DataFrame, spec: TableSpec, is_readable: Column, header: Column
) -> DataFrame:
    """Add ``status``, ``missing_columns``, ``header_width`` and each declared column's ``position``.

    This runs once per file, before its records are exploded, so fields can be looked up by index.
    """
    header_names = col("_names")
    positions = [
        conform.find_header_position(header_names, name).alias(name)
        for name in spec.source_columns
    ]
    status = (
        when(~is_readable, UNREADABLE)
        .when(col("missing_columns").isNotNull(), MISSING_COLUMNS)
        .otherwise(ACCEPTED)
    )
    return (
        files_df.withColumn("_names", conform.strip_header_names(header))
        .withColumns(
            {
                "missing_columns": when(
                    is_readable,
                    conform.find_missing_columns(header_names, spec.required),
                ),
                "header_width": array_size(header_names),
                "position": struct(*positions),
            }
        )
        .withColumn("status", status)
        .drop("_names")
    )


def null_unless_accepted(records_column: str) -> Column:
    """Return a file's array of records, or null if the file was rejected."""
    return when(col("status") == ACCEPTED, col(records_column))
