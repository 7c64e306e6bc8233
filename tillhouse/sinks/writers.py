"""Write options shared by the sinks, and helpers for exporting results."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from tillhouse.runtime import folders

PRECISE_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
"""Options that preserve microseconds in text formats, which default to millisecond precision."""

_COMPLETE_MARKER = "_COMPLETE"
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **PRECISE_TIMESTAMP_OPTIONS,
}


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Set append mode with a random attempt ID, so files left by an earlier, killed write are not committed.

    Hadoop commits everything in ``_temporary/<attempt>``, and the attempt ID defaults to 0.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def export_csv(df: DataFrame, folder: str, order: Sequence[Column] = ()) -> None:
    """Write a DataFrame to a new folder as CSV with a header; part files follow the given sort order."""
    ordered = df.orderBy(*order) if order else df
    ordered.write.options(**_LOSSLESS_CSV_OPTIONS).csv(folder)


def export_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to a new folder as Parquet and read it back."""
    df.write.parquet(folder)
    return folders.read_parquet(df.sparkSession, folder, df.schema)


def write_once(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame unless an earlier attempt completed, and return the stored data."""
    spark = df.sparkSession
    if not is_complete(spark, folder):
        df.write.mode("overwrite").parquet(folder)
        folders.touch(spark, folders.join(folder, _COMPLETE_MARKER))
    return folders.read_parquet(spark, folder, df.schema)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``write_once`` has finished writing this folder."""
    return folders.exists(spark, folders.join(folder, _COMPLETE_MARKER))
