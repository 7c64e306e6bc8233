"""Schema conformance for raw data: validate column names, map values to columns, and cast types."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    lit,
    nullif,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from tillhouse.functions import numbers, times
from tillhouse.functions.text import concat_matching_names, strip

ColumnParser = Callable[[Column], Column]
"""Parses a raw column into typed values, returning null for invalid input."""


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns that its table requires."""

    def __init__(self, table: str, missing: Sequence[str]):
        super().__init__(f"Input for {table} lacks the columns: {', '.join(missing)}")
        self.table = table
        self.missing = list(missing)


def require_columns(df: DataFrame, table: str, required: Iterable[str]) -> None:
    """Raise an error listing any missing required columns. Matching is case-sensitive; extra columns are allowed."""
    present = set(df.columns)
    if missing := [name for name in required if name not in present]:
        raise MissingColumnsError(table, missing)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every column name."""
    return df.toDF(*(name.strip() for name in df.columns))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_columns = get_field_names_by_type(df.schema, DoubleType)
    return df.withColumns(
        {name: numbers.nan_to_null(col(name)) for name in double_columns}
    )


def strip_header_names(header: Column) -> Column:
    """Strip leading and trailing whitespace from every name in a header array."""
    return transform(header, strip)


def find_missing_columns(header: Column, required: Iterable[str]) -> Column:
    """Return the required columns missing from a header, comma-separated, or null if none are missing."""
    return concat_matching_names(
        {name: ~array_contains(header, name).eqNullSafe(True) for name in required}
    )


def find_header_position(header: Column, name: Column | str) -> Column:
    """Return the 1-based position of the first occurrence of ``name`` in a header, or null if absent."""
    return nullif(array_position(header, name), lit(0)).cast("int")


def is_date_column_name(name: Column) -> Column:
    """Check whether the name indicates a date column."""
    return name.rlike(r"(?i)\Adate\z")


def is_time_name(name: Column) -> Column:
    """Check whether the name indicates a date or timestamp column."""
    return is_date_column_name(name) | name.rlike("(?i)timestamp")


def normalize_times(df: DataFrame, column: str, is_date: Column) -> DataFrame:
    """Normalize mixed-format date or timestamp strings. Unparseable values become null.

    Dates keep their calendar day and timestamps are converted to UTC. Each step uses a separate
    projection so that its result is evaluated once, however often the next step references it.
    """
    text = col(column)
    normalized = when(is_date, times.parse_day(text).cast("string")).otherwise(
        times.format_timestamp(col("_instant"))
    )
    return (
        df.withColumn(column, times.normalize_date_prefix(text))
        .withColumn("_instant", when(~is_date, times.parse_instant(text)))
        .withColumn(column, normalized)
        .drop("_instant")
    )


def time_kind(field: StructField) -> str | None:
    """Return ``day`` or ``instant`` for a string field declared as a date or timestamp, otherwise None."""
    return field.metadata.get("time")


def get_field_names_by_type(schema: StructType, data_type: type[DataType]) -> list[str]:
    """Return the names of the fields whose type is an instance of ``data_type``."""
    return [field.name for field in schema if isinstance(field.dataType, data_type)]


def cast_numeric_columns(
    df: DataFrame, schema: StructType, to_long: ColumnParser, to_double: ColumnParser
) -> DataFrame:
    """Parse the schema's numeric columns and cast them to their declared types. Values that overflow become null.

    Each parser is applied once, to an array of all its columns. Inlining the parsers per column
    would generate a method too large for the JVM to compile.
    """
    for data_type, parser in ((IntegralType, to_long), (DoubleType, to_double)):
        if names := get_field_names_by_type(schema, data_type):
            casts = {
                name: col("_values")[i].try_cast(schema[name].dataType)
                for i, name in enumerate(names)
            }
            df = (
                df.withColumn("_values", transform(array(*names), parser))
                .withColumns(casts)
                .drop("_values")
            )
    return df


def normalize_declared_times(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply ``normalize_times`` to the columns that the schema declares as dates or timestamps."""
    for field in filter(time_kind, schema):
        df = normalize_times(df, field.name, lit(time_kind(field) == "day"))
    return df


def parse_time_formats(
    df: DataFrame, schema: StructType, formats: Sequence[str]
) -> DataFrame:
    """Normalize values in declared date and timestamp columns that only the fallback ``formats`` can parse."""
    for field in filter(time_kind, schema) if formats else ():
        text = col(field.name)
        fallback = when(
            times.parse_instant(text).isNull(), times.parse_with_formats(text, formats)
        )
        parsed = col("_rescued")
        formatted = (
            times.to_utc_date(parsed).cast("string")
            if time_kind(field) == "day"
            else times.format_timestamp(parsed)
        )
        df = (
            df.withColumn("_rescued", fallback)
            .withColumn(field.name, coalesce(formatted, text))
            .drop("_rescued")
        )
    return df


def coerce_string_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Leniently coerce string columns to the schema's types. Malformed values never fail the job."""
    typed_df = cast_numeric_columns(
        df, schema, numbers.parse_truncated, numbers.parse_double
    )
    return normalize_declared_times(typed_df, schema)
