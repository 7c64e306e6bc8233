"""Parse CSV files in bulk, mapping each to the declared schema by its own header.

Spark's CSV reader maps columns by position and assumes all files share one header, so a file with
reordered columns would be silently misread. This module splits lines with native Spark expressions instead.
Files are UTF-8 with one record per line; a field may be double-quoted, with inner quotes doubled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    first,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DoubleType, IntegralType, StructField

from tillhouse.functions import numbers
from tillhouse.functions.text import empty_to_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rules import passes_rules
from tillhouse.sources import headers
from tillhouse.spec import TableSpec

SUFFIX = ".csv"

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_RECORD_METADATA_COLUMNS = (*headers.FILE_COLUMNS, "header_width", "position")


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Most lines have no quotes and use the cheaper plain split."""
    quoted = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), quoted).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _parse_header(line: Column) -> Column:
    return transform(_split_fields(line), _unquote)


def _decode_lines(is_file_start: Column) -> Column:
    """Decode ``file_bytes`` into non-empty lines, splitting on LF or CRLF. Return null for invalid UTF-8."""
    text = try_validate_utf8(col("file_bytes").cast("string"))
    without_bom = when(
        is_file_start, regexp_replace(text, _BYTE_ORDER_MARK, "")
    ).otherwise(text)
    return array_remove(split(without_bom, r"\r?\n"), "")


def _explode_records(blocks: DataFrame, spec: TableSpec) -> DataFrame:
    """Explode each block's ``lines`` into one row per record.

    Each block needs its file's ``first_line`` and ``readable`` flag, its line offset in ``before``,
    and a ``leads`` flag marking the single block that emits a row if the file is rejected.
    """
    validated = headers.validate_headers(
        blocks, spec, col("readable"), _parse_header(col("first_line"))
    )
    record_no = (col("before") + coalesce("pos", lit(0))).cast("bigint")
    fields = when(record_no > 0, _split_fields(col("col")))
    return (
        validated.select(
            *_RECORD_METADATA_COLUMNS,
            "before",
            "leads",
            posexplode_outer(headers.null_unless_accepted("lines")),
        )
        .filter(col("pos").isNotNull() | col("leads"))
        .select(
            *_RECORD_METADATA_COLUMNS,
            record_no.alias("record_no"),
            fields.alias("fields"),
        )
    )


def parse_records(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the file contents in ``file_bytes`` into one row of ``fields`` per non-empty line.

    Record 0 represents the header and has no fields; it is the only row emitted for a rejected file.
    No shuffle is required.
    """
    decoded = files.select(
        "file_path", "modified_at", _decode_lines(lit(True)).alias("lines")
    )
    block_metadata = {
        "first_line": get("lines", 0),
        "readable": col("lines").isNotNull(),
    }
    block_metadata |= {"before": lit(0), "leads": lit(True)}
    return _explode_records(decoded.withColumns(block_metadata), spec)


def parse_records_in_blocks(
    blocks: DataFrame, read_fn: Callable[[DataFrame], DataFrame], spec: TableSpec
) -> DataFrame:
    """Parse files of any size like ``parse_records``, given rows of ``file_path``, ``modified_at`` and ``block``.

    ``read_fn`` adds a block's complete lines as ``file_bytes``. The first pass only counts lines and finds
    the headers. The second parses with that metadata, so data lines are never shuffled or persisted.
    """

    def read_lines(df: DataFrame) -> DataFrame:
        return (
            read_fn(df)
            .withColumn("lines", _decode_lines(col("block") == 0))
            .drop("file_bytes")
        )

    stat_columns = array_size("lines").alias("size"), get("lines", 0).alias("first")
    block_stats = read_lines(blocks).select(*blocks.columns, *stat_columns)
    ordered_window = Window.partitionBy("file_path").orderBy("block")
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_nonempty_block = F.min(when(col("size") > 0, col("block"))).over(file_window)
    block_metadata = block_stats.select(
        *blocks.columns,
        first("first", ignorenulls=True).over(file_window).alias("first_line"),
        bool_and(col("size").isNotNull()).over(file_window).alias("readable"),
        coalesce(
            F.sum("size").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        ).alias("before"),
        (col("block") == coalesce(first_nonempty_block, lit(0))).alias("leads"),
    )
    return _explode_records(read_lines(block_metadata), spec)


def _with_string_columns(file_records: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the declared columns as strings. Missing or empty fields become null."""
    names = spec.source_columns
    raw_fields = {
        name: try_element_at("fields", col("position")[name]) for name in names
    }
    return file_records.withColumns(raw_fields).withColumns(
        {name: empty_to_null(_unquote(col(name))) for name in names}
    )


def _cast_field(field: StructField) -> Column:
    text = col(field.name)
    if isinstance(field.dataType, IntegralType):
        return numbers.parse_whole(text, field.dataType)
    return (
        numbers.parse_double(text) if isinstance(field.dataType, DoubleType) else text
    )


def scan(file_records: DataFrame, spec: TableSpec, strict: bool = False) -> DataFrame:
    """Convert the output of ``parse_records`` to typed rows, as described in ``LandedFiles.scan``.

    Invalid values become null. If ``strict``, a file that fails ``check_strict_schema`` is rejected instead.
    """
    typed_columns = [
        _cast_field(field).alias(field.name) for field in spec.source_schema
    ]
    rows = _with_string_columns(file_records, spec).select(
        *headers.FILE_COLUMNS, "record_no", *typed_columns
    )
    if not strict:
        return rows
    failed_files = check_strict_schema(file_records, spec).filter(~col("passes"))
    return (
        lookup_join(
            rows,
            failed_files.select("file_path", lit(headers.MALFORMED).alias("_refusal")),
            "file_path",
        )
        .filter(col("_refusal").isNull() | (col("record_no") == 0))
        .withColumn("status", coalesce("_refusal", "status"))
        .drop("_refusal")
    )


def check_strict_schema(file_records: DataFrame, spec: TableSpec) -> DataFrame:
    """Count strict schema violations per accepted file: extra columns, wrong field counts and failed casts."""
    cast_failures = {
        f.name: col(f.name).isNotNull() & _cast_field(f).isNull()
        for f in spec.source_schema
    }
    is_data = col("record_no") > 0
    is_ragged = array_size("fields") != col("header_width")
    violation_count = (
        col("unexpected_columns") + col("ragged_records") + col("mistyped_records")
    )
    return (
        _with_string_columns(file_records, spec)
        .groupBy("file_path")
        .agg(
            bool_and(col("status") == headers.ACCEPTED).alias("accepted"),
            count_if(is_data).alias("record_count"),
            (F.max("header_width") - len(spec.source_columns)).alias(
                "unexpected_columns"
            ),
            count_if(is_data & is_ragged).alias("ragged_records"),
            count_if(is_data & ~passes_rules(cast_failures)).alias("mistyped_records"),
        )
        .filter("accepted")
        .drop("accepted")
        .withColumn("passes", violation_count == 0)
    )
