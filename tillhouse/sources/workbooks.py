"""Read Excel workbooks in parallel from rows of ``file_path``, ``modified_at`` and ``file_bytes``.

A workbook is a ZIP file, so a single task parses it; the format limits a sheet to about a million
rows. Tasks return each sheet in chunks of bounded size, and Spark handles all further processing.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_and,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    inline_outer,
    lit,
    sort_array,
    timestamp_seconds,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions import numbers, times
from tillhouse.operators import conform
from tillhouse.runtime.tasks import register_module_by_value
from tillhouse.sources import headers
from tillhouse.sources.file_tasks import iter_rows
from tillhouse.sources.xlsx import CORRUPT_FILE_ERRORS, Workbook
from tillhouse.spec import TableSpec

register_module_by_value(__name__)

SUFFIX = ".xlsx"

FIRST_SHEET = None
ALL_SHEETS = "*"
"""A ``sheet`` argument is one of these constants or a sheet name, which cannot contain ``*``."""

_MAX_SHEET_ROWS = 2**20
_ROWS_PER_CHUNK = 8192
_CHUNK_SCHEMA = """
    file_path string, modified_at timestamp, part_no int, lead_header array<string>,
    sheet_no int, sheet_name string, header_row int, header_cells int, header array<string>, row_count int,
    rows array<struct<row_no: int, cells: map<int, struct<text: string, number: double, seconds: bigint>>>>
"""


def _iter_sheet_chunks(workbook: Workbook, part_path: str) -> Iterator[dict]:
    """Yield a sheet's non-empty rows in chunks, each with the header. An empty sheet yields one chunk."""
    header_info = None
    for rows in batched(workbook.rows(part_path), _ROWS_PER_CHUNK):
        if header_info is None:
            row_no, cells = rows[0]
            header_names = [
                cells[col_no][0] if col_no in cells else None
                for col_no in range(1, max(cells) + 1)
            ]
            header_info = {
                "header_row": row_no,
                "header_cells": len(cells),
                "header": header_names,
            }
        yield {**header_info, "row_count": len(rows), "rows": rows}
    if header_info is None:
        yield {"header_cells": 0, "header": [], "row_count": 0, "rows": []}


def _iter_workbook_chunks(content: bytes, sheet: str | None) -> Iterator[dict]:
    workbook, first_sheet_info = Workbook(content), {}
    for sheet_no, (sheet_name, part_path) in enumerate(workbook.sheets, start=1):
        if sheet_no == 1 if sheet is FIRST_SHEET else sheet in (ALL_SHEETS, sheet_name):
            for chunk in _iter_sheet_chunks(workbook, part_path):
                first_sheet_info.setdefault("lead_header", chunk["header"])
                yield {
                    "sheet_no": sheet_no,
                    "sheet_name": sheet_name,
                    **first_sheet_info,
                    **chunk,
                }
        else:
            workbook.verify(part_path)


def _parse_workbooks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, sheet: str | None
) -> Iterator[pa.RecordBatch]:
    for file in iter_rows(batches):
        chunks = enumerate(_iter_workbook_chunks(file.pop("file_bytes"), sheet))
        # Buffer all chunks: corruption may only surface at the end, and a corrupt workbook must yield no data rows.
        try:
            parsed_batches = [
                pa.RecordBatch.from_pylist([{**file, **chunk, "part_no": n}], schema)
                for n, chunk in chunks
            ]
        except CORRUPT_FILE_ERRORS:
            parsed_batches = []
        yield from parsed_batches or [
            pa.RecordBatch.from_pylist([{**file, "part_no": 0}], schema)
        ]


def _read_sheet_chunks(
    files_df: DataFrame, sheet: str | None, with_rows: bool = True
) -> DataFrame:
    """Read the selected sheets in chunks. A corrupt file yields one chunk with a null ``sheet_no``."""
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(_CHUNK_SCHEMA)
            if with_rows or field.name != "rows"
        ]
    )
    parse_partition = partial(
        _parse_workbooks, schema=to_arrow_schema(schema), sheet=sheet
    )
    return files_df.select("file_path", "modified_at", "file_bytes").mapInArrow(
        parse_partition, schema
    )


def _matches_first_header() -> Column:
    """Check whether a chunk has the same set of header names as the first sheet read from its file."""
    chunk_header, first_header = (
        array_compact(conform.strip_header_names(col(name)))
        for name in ("header", "lead_header")
    )
    return sort_array(array_distinct(chunk_header)) == sort_array(
        array_distinct(first_header)
    )


def read_cells(files_df: DataFrame, sheet: str | None = FIRST_SHEET) -> DataFrame:
    """Return one row per non-empty cell, with its address and its text, numeric or timestamp value."""
    return (
        _read_sheet_chunks(files_df, sheet)
        .select("file_path", "sheet_no", "sheet_name", inline("rows"))
        .select("*", explode("cells").alias("col_no", "cell"))
        .select(
            "file_path",
            "sheet_no",
            "sheet_name",
            "row_no",
            "col_no",
            col("cell.text").alias("text_value"),
            col("cell.number").alias("number_value"),
            timestamp_seconds("cell.seconds").alias("time_value"),
        )
    )


def list_sheets(files_df: DataFrame) -> DataFrame:
    """Return one row per sheet. ``continues_first`` flags later sheets with data and the first sheet's header."""
    data_row_count = greatest(F.sum("row_count") - 1, lit(0))
    is_continuation = (
        (col("sheet_no") > 1) & (data_row_count > 0) & bool_and("same_header")
    )
    return (
        _read_sheet_chunks(files_df, ALL_SHEETS, with_rows=False)
        .where(col("sheet_no").isNotNull())
        .withColumn("same_header", _matches_first_header())
        .groupBy("file_path", "sheet_no", "sheet_name", "header_cells")
        .agg(
            data_row_count.alias("data_rows"), is_continuation.alias("continues_first")
        )
    )


def check(
    files_df: DataFrame, spec: TableSpec, sheet: str | None = FIRST_SHEET
) -> DataFrame:
    """Return the same ``status`` and ``missing_columns`` as ``scan``, without emitting cell data from tasks."""
    first_chunks_df = _read_sheet_chunks(files_df, sheet, with_rows=False).where(
        col("part_no") == 0
    )
    validated_df = headers.validate_headers(
        first_chunks_df, spec, col("sheet_no").isNotNull(), col("header")
    )
    return validated_df.select("file_path", "status", "missing_columns")


def _cell_as_long(cell: Column) -> Column:
    return coalesce(
        numbers.truncate_to_long(cell["number"]), numbers.parse_truncated(cell["text"])
    )


def _cell_as_double(cell: Column) -> Column:
    return coalesce(
        numbers.non_finite_to_null(cell["number"]), numbers.parse_double(cell["text"])
    )


def _cell_as_text(cell: Column, field: StructField) -> Column:
    if not conform.time_kind(field):
        return cell["text"]
    return coalesce(
        cell["text"], times.format_timestamp(timestamp_seconds(cell["seconds"]))
    )


def _cast_cells(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast cells to the source schema.

    Text cells are parsed leniently. Numeric and timestamp cells become null in columns of another kind.
    """
    schema = spec.source_schema
    string_columns = {
        name: _cell_as_text(col(name), schema[name])
        for name in conform.get_field_names_by_type(schema, StringType)
    }
    typed_df = conform.cast_numeric_columns(
        df.withColumns(string_columns), schema, _cell_as_long, _cell_as_double
    )
    return conform.normalize_declared_times(
        conform.parse_time_formats(typed_df, schema, spec.time_formats), schema
    )


def scan(
    files_df: DataFrame, spec: TableSpec, sheet: str | None = FIRST_SHEET
) -> DataFrame:
    """Read typed rows from one sheet per workbook, with the schema described in ``LandedFiles.scan``.

    With ``ALL_SHEETS``, append records from later sheets whose header names match the first sheet's.
    """
    chunks_df = _read_sheet_chunks(files_df, sheet)
    record_no = (col("row_no") - col("header_row")).cast("bigint")
    is_first_chunk = col("part_no") == 0
    if sheet == ALL_SHEETS:
        chunks_df = chunks_df.where(is_first_chunk | _matches_first_header())
        record_no += (col("sheet_no") - 1).cast("bigint") * _MAX_SHEET_ROWS
    records_df = (
        headers.validate_headers(
            chunks_df, spec, col("sheet_no").isNotNull(), col("header")
        )
        .select("*", inline_outer(headers.null_unless_accepted("rows")))
        .where(is_first_chunk | (col("row_no") > col("header_row")))
        .select(
            *headers.FILE_COLUMNS,
            coalesce(record_no, lit(0)).alias("record_no"),
            *(
                try_element_at("cells", col("position")[name]).alias(name)
                for name in spec.source_columns
            ),
        )
    )
    return _cast_cells(records_df, spec)
