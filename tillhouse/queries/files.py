"""Read and validate landed files and sheet rows without loading them into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators import sheets
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tillhouse.runtime.tasks import ensure_parallelism
from tillhouse.sources import csv_files, workbooks
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landed import LandedFiles, data_rows

SHEET_NUMBERS = (
    "id",
    "order_num",
    "order_id",
    "user_id",
    "product_id",
    "add_to_cart_order",
    "reordered",
    "total_amount",
    "days_since_prior_order",
)
SHEET_FIELDS = {
    field.name: field for spec in (ORDERS, ORDER_ITEMS) for field in spec.source_schema
}


def _read_landed_files(spark: SparkSession, sf_dir: str) -> LandedFiles:
    return LandedFiles(Dataset(spark, sf_dir).table("landed_files"))


def _read_sheet_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_parallelism(Dataset(spark, sf_dir).table("sheet_rows"))


def check_required_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each landed file to its table and check that it is readable and has the required columns.

    The check uses each file's own header: reordered and extra columns are allowed, and missing
    columns are listed. ``status`` is accepted, missing_columns, unreadable, or ignored for a file
    that maps to no table. The load rejects exactly the files that fail this check.
    """
    return _read_landed_files(spark, sf_dir).check(TABLES)


def read_products_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all accepted product files with the declared schema; malformed values become null.

    Columns are mapped by each file's header without schema inference, so a department ``007`` stays
    a string. Returns one row per non-empty line, with its source file and ``record_no`` in that file.
    """
    return data_rows(_read_landed_files(spark, sf_dir).scan(PRODUCTS)).drop(
        "modified_at"
    )


def strict_csv_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which product files would fail strict schema validation, and why.

    Permissive parsing hides extra columns, records with the wrong field count and non-numeric ids.
    This job counts them per accepted file as an early warning of schema drift.
    """
    return csv_files.check_strict_schema(
        _read_landed_files(spark, sf_dir).csv_records(PRODUCTS), PRODUCTS
    )


def read_workbook_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all non-empty cells from the first sheet of every readable workbook.

    Returns one row per cell, with its address and exactly one text, numeric or time value. Use it
    to inspect raw file contents before header mapping and type casting.
    """
    return workbooks.read_cells(
        _read_landed_files(spark, sf_dir).workbook_contents()
    ).drop("sheet_no", "sheet_name")


def read_item_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read typed rows from all accepted order item workbooks, before validation rules are applied.

    Returns one row per non-empty row below the header, with its source file and its offset from the
    header as ``record_no``. Use it to trace a curated or quarantined item back to its source.
    """
    return data_rows(_read_landed_files(spark, sf_dir).scan(ORDER_ITEMS)).drop(
        "modified_at"
    )


def read_order_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read typed rows from all accepted order workbooks, including continuation sheets.

    Some senders split a month across several sheets, but the default load reads only the first.
    This job also reads each later sheet that has the same header names.
    """
    files = LandedFiles(
        Dataset(spark, sf_dir).table("landed_files"), sheet=workbooks.ALL_SHEETS
    )
    return data_rows(files.scan(ORDERS)).drop("modified_at")


def workbook_sheet_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all sheets in every readable workbook to reveal data that the load skips.

    Returns one row per sheet in tab order, with its header size and data row count.
    ``continues_first`` flags later sheets with the same header as the first, which likely contain
    orders or items that are not being loaded.
    """
    return workbooks.list_sheets(_read_landed_files(spark, sf_dir).workbook_contents())


def coerce_sheet_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map sheet cells to columns by header name and coerce them to numeric types.

    Unparseable values become null instead of failing the job. Ids are truncated to integers with no
    precision loss for large values. Returns one row per sheet row, with null for missing columns.
    """
    schema = StructType([SHEET_FIELDS[name] for name in SHEET_NUMBERS])
    return sheets.cast_cells(_read_sheet_rows(spark, sf_dir), schema).select(
        "row_id", *SHEET_NUMBERS
    )


def normalize_sheet_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize the date and timestamp cells of sheet rows to a standard format.

    Dates may use dashes, or slashes with the year first or last. Dates keep their calendar day,
    timestamps are converted to UTC, and unparseable values become null. Returns one row per sheet
    row and time column.
    """
    return sheets.extract_time_cells(_read_sheet_rows(spark, sf_dir)).select(
        "row_id", "column_name", "time_text"
    )


def coercion_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values that type coercion converts to null, per sheet and column.

    Coercion fails silently, so a sender switching to ``1,234.50`` would otherwise only show up as
    rejected rows. This job classifies each column's cells as blank, lost or kept, and includes the
    first lost value as a sample.
    """
    return sheets.measure_coercion_loss(
        _read_sheet_rows(spark, sf_dir), StructType(list(SHEET_FIELDS.values()))
    )
