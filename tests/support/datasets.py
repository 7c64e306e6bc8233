"""Schemas, row factories and Parquet helpers for small test datasets."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_DOUBLE = pa.float64()

_FEED_FIELDS = {"line_id": _LONG, "batch_no": _INT, "landed_at": _TIMESTAMP}
_STORED_FIELDS = {
    "order_ts": _TIMESTAMP,
    "order_date": pa.date32(),
    "ingestion_timestamp": _TIMESTAMP,
}
_PRODUCT_FIELDS = {
    "product_id": _LONG,
    "department_id": _LONG,
    "department": _TEXT,
    "product_name": _TEXT,
}
_ORDER_FIELDS = {
    "order_num": _LONG,
    "order_id": _LONG,
    "user_id": _LONG,
    "order_timestamp": _TEXT,
    "total_amount": _DOUBLE,
    "date": _TEXT,
}
_ITEM_FIELDS = {
    "id": _LONG,
    "order_id": _LONG,
    "user_id": _LONG,
    "days_since_prior_order": _DOUBLE,
    "product_id": _LONG,
    "add_to_cart_order": _INT,
    "reordered": _INT,
    "order_timestamp": _TEXT,
    "date": _TEXT,
}

SCHEMAS = {
    "feed_products": _FEED_FIELDS | _PRODUCT_FIELDS,
    "feed_orders": _FEED_FIELDS | _ORDER_FIELDS,
    "feed_order_items": _FEED_FIELDS | _ITEM_FIELDS,
    "stored_products": _PRODUCT_FIELDS | {"ingestion_timestamp": _TIMESTAMP},
    "stored_orders": _ORDER_FIELDS | _STORED_FIELDS,
    "stored_order_items": _ITEM_FIELDS | _STORED_FIELDS,
    "damaged_products": {"row_id": _LONG}
    | _PRODUCT_FIELDS
    | {"ingestion_timestamp": _TIMESTAMP},
    "damaged_orders": {"row_id": _LONG} | _ORDER_FIELDS | _STORED_FIELDS,
    "damaged_order_items": {"row_id": _LONG} | _ITEM_FIELDS | _STORED_FIELDS,
    "landed_files": {
        "file_path": _TEXT,
        "modified_at": _TIMESTAMP,
        "file_bytes": pa.binary(),
    },
    "sheet_rows": {
        "row_id": _LONG,
        "sheet_id": _LONG,
        "table_name": _TEXT,
        "header": pa.list_(_TEXT),
        "cells": pa.list_(_TEXT),
    },
    "quarantine_lines": {"entry_id": _LONG, "table_name": _TEXT, "json_text": _TEXT},
    "bucket_objects": {
        "bucket_name": _TEXT,
        "object_key": _TEXT,
        "size_bytes": _LONG,
        "last_modified": _TIMESTAMP,
    },
    "catalog_entries": {
        "bucket_name": _TEXT,
        "table_name": _TEXT,
        "table_path": _TEXT,
        "updated_at": _TIMESTAMP,
    },
}


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


STORED_AT = utc_datetime("2025-04-01 02:00")


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), path)


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def create_df(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])))


def create_long_df(spark, column_names: str, rows):
    """Create a DataFrame of 64-bit integers with the given space-separated column names."""
    columns = [pa.array(column, _LONG) for column in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, column_names.split()))


def make_product(product_id, department="Pantry", name="Tea", **more) -> dict:
    values = {"department_id": 1, "department": department, "product_name": name}
    return {"product_id": product_id, **values, **more}


def make_order(order_id, day="2025-03-01", amount=10.0, **more) -> dict:
    time_fields = {"order_timestamp": f"{day} 10:00:00", "date": day}
    return {
        "order_num": 1,
        "order_id": order_id,
        "user_id": 1,
        "total_amount": amount,
        **time_fields,
        **more,
    }


def make_item(item_id, order_id=1, product_id=1, day="2025-03-01", **more) -> dict:
    keys = {"id": item_id, "order_id": order_id, "user_id": 1, "product_id": product_id}
    cart_fields = {
        "days_since_prior_order": None,
        "add_to_cart_order": 1,
        "reordered": 0,
    }
    return {
        **keys,
        **cart_fields,
        "order_timestamp": f"{day} 10:00:00",
        "date": day,
        **more,
    }


def stored(row: dict, **more) -> dict:
    """Return a source row with the derived columns and ingestion timestamp a previous run would have added."""
    derived = {}
    if "order_timestamp" in row:
        order_date = row["date"] and date.fromisoformat(row["date"])
        derived = {
            "order_ts": utc_datetime(row["order_timestamp"]),
            "order_date": order_date,
        }
    return {**row, **derived, "ingestion_timestamp": STORED_AT, **more}


def feed(batches: dict[int, list[dict]]) -> list[dict]:
    """Flatten batches into feed rows with line IDs, batch numbers and monthly landing timestamps."""
    return [
        {
            "line_id": 1000 * batch_no + n,
            "batch_no": batch_no,
            "landed_at": utc_datetime(f"2025-{4 + batch_no:02}-01"),
            **row,
        }
        for batch_no, rows in batches.items()
        for n, row in enumerate(rows)
    ]
