"""Tests for file sources on a real filesystem: listings, large CSV files, workbook options and file moves.

All files are synthetic, and some are deliberately malformed.
"""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, count, count_if

from tests.support import naive
from tests.support.awkward import HEADER
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.datasets import utc_datetime, create_df, make_order, read_rows
from tests.support.landing import (
    read_files_under,
    write_landing_files,
    make_products_csv,
)
from tests.support.workbooks import build_workbook
from tillhouse.queries.files import read_order_sheets
from tillhouse.retail import ORDERS, PRODUCTS
from tillhouse.sources import file_tasks, workbooks
from tillhouse.sources.landed import LandedFiles, data_rows, get_file_statuses


def create_landed_files_df(spark, files):
    rows = [
        {
            "file_path": path,
            "modified_at": utc_datetime("2025-05-01"),
            "file_bytes": data,
        }
        for path, data in files.items()
    ]
    return create_df(spark, "landed_files", rows)


def make_order_sheet(*order_ids):
    return [list(make_order(0)), *(list(make_order(n).values()) for n in order_ids)]


def test_listing_is_recursive_and_includes_hidden_and_empty_files(spark, tmp_path):
    write_landing_files(
        tmp_path,
        {
            "raw/.hidden": b"1",
            "raw/a/_READY": b"",
            "raw/a/b: c/ü [1].csv": b"123",
            "raw_old/x": b"",
        },
    )
    actual = collect_sorted_tuples(file_tasks.list_files(spark, str(tmp_path), "/raw/"))
    assert actual == sorted(
        (path, utc_datetime("2025-05-01"), len(data))
        for path, data in read_files_under(tmp_path, "raw").items()
    )
    assert collect_rows(file_tasks.list_files(spark, str(tmp_path), "absent")) == []


@pytest.mark.parametrize("block_bytes", [7, 1500, 2**24])
def test_csv_records_are_independent_of_block_size(
    spark, awkward_dir, tmp_path, block_bytes
):
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_rows(awkward_dir, "landed_files")
    }
    files = {
        path: data
        for path, data in files.items()
        if naive.infer_table_name(path) == "products"
    }
    files["raw/products/long + 100%.csv"] = make_products_csv(
        *(f'{n},1,Café,"Tea, {n}"\r\n' for n in range(300))
    )
    files["raw/products/_hidden: late.csv"] = b"\r\n" * 20 + make_products_csv(
        "\ufeff1,1,Pantry,one", "2,1,Pantry,two\r"
    )
    write_landing_files(tmp_path, files)
    block_source = LandedFiles.in_folder(spark, str(tmp_path), block_bytes=block_bytes)
    assert_same_rows(
        block_source.scan(PRODUCTS),
        collect_rows(LandedFiles(create_landed_files_df(spark, files)).scan(PRODUCTS)),
    )


def test_strict_mode_rejects_entire_file_with_one_malformed_record(spark):
    files = {
        "raw/products/clean.csv": make_products_csv("1,,Pantry,Tea"),
        "raw/products/extra.csv": HEADER + b",colour\n2,1,Pantry,Tea,green",
        "raw/products/mistyped.csv": make_products_csv(
            "3,1,Pantry,Tea", "4,one,Pantry,Tea"
        ),
        "raw/products/ragged.csv": make_products_csv("5,1,Pantry"),
    }
    scan = LandedFiles(create_landed_files_df(spark, files), strict=True).scan(PRODUCTS)
    assert [
        status for _, status, _ in collect_sorted_tuples(get_file_statuses(scan))
    ] == ["accepted", *["malformed"] * 3]
    assert collect_sorted_tuples(data_rows(scan), "product_id") == [(1,)]


@pytest.mark.parametrize(
    ("sheet", "expected"),
    [
        (workbooks.FIRST_SHEET, [1]),
        ("May", [3, 2]),
        (workbooks.ALL_SHEETS, [1, 3, 2]),
        ("No", []),
    ],
)
def test_reads_selected_sheets(spark, sheet, expected):
    workbook = build_workbook(
        {
            "April": make_order_sheet(1),
            "Notes": [["order_id"], [99]],
            "May": make_order_sheet(3, 2),
        }
    )
    accepted_df = data_rows(
        LandedFiles(
            create_landed_files_df(spark, {"raw/orders/a.xlsx": workbook}), sheet=sheet
        ).scan(ORDERS)
    )
    assert [
        order_id
        for _, order_id in collect_sorted_tuples(accepted_df, "record_no", "order_id")
    ] == expected


def test_unions_sheets_with_matching_columns(spark, sf_dir):
    expected = []
    for file in read_rows(sf_dir, "landed_files"):
        if (
            naive.infer_table_name(file["file_path"]) == "orders"
            and naive.read_file(file)[0]["status"] == "accepted"
        ):
            sheets = [
                list(naive.filled_rows(cells).values()) or [[]]
                for _, cells in naive.sheets(file["file_bytes"])
            ]
            expected += [
                {
                    name: naive.coerce_cell(
                        name, naive.map_cells_by_header(header, row).get(name)
                    )
                    for name in ORDERS.source_columns
                }
                for header, *rows in sheets
                if naive.map_cells_by_header(header, []).keys()
                == naive.map_cells_by_header(sheets[0][0], []).keys()
                for row in rows
            ]
    assert_same_rows(
        read_order_sheets(spark, sf_dir).select(ORDERS.source_columns), expected
    )


def test_reads_all_rows_of_large_sheet(spark):
    workbook = build_workbook(make_order_sheet(*range(1, 20_001)))
    scan = LandedFiles(
        create_landed_files_df(spark, {"raw/orders/a.xlsx": workbook})
    ).scan(ORDERS)
    match_count = count_if(
        (col("order_id") == col("record_no")) & (col("date") == "2025-03-01")
    )
    assert collect_sorted_tuples(scan.agg(count("*"), match_count)) == [
        (20_001, 20_000)
    ]


def test_moves_are_idempotent_and_never_overwrite_conflicting_files(spark, tmp_path):
    conflicting = {"a/clash": b"4", "b/clash": b"5"}
    write_landing_files(
        tmp_path,
        {
            "a/new": b"1",
            "b/done": b"2",
            "a/copied": b"3",
            "b/copied": b"3",
            **conflicting,
        },
    )
    names = ("new", "done", "copied", "clash", "lost")
    moves_df = spark.createDataFrame(
        [(f"a/{name}", f"b/{name}") for name in names], ["file_path", "target_path"]
    )
    failed_df = file_tasks.move_files(moves_df, str(tmp_path)).filter(
        "error IS NOT NULL"
    )
    assert collect_sorted_tuples(failed_df, "file_path") == [("a/clash",), ("a/lost",)]
    assert read_files_under(tmp_path, "") == {
        "b/new": b"1",
        "b/done": b"2",
        "b/copied": b"3",
        **conflicting,
    }


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="outside the landing folder"):
        file_tasks.write_files(
            create_landed_files_df(spark, {"raw/../../escaped": b"x"}),
            str(tmp_path / "landing"),
        )
    assert not Path(tmp_path / "escaped").exists()
