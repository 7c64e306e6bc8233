"""Tests for registering tables in the catalog and exporting query results."""

import csv
import dataclasses

import pytest

from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.datasets import create_df, make_product, stored
from tillhouse.queries.sales import daily_revenue
from tillhouse.retail import PRODUCTS
from tillhouse.sinks import catalog


def write_products(lake, departments):
    rows = [
        stored(make_product(n, department)) for n, department in enumerate(departments)
    ]
    lake.copy_in({PRODUCTS: create_df(lake.spark, "stored_products", rows)})
    lake.publish(PRODUCTS)


def test_republishing_preserves_catalog_entry_and_syncs_partitions(spark, lake):
    table_name = catalog.sql_name(lake.database, "products")
    write_products(lake, ["007", "Gone"])
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES (steward = 'buyers')")
    write_products(lake, ["007", "Tools/DIY", None])
    assert collect_sorted_tuples(lake.published(PRODUCTS), "department") == [
        (None,),
        ("007",),
        ("Tools/DIY",),
    ]
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == 3
    assert ("steward", "buyers") in collect_sorted_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {table_name}")
    )


def test_location_change_replaces_catalog_entry_and_preserves_old_data(lake, tmp_path):
    relocated_lake = dataclasses.replace(
        lake, table_folder=str(tmp_path / "it's elsewhere")
    )
    write_products(lake, ["Old"])
    write_products(relocated_lake, ["New"])
    assert collect_sorted_tuples(lake.published(PRODUCTS), "department") == [("New",)]
    assert collect_sorted_tuples(lake.table(PRODUCTS).read(), "department") == [
        ("Old",)
    ]


def test_managed_table_is_not_replaced(spark, lake, tmp_path):
    catalog.create_database(spark, lake.database, str(tmp_path / "managed"))
    spark.range(3).write.saveAsTable(catalog.sql_name(lake.database, "products"))
    with pytest.raises(ValueError, match="not an external table"):
        write_products(lake, ["New"])
    assert lake.published(PRODUCTS).count() == 3


def test_revenue_export_matches_result_sorted_by_date_nulls_last(
    spark, awkward_dir, tmp_path
):
    result = collect_rows(daily_revenue(spark, awkward_dir, str(tmp_path / "revenue")))
    part_files = sorted((tmp_path / "revenue").glob("*.csv"))
    exported_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    dates = [row["order_date"] for row in exported_rows]
    assert (
        dates
        == [*sorted(filter(None, dates)), ""]
        == [str(row["order_date"] or "") for row in result]
    )
    assert [float(row["revenue"]) for row in exported_rows] == [
        row["revenue"] for row in result
    ]
