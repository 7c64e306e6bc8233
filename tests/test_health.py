"""Tests for table health checks and quality gates."""

from datetime import timedelta
from unittest.mock import patch

import pytest

from tests.support.compare import collect_sorted_tuples
from tests.support.datasets import utc_datetime, create_df, make_product, stored
from tests.support.faults import InjectedFailure, stop_in
from tillhouse.plans import archive, curate, health, inventory
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS, TABLE_NAMES
from tillhouse.sinks import catalog
from tillhouse.sinks.tables import IncompleteTableError, ParquetTable

NOW = utc_datetime("2025-04-02")


def listing(spark, age_hours_by_key):
    rows = [
        {
            "bucket_name": "shop",
            "object_key": key,
            "size_bytes": 1,
            "last_modified": NOW - timedelta(hours=hours),
        }
        for key, hours in age_hours_by_key.items()
    ]
    return create_df(spark, "bucket_objects", rows)


def run_health_check(spark, commit_ages, registered=TABLE_NAMES, **options):
    age_hours_by_key = {
        f"dwh/{name}/_delta_log/{age}": age
        for name, table_ages in zip(TABLE_NAMES, commit_ages)
        for age in table_ages
    }
    catalog_df = create_df(
        spark,
        "catalog_entries",
        [{"bucket_name": "shop", "table_name": name} for name in registered],
    )
    return health.evaluate_quality_gate(
        health.compute_listing_health(
            listing(spark, age_hours_by_key), catalog_df, NOW, **options
        )
    )


@pytest.mark.parametrize(
    ("commit_ages", "registered", "expected"),
    [
        ([[24], [500, 3], [-1]], TABLE_NAMES, ("passed", None)),
        ([[24.001], [3], [70]], TABLE_NAMES, ("stale", "products,order_items")),
        (
            [[70], [3], [3]],
            ("products", "order_items"),
            ("missing_catalog_entry", "orders"),
        ),
        ([[70], [3], []], ("orders",), ("missing_log", "order_items")),
    ],
)
def test_quality_gate_reports_only_most_severe_failure(
    spark, commit_ages, registered, expected
):
    assert collect_sorted_tuples(run_health_check(spark, commit_ages, registered)) == [
        ("shop", *expected)
    ]


def test_require_passed_raises_only_when_max_age_is_exceeded(spark):
    with pytest.raises(health.UnhealthyTablesError, match=r"shop: stale \(orders\)"):
        health.require_passed(run_health_check(spark, [[3], [30], [3]]))
    health.require_passed(run_health_check(spark, [[3], [30], [3]], max_age_hours=30))


def test_require_rows_reports_all_empty_tables(spark):
    counts_df = health.count_table_rows(
        {"a": spark.range(0), "b": spark.range(1), "c": spark.range(0)}
    )
    with pytest.raises(health.UnhealthyTablesError, match="a, c$"):
        health.require_rows(counts_df)


def test_lake_health_checks_storage_catalog_and_freshness(spark, lake):
    lake.copy_in(
        {PRODUCTS: create_df(spark, "stored_products", [stored(make_product(1))])}
    )
    health_df = health.compute_lake_health(
        lake, NOW, max_age_hours=21, specs=[PRODUCTS, ORDERS]
    )
    actual = collect_sorted_tuples(
        health_df, "table_name", "log_present", "in_catalog", "is_stale"
    )
    assert actual == [("orders", False, False, False), ("products", True, False, True)]


def test_partially_merged_table_fails_quality_gate_and_parent_key_lookup(spark, lake):
    def run_quality_gate():
        return health.gate(
            spark, lake.database, lake.table_folder, ["products"], now=NOW
        )

    products_df = create_df(spark, "stored_products", [stored(make_product(1))])
    lake.copy_in({PRODUCTS: products_df})
    lake.publish(PRODUCTS)
    with stop_in(ParquetTable, "_publish"), pytest.raises(InjectedFailure):
        lake.table(PRODUCTS).merge(products_df)
    with pytest.raises(
        health.UnhealthyTablesError, match=r"missing_table \(products\)"
    ):
        health.require_usable(run_quality_gate())
    with pytest.raises(IncompleteTableError):
        curate.read_parent_keys(lake, ORDER_ITEMS)
    lake.table(PRODUCTS).recover()
    health.require_usable(run_quality_gate())

    catalog.unregister(spark, lake.database, "products")
    with patch.object(catalog, "is_lasting", return_value=True):
        assert collect_sorted_tuples(run_quality_gate(), "verdict") == [
            ("missing_catalog_entry",)
        ]
    lake.copy_in({PRODUCTS: products_df.limit(0)})
    assert collect_sorted_tuples(run_quality_gate(), "row_count", "verdict") == [
        (0, "empty")
    ]


def test_archive_prefixes_ignore_leading_and_trailing_slashes(spark):
    objects_df = listing(spark, {"in/a": 0, "in/b/": 0, "inbox/c": 0})
    manifest_df = archive.manifest(
        objects_df, utc_datetime("2025-05-01 02:03:04"), "/in/", "old/"
    )
    assert collect_sorted_tuples(manifest_df, "source_key", "archive_key") == [
        ("in/a", "old/2025/05/01/020304/in/a")
    ]


def test_expire_objects_writes_keys_past_retention_period(spark, tmp_path):
    objects_df = listing(
        spark,
        {"archived/kept": 48, "archived/gone": 49, "rejected/gone": 25, "raw/a": 999},
    )
    inventory.expire_objects(
        objects_df, NOW, str(tmp_path / "expired"), {"archived": 2, "rejected": 1}
    )
    expired_df = spark.read.parquet(str(tmp_path / "expired"))
    assert collect_sorted_tuples(expired_df, "object_key") == [
        ("archived/gone",),
        ("rejected/gone",),
    ]


def test_crawl_partitions_writes_data_file_manifest(spark, tmp_path):
    key = "dwh/orders/order_date=2025-03-01/a.parquet"
    inventory.crawl_partitions(
        listing(spark, {key: 1, "dwh/orders/_delta_log/0.parquet": 1}),
        str(tmp_path / "manifest"),
    )
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    assert collect_sorted_tuples(
        manifest_df, "object_key", "table_name", "partition_folder"
    ) == [(key, "orders", "order_date=2025-03-01")]
