"""The cost of an incremental sales table refresh scales with the changed data. Product names are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support.compare import collect_sorted_tuples
from tests.support.datasets import create_df, make_item, make_order, stored
from tests.support.shuffles import measure_shuffle_bytes
from tillhouse.plans import sales_table
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS


def test_refresh_compares_resent_products_once_instead_of_per_sale(
    spark, lake, configure, monkeypatch
):
    monkeypatch.setattr("tillhouse.sinks.tables._LARGE_FILE_BYTES", 0)
    rng = random.Random(3)
    table_rows = {
        PRODUCTS: [
            {"product_id": n, "product_name": rng.randbytes(500).hex()}
            for n in range(400)
        ],
        ORDERS: [make_order(1)],
        ORDER_ITEMS: [
            make_item(n, order_id=1, product_id=n % 400) for n in range(20_000)
        ],
    }
    table_rows |= {
        spec: list(map(stored, table_rows[spec])) for spec in (ORDERS, ORDER_ITEMS)
    }
    tables = {
        spec: create_df(spark, f"stored_{spec.name}", rows)
        for spec, rows in table_rows.items()
    }
    lake.copy_in(tables)
    sales_table.build(lake)
    lake.table(PRODUCTS).merge(
        tables[PRODUCTS].filter("product_id = 7").withColumn("product_name", lit("Tea"))
    )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    feeds = {PRODUCTS: tables[PRODUCTS].withColumn("batch_no", lit(1))}
    assert (
        measure_shuffle_bytes(spark, lambda: sales_table.refresh(lake, feeds, 1))
        < 5_000_000
    )
    changed_df = sales_table.table(lake).read().filter("changed_batch = 1")
    assert collect_sorted_tuples(changed_df, "id", "product_name") == [
        (n, "Tea") for n in range(7, 20_000, 400)
    ]
