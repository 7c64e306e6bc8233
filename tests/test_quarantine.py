"""Tests for quarantine writes, reads, redrive, retention and sampling."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path

from pyspark.sql.functions import col, struct, to_json, when

from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.datasets import (
    utc_datetime,
    feed,
    create_df,
    make_item,
    make_order,
    make_product,
    stored,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.plans import curate, rejects
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tillhouse.sinks.quarantine import Quarantine

NOW = utc_datetime("2025-07-02 01:02:03.456789")


def quarantine_rows(lake, spec, rows, run_time=NOW, load_id=None):
    feed_df = create_df(lake.spark, f"feed_{spec.name}", feed({1: rows}))
    return curate.validate_batch(
        spec, feed_df, curate.read_parent_keys(lake, spec)
    ).quarantine(lake, run_time, load_id)


def test_nothing_is_written_without_rejects(lake):
    assert quarantine_rows(lake, ORDERS, [make_order(1)]) == 0
    assert not Path(lake.quarantine_folder).exists()
    assert (
        collect_rows(lake.quarantine.read(ORDERS))
        == collect_rows(lake.quarantine.lines(TABLES))
        == []
    )


def test_rejects_are_appended_and_round_trip_unchanged(lake):
    quarantine_rows(lake, ORDERS, [make_order(1, amount=-1.0, date="")])
    quarantine_rows(lake, ORDERS, [make_order(2, amount=-1.0, date=None)])
    actual = collect_sorted_tuples(
        lake.quarantine.read(ORDERS), "order_id", "date", "reject_reason", "rejected_at"
    )
    assert actual == [
        (1, "", ORDERS.reject_reason, NOW),
        (2, None, ORDERS.reject_reason, NOW),
    ]


def test_rerun_overwrites_only_rejects_with_same_load_id(lake):
    for load_id, order_id in (("a", 1), ("b", 2), ("b", 2)):
        quarantine_rows(
            lake, ORDERS, [make_order(order_id, amount=-1.0)], load_id=load_id
        )
    assert collect_sorted_tuples(lake.quarantine.read(ORDERS), "order_id") == [
        (1,),
        (2,),
    ]


def test_retention_can_be_reapplied_to_its_output(spark, lake, tmp_path):
    cutoff = NOW - timedelta(days=30)
    quarantine_rows(
        lake, ORDERS, [make_order(1, amount=-1.0)], cutoff - timedelta(microseconds=1)
    )
    quarantine_rows(lake, PRODUCTS, [make_product(None)], cutoff)
    first_pass, second_pass = (
        Quarantine(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    rejects.apply_retention(lake.quarantine.lines(TABLES), NOW, first_pass.folder)
    rejects.apply_retention(first_pass.lines(TABLES), NOW, second_pass.folder)
    assert collect_rows(second_pass.read(ORDERS)) == []
    assert collect_rows(second_pass.read(PRODUCTS)) == collect_rows(
        lake.quarantine.read(PRODUCTS)
    )


def test_redrive_merges_latest_record_once_parents_exist(spark, lake, tmp_path):
    quarantine_rows(
        lake,
        ORDER_ITEMS,
        [
            make_item(1, reordered=0),
            make_item(2, order_id=404),
            make_item(3, reordered=0),
        ],
    )
    quarantine_rows(lake, ORDER_ITEMS, [make_item(1, reordered=1)])
    quarantine_rows(lake, PRODUCTS, [make_product(None)])
    late_rows = {
        PRODUCTS: make_product(1),
        ORDERS: make_order(1),
        ORDER_ITEMS: make_item(3, reordered=1),
    }
    lake.copy_in(
        {
            spec: create_df(spark, f"stored_{spec.name}", [stored(row)])
            for spec, row in late_rows.items()
        }
    )
    remaining = Quarantine(spark, str(tmp_path / "left"))
    parent_keys = curate.read_parent_keys(lake, ORDER_ITEMS)

    outcomes = rejects.redrive(
        lake,
        ORDER_ITEMS,
        lake.quarantine.lines(TABLES),
        parent_keys,
        NOW,
        remaining.folder,
    )

    expected = [
        (1, "recovered"),
        (1, "superseded"),
        (2, "no_order"),
        (3, "already_stored"),
    ]
    assert collect_sorted_tuples(outcomes, "id", "outcome") == expected
    assert collect_sorted_tuples(lake.published(ORDER_ITEMS), "id", "reordered") == [
        (1, 1),
        (3, 1),
    ]
    assert (
        collect_sorted_tuples(remaining.read(ORDER_ITEMS), "id") == [(2,)]
        and remaining.read(PRODUCTS).count() == 1
    )


def create_quarantine_df(spark, size):
    table_col = when(col("id") < 3, "products").otherwise("orders").alias("table_name")
    return spark.range(size).select(
        col("id").alias("entry_id"), table_col, to_json(struct("id")).alias("json_text")
    )


def test_sample_has_exact_size_and_ignores_input_order(spark):
    quarantine_df = create_quarantine_df(spark, 500)
    sampled = collect_sorted_tuples(rejects.sample(quarantine_df, 10, seed=1))
    assert sampled == collect_sorted_tuples(
        rejects.sample(
            quarantine_df.repartition(3).sortWithinPartitions("json_text"), 10, seed=1
        )
    )
    assert sampled != collect_sorted_tuples(rejects.sample(quarantine_df, 10, seed=2))
    expected = [("orders", n, 497) for n in range(1, 11)] + [
        ("products", n, 3) for n in range(1, 4)
    ]
    assert [
        (table, sample_no, population) for table, sample_no, _, _, population in sampled
    ] == expected
    assert all(
        json.loads(json_text) == {"id": entry_id}
        for _, _, entry_id, json_text, _ in sampled
    )
    assert sampled == sorted(sampled, key=lambda row: (row[0], row[2]))


def test_sampling_is_uniform_across_entry_ids(spark):
    quarantine_df = create_quarantine_df(spark, 10_000).filter("table_name = 'orders'")
    sampled = collect_rows(
        union_by_name(rejects.sample(quarantine_df, 500, seed) for seed in range(4))
    )
    quartile_counts = Counter(row["entry_id"] // 2500 for row in sampled)
    assert len(quartile_counts) == 4 and all(
        430 < count < 570 for count in quartile_counts.values()
    )
