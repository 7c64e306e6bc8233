"""Tests for erasing user data from lake files and auditing order sequence gaps."""

from pathlib import Path

import pytest

from tests.support.compare import collect_sorted_tuples
from tests.support.datasets import (
    create_df,
    make_item,
    create_long_df,
    make_order,
    stored,
)
from tests.support.faults import stop_in
from tests.support.landing import read_files_under, write_landing_files
from tillhouse.analytics.audits import find_sequence_gaps
from tillhouse.plans.erasure import ErasureResult, erase_users
from tillhouse.plans.stages import StageError
from tillhouse.retail import ORDER_ITEMS, ORDERS
from tillhouse.sinks.tables import ParquetTable


def test_rerun_completes_interrupted_erasure(spark, lake):
    orders = [
        make_order(1, user_id=7),
        make_order(2, "2025-03-02", user_id=7),
        make_order(3),
    ]
    items = [
        make_item(1, order_id=1),
        make_item(2, order_id=3, user_id=7),
        make_item(3, order_id=3),
    ]
    tables = {ORDERS: orders, ORDER_ITEMS: items}
    lake.copy_in(
        {
            spec: create_df(spark, f"stored_{spec.name}", list(map(stored, rows)))
            for spec, rows in tables.items()
        }
    )
    # The quarantine records are synthetic, and one is deliberately truncated.
    lines_to_keep = {
        "orders/a.json": b'{"user_id":1}\n{"user_id":7\n',
        "orders/b.json": b"",
        "products/c.json": b"{}\n",
    }
    lines_to_erase = {
        "orders/a.json": b'{"user_id":7}\n' * 2,
        "orders/b.json": b'{"order_id":2,"user_id":1}\n',
    }
    write_landing_files(
        Path(lake.quarantine_folder),
        {
            name: lines_to_erase.get(name, b"") + lines
            for name, lines in lines_to_keep.items()
        },
    )
    users_df = create_long_df(spark, "user_id", [(7,), (7,), (None,), (404,)])

    with stop_in(
        ParquetTable, "_publish", when=lambda table, *_: table.path.endswith("/orders")
    ):
        with pytest.raises(StageError):
            erase_users(lake, users_df)
    assert erase_users(lake, users_df) == ErasureResult(0, 0, 0, unreadable_lines=1)

    assert (
        collect_sorted_tuples(lake.table(ORDERS).read(), "order_id")
        == collect_sorted_tuples(lake.table(ORDER_ITEMS).read(), "id")
        == [(3,)]
    )
    remaining_files = read_files_under(Path(lake.quarantine_folder), "")
    assert {
        name: sorted(remaining_files[name].split())
        for name in remaining_files
        if name.endswith(".json")
    } == {name: sorted(lines.split()) for name, lines in lines_to_keep.items()}


def test_sequence_gaps_include_gap_before_first_known_order(spark):
    orders_df = create_long_df(
        spark,
        "user_id order_num",
        [(1, 3), (1, 4), (1, 7), (2, 1), (2, 2), (3, 0), (3, 2), (4, None)],
    )
    assert collect_sorted_tuples(find_sequence_gaps(orders_df)) == [
        (1, 1, 2, 2),
        (1, 5, 6, 2),
        (3, 1, 1, 1),
    ]
