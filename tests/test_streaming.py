"""Test that streaming results are independent of input batching, ordering and replays."""

import random
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support.compare import (
    assert_matches_sql,
    query_duckdb_rows,
    collect_sorted_tuples,
)
from tests.support.datasets import (
    utc_datetime,
    feed,
    make_item,
    make_order,
    read_rows,
    write_rows,
)
from tests.support.faults import InjectedFailure, stop_in
from tests.support.landing import (
    set_mtime,
    read_files_under,
    write_landing_files,
    make_products_csv,
)
from tests.support.workbooks import build_workbook_from_rows
from tillhouse.plans import archive
from tillhouse.plans.lake import Lake
from tillhouse.queries import streams_sql, validation_sql
from tillhouse.queries.workspace import LOAD_TIME, SNAPSHOT_TIME, create_isolated_lake
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landed import LandedFiles
from tillhouse.streaming import items, merge, monitors, revenue
from tillhouse.streaming.ingest import ingest_new_files
from tillhouse.streaming.runner import run_available_now

NUM_CHUNKS = 3


@contextmanager
def stopping_before_the_commit():
    """Fail a micro-batch after processing but before its commit, so it is replayed on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InjectedFailure("stopped before the commit")

        return original_foreach_batch(writer, process_then_fail)

    with patch.object(DataStreamWriter, "foreachBatch", foreach_batch):
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            yield


@pytest.fixture
def arriving(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "arriving"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def trickle(awkward_dir, tmp_path):
    """Write shuffled chunks with decreasing mtimes, restarting the job for each and replaying the second."""

    def run_in_chunks(build_job, *tables):
        rows_by_table = {table: read_rows(awkward_dir, table) for table in tables}
        for rows in rows_by_table.values():
            random.Random(7).shuffle(rows)
        for chunk_index in range(NUM_CHUNKS):
            for table, rows in rows_by_table.items():
                path = (
                    tmp_path
                    / "arriving"
                    / f"{table}.parquet"
                    / f"{chunk_index}.parquet"
                )
                write_rows(path, table, rows[chunk_index::NUM_CHUNKS])
                set_mtime(path, f"{2025 - chunk_index}-01-01")
            if chunk_index == 1:
                with stopping_before_the_commit():
                    run_available_now(build_job())
            run_available_now(build_job())

    return run_in_chunks


def test_upsert_stream_merges_valid_orders_and_quarantines_invalid_rows(
    spark, awkward_dir, arriving, folder, trickle
):
    lake = create_isolated_lake(Dataset(spark, awkward_dir), ORDERS)

    def build_job():
        return merge.upsert_stream(
            arriving.feed_stream(ORDERS), lake, ORDERS, folder, LOAD_TIME
        )

    trickle(build_job, "feed_orders")
    published_df = lake.published(ORDERS).select(ORDERS.table_schema.names)
    assert_matches_sql(published_df, awkward_dir, streams_sql.STREAM_MERGE_ORDERS)
    invalid_line_ids = sorted(
        (row["line_id"],)
        for row in query_duckdb_rows(awkward_dir, validation_sql.QUARANTINE_ORDERS)
    )
    assert (
        collect_sorted_tuples(lake.quarantine.read(ORDERS), "line_id")
        == invalid_line_ids
    )


def test_daily_revenue(spark, awkward_dir, arriving, folder, trickle):
    trickle(
        lambda: revenue.maintain_daily_revenue(arriving.feed_stream(ORDERS), folder),
        "feed_orders",
    )
    assert_matches_sql(
        revenue.get_revenue_table(spark, folder).read(),
        awkward_dir,
        streams_sql.STREAM_DAILY_REVENUE,
    )


def test_deduplicate_lines(spark, awkward_dir, arriving, folder, trickle):
    def build_job():
        return items.deduplicate_lines(
            arriving.feed_stream(ORDER_ITEMS), ORDER_ITEMS, folder
        )

    trickle(build_job, "feed_order_items")
    deduplicated_df = items.get_deduplicated_log(spark, ORDER_ITEMS, folder).read()
    assert_matches_sql(deduplicated_df, awkward_dir, streams_sql.STREAM_DEDUP_ITEMS)


def test_match_items_to_orders(spark, awkward_dir, arriving, folder, trickle):
    def build_job():
        return items.match_items_to_orders(
            arriving.feed_stream(ORDER_ITEMS), arriving.feed_stream(ORDERS), folder
        )

    trickle(build_job, "feed_order_items", "feed_orders")
    assert_matches_sql(
        items.read_matches(spark, folder),
        awkward_dir,
        streams_sql.STREAM_MATCH_ITEMS_TO_ORDERS,
    )


def test_matching_keeps_one_state_row_per_line(spark, arriving, folder, tmp_path):
    rows_by_table = {
        "feed_orders": [make_order(n) for n in range(5)],
        "feed_order_items": [make_item(n, n % 6) for n in range(12)],
    }
    for table, rows in rows_by_table.items():
        write_rows(
            tmp_path / "arriving" / f"{table}.parquet" / "0.parquet",
            table,
            feed({1: rows}) * 2,
        )
    writer = items.match_items_to_orders(
        arriving.feed_stream(ORDER_ITEMS), arriving.feed_stream(ORDERS), folder
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert (
        sum(
            operator.numRowsUpdated
            for operator in query.recentProgress[0].stateOperators
        )
        == 17
    )
    matches = collect_sorted_tuples(
        items.read_matches(spark, folder), "id", "item_came_first"
    )
    assert matches == [(n, None if n % 6 == 5 else False) for n in range(12)]


def test_hourly_demand(spark, awkward_dir, arriving, folder, trickle):
    products_df = Dataset(spark, awkward_dir).stored(PRODUCTS)
    trickle(
        lambda: items.count_hourly_demand(
            arriving.feed_stream(ORDER_ITEMS), products_df, folder
        ),
        "feed_order_items",
    )
    assert_matches_sql(
        items.read_hourly_demand(spark, folder),
        awkward_dir,
        streams_sql.STREAM_HOURLY_DEPARTMENT_DEMAND,
    )


def test_late_duplicate_does_not_rescan_history(spark, arriving, folder, tmp_path):
    """Earlier output is deliberately corrupted here, so that any rescan of it would fail."""
    initial_lines = {
        "feed_orders": feed({1: [make_order(0)]}),
        "feed_order_items": feed({1: [make_item(0, 0)]}),
    }
    job_builders = {
        "lines": lambda path: items.deduplicate_lines(
            arriving.feed_stream(ORDER_ITEMS), ORDER_ITEMS, path
        ),
        "matches": lambda path: items.match_items_to_orders(
            *map(arriving.feed_stream, (ORDER_ITEMS, ORDERS)), path
        ),
        "balances": lambda path: revenue.maintain_daily_revenue(
            arriving.feed_stream(ORDERS), path
        ),
    }

    def run_and_get_metrics(name: str) -> tuple[int, int]:
        query = (
            job_builders[name](f"{folder}/{name}").trigger(availableNow=True).start()
        )
        query.awaitTermination()
        [progress] = query.recentProgress
        return progress.numInputRows, sum(
            operator.numRowsUpdated for operator in progress.stateOperators
        )

    metrics = []
    for trigger in range(5):
        for table, [line] in initial_lines.items():
            new_line = line | {
                "line_id": 2000 + trigger,
                "order_id": 5000 * (trigger + 1),
            }
            write_rows(
                tmp_path / "arriving" / f"{table}.parquet" / f"{trigger}.parquet",
                table,
                [line, new_line],
            )
        for old_file in Path(folder).glob(f"*/*/micro_batch={trigger - 2}/*.parquet"):
            old_file.write_bytes(b"unreadable")
        metrics.append(
            run_concurrently(
                spark, *(partial(run_and_get_metrics, name) for name in job_builders)
            )
        )
    assert metrics[1:] == [metrics[1]] * 4


def test_rule_failures(spark, awkward_dir, arriving, folder, trickle):
    trickle(
        lambda: monitors.monitor_rule_failures(
            arriving.feed_stream(ORDER_ITEMS), ORDER_ITEMS, folder
        ),
        "feed_order_items",
    )
    assert_matches_sql(
        monitors.rule_failures(spark, folder).read(),
        awkward_dir,
        streams_sql.STREAM_RULE_FAILURES,
    )


def test_stale_periods(spark, awkward_dir, arriving, folder, trickle):
    def build_job():
        return monitors.monitor_table_freshness(
            arriving.table_stream("bucket_objects"), folder, SNAPSHOT_TIME
        )

    trickle(build_job, "bucket_objects")
    assert_matches_sql(
        monitors.get_stale_periods_table(spark, folder).read(),
        awkward_dir,
        streams_sql.STREAM_COMMIT_GAPS,
    )


def test_landed_files_are_ingested_exactly_once_across_restarts(
    spark, lake, tmp_path, folder
):
    def ingest():
        return ingest_new_files(
            LandedFiles.in_folder(spark, str(tmp_path)), lake, folder
        )

    # The corrupt workbook is synthetic test data.
    rejected_files = {"raw/orders/b.xlsx": b"cut off"}
    initial_files = {
        "raw/products/a.csv": make_products_csv("1,1,Pantry,Tea", ",1,Pantry,No id"),
        "raw/orders/a.xlsx": build_workbook_from_rows([make_order(1)]),
        "raw/order_items/a.xlsx": build_workbook_from_rows(
            [make_item(1), make_item(2, order_id=2)]
        ),
        **rejected_files,
    }
    write_landing_files(tmp_path, initial_files, "2025-05-10")
    for target, step in ((Lake, "publish"), (archive, "archive_files")):
        with stop_in(target, step), pytest.raises(
            StreamingQueryException, match=f"stopped in {step}"
        ):
            ingest()
        assert read_files_under(tmp_path, "raw") == initial_files
    assert ingest() == 0
    assert read_files_under(tmp_path, "raw") == rejected_files

    corrected_files = {
        "raw/orders/b.xlsx": build_workbook_from_rows([make_order(2)]),
        "raw/order_items/a.xlsx": build_workbook_from_rows([make_item(3, 2)]),
    }
    write_landing_files(tmp_path, corrected_files, "2025-05-20")
    assert (ingest(), ingest()) == (1, 0)

    published_rows = collect_sorted_tuples(
        lake.published(ORDER_ITEMS), "id", "ingestion_timestamp"
    )
    assert published_rows == [
        (1, utc_datetime("2025-05-10")),
        (3, utc_datetime("2025-05-20")),
    ]
    assert (
        collect_sorted_tuples(lake.quarantine.read(ORDER_ITEMS), "id") == [(2,)]
        and lake.quarantine.read(PRODUCTS).count() == 1
    )
    assert (
        not read_files_under(tmp_path, "raw")
        and len(read_files_under(tmp_path, "archived")) == 5
    )
