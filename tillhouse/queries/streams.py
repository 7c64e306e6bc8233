"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.workspace import (
    LOAD_TIME,
    SNAPSHOT_TIME,
    create_landing_folder,
    create_isolated_lake,
)
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.runtime.session import LARGE_STATE_SETTINGS, default_settings
from tillhouse.sources.dataset import Dataset
from tillhouse.streaming import items, merge, monitors, revenue
from tillhouse.streaming.ingest import ingest_new_files
from tillhouse.streaming.runner import run_available_now


def _setup(spark: SparkSession, sf_dir: str) -> tuple[Dataset, str]:
    return Dataset(spark, sf_dir), create_scratch_folder(spark, "stream")


def stream_ingest_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest and archive each monthly file delivery in order, and return the items table.

    Deliveries are loaded incrementally, and their files are archived only after the load. Each file
    is ingested once, and a restart changes neither the tables nor the quarantine. Returns one row
    per item.
    """
    data, folder = _setup(spark, sf_dir)
    lake = create_isolated_lake(data, *TABLES)
    ingest_new_files(create_landing_folder(data), lake, folder)
    return lake.table(ORDER_ITEMS).read()


def stream_merge_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert a stream of possibly out-of-order lines into the orders table and return the table.

    A line replaces a stored order only if it was sent later, so late-arriving data cannot overwrite
    a newer version. Invalid lines are quarantined. The final table matches ``curate_orders``.
    """
    data, folder = _setup(spark, sf_dir)
    lake = create_isolated_lake(data, ORDERS)
    run_available_now(
        merge.upsert_stream(data.feed_stream(ORDERS), lake, ORDERS, folder, LOAD_TIME)
    )
    return lake.table(ORDERS).read()


def stream_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily revenue from the order stream, applying retractions for corrected orders.

    A correction retracts the order's previous amount, possibly from a different day, before adding
    the new one. The final table matches ``revenue_from_feed``.
    """
    data, folder = _setup(spark, sf_dir)
    run_available_now(revenue.maintain_daily_revenue(data.feed_stream(ORDERS), folder))
    return revenue.get_revenue_table(spark, folder).read()


def stream_dedup_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the item stream so that each line appears exactly once.

    Delivery is at-least-once, and a duplicate may arrive arbitrarily late. The output is an
    append-only table that downstream jobs can aggregate without handling duplicates.
    """
    data, folder = _setup(spark, sf_dir)
    run_available_now(
        items.deduplicate_lines(data.feed_stream(ORDER_ITEMS), ORDER_ITEMS, folder)
    )
    return items.get_deduplicated_log(spark, ORDER_ITEMS, folder).read()


def stream_match_items_to_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join the item stream to the order stream, regardless of which side arrives first.

    Two valid lines match if they have the same order id and landed within 31 days of each other.
    Returns one row per match, plus one row with null order columns per unmatched item line.
    """
    data, folder = _setup(spark, sf_dir)
    with default_settings(spark, LARGE_STATE_SETTINGS):
        run_available_now(
            items.match_items_to_orders(
                data.feed_stream(ORDER_ITEMS), data.feed_stream(ORDERS), folder
            )
        )
    return items.read_matches(spark, folder)


def stream_hourly_department_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct ordered items per hour and department.

    Hours are based on event time, not arrival time, so a late item updates the count of an earlier
    hour. A resent item counts once. Unknown products are grouped under a null department.
    """
    data, folder = _setup(spark, sf_dir)
    run_available_now(
        items.count_hourly_demand(
            data.feed_stream(ORDER_ITEMS), data.stored(PRODUCTS), folder
        )
    )
    return items.read_hourly_demand(spark, folder)


def stream_rule_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the failures of each item validation rule per batch.

    Counts are updated as the stream runs, so a bad export is visible while it is still arriving.
    Returns one row per batch and rule, including rules with no failures.
    """
    data, folder = _setup(spark, sf_dir)
    run_available_now(
        monitors.monitor_rule_failures(
            data.feed_stream(ORDER_ITEMS), ORDER_ITEMS, folder
        )
    )
    return monitors.rule_failures(spark, folder).read()


def stream_commit_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find every period in which a table's latest commit was more than a day old.

    The quality gate checks only current freshness; this job records the history. A period runs from
    24 hours after a commit until the next commit, and ``stale_until`` is null while it is ongoing.
    """
    data, folder = _setup(spark, sf_dir)
    run_available_now(
        monitors.monitor_table_freshness(
            data.table_stream("bucket_objects"), folder, SNAPSHOT_TIME
        )
    )
    return monitors.get_stale_periods_table(spark, folder).read()
