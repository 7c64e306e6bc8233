"""Standalone jobs for feed validation, referential integrity checks and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from tillhouse.analytics import audits
from tillhouse.functions.times import to_utc_date
from tillhouse.operators import dedup, integrity
from tillhouse.operators.conform import nans_to_nulls
from tillhouse.operators.frames import union_tables
from tillhouse.operators.rules import Rules, count_failures, tag_failures
from tillhouse.plans import curate
from tillhouse.queries.workspace import (
    LOAD_TIME,
    create_isolated_lake,
    get_all_parent_keys,
)
from tillhouse.retail import ORDER_ITEMS, ORDERS, TABLES
from tillhouse.sources.dataset import Dataset
from tillhouse.spec import TableSpec

ITEM_PLAUSIBILITY_RULES = {
    "bad_flag": "reordered NOT IN (0, 1)",
    "bad_position": "add_to_cart_order < 1",
    "long_gap": "days_since_prior_order > 365",
}


def _read_item_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).feed(ORDER_ITEMS)


def _quarantine_rejected_rows(data: Dataset, spec: TableSpec) -> DataFrame:
    lake = create_isolated_lake(data)
    batch = curate.validate_batch(
        spec, data.feed(spec), get_all_parent_keys(data, spec), "batch_no"
    )
    batch.quarantine(lake, LOAD_TIME)
    return lake.quarantine.read(spec)


def derive_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each item line's event time and partition date, and flag whether the dates match.

    The two are parsed from separate string columns, and neither falls back to the other. Mismatched
    lines are valid, but are partitioned under a date other than their event date.
    """
    dates_match = col("order_date") == to_utc_date(col("order_ts"))
    items_df = ORDER_ITEMS.prepare(_read_item_feed(spark, sf_dir))
    return items_df.select(
        "line_id", "order_ts", "order_date", dates_match.alias("days_agree")
    )


def quarantine_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write invalid order lines to a new quarantine and read them back.

    An order requires an order id, a user id, a parseable timestamp and a non-negative amount. Every
    invalid line, including duplicates, is stored with all the rules it fails, so the sender can fix
    them all at once.
    """
    return _quarantine_rejected_rows(Dataset(spark, sf_dir), ORDERS).select(
        "line_id",
        *ORDERS.row_schema.names,
        "failed_rules",
        "reject_reason",
        "rejected_at"
    )


def quarantine_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write invalid and orphaned item lines to a new quarantine and read them back.

    ``cause`` is the first that applies: rule failure, unknown product, unknown order. Rule failures
    keep their duplicates, while identical orphans are deduplicated within each batch.
    """
    return _quarantine_rejected_rows(Dataset(spark, sf_dir), ORDER_ITEMS).select(
        "batch_no",
        *ORDER_ITEMS.row_schema.names,
        "cause",
        "reject_reason",
        "rejected_at"
    )


def valid_distinct_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the item rows that pass validation, with exact duplicates removed.

    This is the set difference of the feed and its invalid rows. Foreign keys are not checked, and
    rows that share an id but differ in any column are all kept.
    """
    return (
        ORDER_ITEMS.valid(_read_item_feed(spark, sf_dir))
        .select(ORDER_ITEMS.source_columns)
        .distinct()
    )


def custom_rule_split(
    spark: SparkSession, sf_dir: str, rules: Rules = ITEM_PLAUSIBILITY_RULES
) -> DataFrame:
    """Flag each item line as valid or invalid using only the given rules.

    ``rules`` maps names to failure conditions, as Columns or SQL strings, so a team can test a new rule
    without changing the load. A line fails only when a condition is true; a null result passes.
    """
    tagged_df = tag_failures(nans_to_nulls(_read_item_feed(spark, sf_dir)), rules)
    return tagged_df.select(
        "line_id", "id", col("failed_rules").isNull().alias("is_valid"), "failed_rules"
    )


def rule_failure_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that fail each rule, and those that fail only that rule, per feed and batch.

    The first count shows which failures are increasing across batches. The second is the number of
    rows that would pass if that rule alone were relaxed.
    """
    data = Dataset(spark, sf_dir)
    return union_tables(
        {
            spec.name: count_failures(
                spec.prepare(data.feed(spec)), spec.rules(), ["batch_no"]
            )
            for spec in TABLES
        }
    )


def distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every known product and order key with the batch in which it first appears.

    Item foreign keys are validated against these keys. ``first_batch`` is null for a key that is
    already stored.
    """
    parent_keys = get_all_parent_keys(Dataset(spark, sf_dir), ORDER_ITEMS)
    first_batch = nullif("known_from", lit(integrity.BEFORE_ANY_BATCH)).alias(
        "first_batch"
    )
    return union_tables(
        {
            ORDER_ITEMS.foreign_keys[fk].name: keys_df.select(
                col(fk.column).alias("parent_id"), first_batch
            )
            for fk, keys_df in parent_keys.items()
        }
    )


def fk_chain_resolved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid item lines whose product and order both exist as of the line's batch.

    These are the lines that a backfill can merge, including resent lines. This is the complement of
    ``quarantine_order_items``.
    """
    data = Dataset(spark, sf_dir)
    tagged_df = curate.tag(
        ORDER_ITEMS,
        data.feed(ORDER_ITEMS),
        get_all_parent_keys(data, ORDER_ITEMS),
        "batch_no",
    )
    return integrity.accepted(tagged_df).select(
        "line_id", "batch_no", "id", "order_id", "product_id"
    )


def missing_parents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the products and orders that arrive after the items referencing them, or never arrive.

    Returns one row per missing key, with its orphaned line and item counts and the batch in which
    it eventually arrived, if any. This shows which parent records to request from the senders and
    which orphans are worth retrying.
    """
    data = Dataset(spark, sf_dir)
    return audits.find_missing_parents(
        ORDER_ITEMS, data.feed(ORDER_ITEMS), get_all_parent_keys(data, ORDER_ITEMS)
    )


def dedup_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate valid item lines by batch and id, keeping an arbitrary line per key.

    The selected line is kept intact, never combined with values from other lines. ``copies`` is the
    number of valid rows with that key.
    """
    valid_df = ORDER_ITEMS.valid(_read_item_feed(spark, sf_dir))
    return dedup.deduplicate_by_key(
        valid_df.select("batch_no", *ORDER_ITEMS.source_columns, "line_id"),
        ["batch_no", "id"],
    )


def duplicate_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find items with conflicting versions within a batch and list the columns that differ.

    Deduplication silently keeps one line per id. That is harmless for exact duplicates, but loses
    information for the ids listed here.
    """
    items_df = nans_to_nulls(_read_item_feed(spark, sf_dir)).filter(
        col("id").isNotNull()
    )
    compare_columns = [name for name in ORDER_ITEMS.source_columns if name != "id"]
    return dedup.find_conflicting_versions(
        items_df, ["batch_no", "id"], compare_columns, "line_id"
    )
