"""Audit pending batches and stored tables for data quality issues that validation rules miss."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import audits
from tillhouse.operators.frames import union_by_name, union_tables
from tillhouse.operators.profile import compute_ks_distance, profile_columns
from tillhouse.plans.curate import get_latest_valid_per_batch
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tillhouse.sources.dataset import Dataset


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact statistics for every source column in every pending batch.

    Returns one row per feed, batch and column, with the null count, distinct count, top value
    frequency and min/max statistics. Profiling runs before validation, so consecutive batches can
    be compared as received.
    """
    data = Dataset(spark, sf_dir)
    return union_tables(
        {
            spec.name: profile_columns(
                data.feed(spec), ["batch_no"], spec.source_columns
            )
            for spec in TABLES
        }
    )


def table_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check key uniqueness, validation rules and referential integrity in the stored tables.

    Returns one row per table, counting duplicate keys, rule failures, orphans, and rows whose
    derived dates or timestamps do not match their source strings. Any violation means that
    something other than the load has written to the table.
    """
    data = Dataset(spark, sf_dir)
    return audits.count_integrity_violations(
        {spec: data.stored(spec) for spec in TABLES}
    )


def damage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count integrity violations in the tables damaged by interrupted merges and manual edits.

    Returns the same metrics as ``table_integrity``, one row per table. Use it to estimate the scope
    of ``repair_tables`` without writing anything.
    """
    data = Dataset(spark, sf_dir)
    return audits.count_integrity_violations(
        {spec: data.damaged(spec) for spec in TABLES}
    )


def batch_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure distribution drift between each batch's order amounts and the stored amounts.

    ``max_share_gap`` is the exact Kolmogorov-Smirnov distance, from 0 (identical) to 1 (disjoint).
    It detects issues that row-level rules cannot, such as a sender switching from euros to cents.
    """
    data = Dataset(spark, sf_dir)
    incoming_df = get_latest_valid_per_batch(ORDERS, data.feed(ORDERS))
    drift_df = compute_ks_distance(
        incoming_df, data.stored(ORDERS), "batch_no", "total_amount"
    )
    return drift_df.toDF(
        "batch_no", "batch_orders", "batch_mean", "stored_mean", "max_share_gap"
    )


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize order arrival lag, separating first arrivals from resends.

    Returns one row per batch and order month. The lag in days shows how long a month must stay
    open for late-arriving data before its revenue is reliable.
    """
    data = Dataset(spark, sf_dir)
    return audits.late_arrivals(
        get_latest_valid_per_batch(ORDERS, data.feed(ORDERS)), data.stored(ORDERS)
    )


def order_item_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each stored order has items and that their user, timestamp and date match it.

    The load only checks that an item's order exists. Returns one row per order id in either table,
    with a ``status`` of consistent, mismatch, no_items or no_order.
    """
    data = Dataset(spark, sf_dir)
    return audits.reconcile_order_items(data.stored(ORDERS), data.stored(ORDER_ITEMS))


def order_gap_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the reported ``days_since_prior_order`` against each user's order history.

    Returns one row per order, with the user's previous order, the actual gap in days and the number
    of items that report a different gap. A high mismatch count suggests missing orders.
    """
    data = Dataset(spark, sf_dir)
    return audits.audit_order_intervals(data.stored(ORDERS), data.stored(ORDER_ITEMS))


def order_number_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in each user's order sequence across stored and valid incoming orders.

    ``order_num`` is sequential per user, so a gap indicates a lost or rejected order, which
    row-level checks cannot detect. Returns one row per contiguous range of missing numbers.
    """
    data = Dataset(spark, sf_dir)
    return audits.find_sequence_gaps(
        union_by_name([data.stored(ORDERS), ORDERS.valid(data.feed(ORDERS))])
    )


def department_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored department names that are case or whitespace variants of a more common name.

    Departments are compared exactly, so each variant creates its own partition and its own line in
    every report. Returns one row per variant, with the likely canonical spelling.
    """
    return audits.find_spelling_variants(
        Dataset(spark, sf_dir).stored(PRODUCTS), "department"
    )
