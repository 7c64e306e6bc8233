"""Data quality audits for late, missing and inconsistent rows that load validation does not catch."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    inline,
    lit,
    lower,
    rint,
    struct,
    trunc,
    when,
)

from tillhouse.functions.text import strip
from tillhouse.functions.times import to_utc_date
from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.frames import union_by_name, union_tables
from tillhouse.operators.integrity import (
    RULE_CAUSE,
    ForeignKey,
    get_known_keys,
    parent_is_missing,
    tag_reject_causes,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_previous_row
from tillhouse.operators.rules import not_null, passes_rules, tag_failures
from tillhouse.operators.upsert import with_stored_row
from tillhouse.spec import TableSpec

_DAYS_IN_CALENDAR = 3_652_059
_INVALID_GAP = -1


def late_arrivals(order_versions_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Summarize first arrivals, their arrival lag in days, and resends by batch and order month.

    ``order_versions_df`` contains the latest valid record for each order in each batch.
    """
    order_date = to_utc_date(col("order_ts"))
    first_batch = F.min("batch_no").over(Window.partitionBy("order_id"))
    lag_days = when(
        col("is_first"), datediff(to_utc_date(col("landed_at")), order_date)
    )
    return (
        order_versions_df.join(
            stored_df.select("order_id", lit(True).alias("is_stored")),
            "order_id",
            "left",
        )
        .withColumn(
            "is_first", col("is_stored").isNull() & (col("batch_no") == first_batch)
        )
        .groupBy("batch_no", trunc(order_date, "month").alias("order_month"))
        .agg(
            count_if("is_first").alias("first_arrivals"),
            count_if(~col("is_first")).alias("resends"),
            avg(lag_days).alias("mean_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def find_missing_parents(
    spec: TableSpec, feed_df: DataFrame, parent_keys: Mapping[ForeignKey, DataFrame]
) -> DataFrame:
    """Find missing or late-arriving parent keys for valid rows, checking each foreign key independently."""
    valid_df = spec.valid(feed_df).select(
        "line_id", "batch_no", *spec.keys, *(key.column for key in parent_keys)
    )
    for key, known_keys_df in parent_keys.items():
        missing_parent = struct(
            lit(spec.foreign_keys[key].name).alias("parent_table"),
            col(key.column).alias("parent_id"),
            col("known_from").alias("arrived_batch"),
        )
        valid_df = lookup_join(valid_df, known_keys_df, key.column)
        valid_df = valid_df.withColumn(
            key.cause, when(parent_is_missing("batch_no"), missing_parent)
        ).drop("known_from")
    missing_parents = array_compact(array(*(key.cause for key in parent_keys)))
    return (
        valid_df.select("line_id", "batch_no", *spec.keys, inline(missing_parents))
        .groupBy("parent_table", "parent_id")
        .agg(
            count_distinct("line_id").alias("orphan_lines"),
            count_distinct(*spec.keys).alias("orphan_items"),
            F.min("batch_no").alias("first_batch"),
            F.min("arrived_batch").alias("arrived_batch"),
        )
    )


def count_integrity_violations(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count integrity violations per curated table, setting ``is_sound`` if there are none.

    Violations are duplicate keys, rule failures, orphan rows, and rows whose derived columns do not
    match their source strings. ``tables`` must include every referenced parent table.
    """
    reports = {}
    for spec, df in tables.items():
        parent_keys = {
            key: get_known_keys(key.column, tables[parent]).distinct()
            for key, parent in spec.foreign_keys.items()
        }
        derived_mismatches = {
            d.name: ~col(d.name).eqNullSafe(d.compute(col(d.source)))
            for d in spec.derived
        }
        violations = {
            "rule_failures": col("cause") == RULE_CAUSE,
            "orphans": col("cause") != RULE_CAUSE,
            "misderived_rows": ~passes_rules(derived_mismatches),
        }
        key_counts_df = (
            tag_reject_causes(tag_failures(df, spec.rules()), parent_keys)
            .groupBy(*spec.keys)
            .agg(
                count("*").alias("rows"),
                *(
                    count_if(condition).alias(name)
                    for name, condition in violations.items()
                ),
            )
        )
        duplicate_count = when(passes_rules(not_null(*spec.keys)), col("rows") - 1)
        totals = {
            "row_count": col("rows"),
            "repeated_keys": duplicate_count,
            **{name: col(name) for name in violations},
        }
        reports[spec.name] = key_counts_df.agg(
            *(
                coalesce(F.sum(expr), lit(0)).alias(name)
                for name, expr in totals.items()
            )
        )
    report_df = union_tables(reports)
    return report_df.withColumn("is_sound", greatest(*report_df.columns[2:]) == 0)


def reconcile_order_items(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Count items and their user, timestamp and date mismatches for each order ID in either input."""
    compare_columns = {
        "user_mismatches": "user_id",
        "time_mismatches": "order_ts",
        "date_mismatches": "order_date",
    }
    order = col("stored")
    item_counts_df = items_df.groupBy("order_id", *compare_columns.values()).agg(
        count("*").alias("item_count")
    )
    mismatches_df = with_stored_row(
        item_counts_df, orders_df, ["order_id"], list(compare_columns.values())
    ).withColumns(
        {
            name: when(
                order.isNotNull() & ~col(column).eqNullSafe(order[column]),
                col("item_count"),
            )
            for name, column in compare_columns.items()
        }
    )
    count_columns = ["item_count", *compare_columns]
    status = (
        when(col("has_order").isNull(), "no_order")
        .when(col("item_count") == 0, "no_items")
        .when(greatest(*compare_columns) > 0, "mismatch")
        .otherwise("consistent")
    )
    return (
        union_by_name(
            [
                mismatches_df.select("order_id", *count_columns),
                orders_df.select("order_id", lit(True).alias("has_order")),
            ]
        )
        .groupBy("order_id")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
            bool_or("has_order").alias("has_order"),
        )
        .select("order_id", *count_columns, status.alias("status"))
    )


def audit_order_intervals(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """For each order, compute days since the user's prior order and count items reporting a different gap."""
    history_df = with_previous_row(
        orders_df.select("user_id", "order_ts", "order_id"),
        ["user_id"],
        ["order_ts", "order_id"],
    )
    actual_gaps_df = history_df.select(
        "order_id",
        "user_id",
        col("previous.order_id").alias("prior_order_id"),
        datediff(
            to_utc_date(col("order_ts")), to_utc_date(col("previous.order_ts"))
        ).alias("actual_gap_days"),
    )
    # Map out-of-range and fractional gaps to one sentinel to keep cardinality low even for very large orders.
    reported_gap = col("days_since_prior_order")
    is_invalid = ~reported_gap.between(0, _DAYS_IN_CALENDAR) | (
        reported_gap != rint(reported_gap)
    )
    reported_gaps_df = items_df.groupBy(
        "order_id",
        when(is_invalid, _INVALID_GAP).otherwise(reported_gap).alias("claim"),
    ).count()
    item_count = coalesce("count", lit(0))
    gap_matches = col("claim").eqNullSafe(col("actual_gap_days"))
    return (
        actual_gaps_df.join(reported_gaps_df, "order_id", "left")
        .groupBy(*actual_gaps_df.columns)
        .agg(
            F.sum(item_count).alias("item_count"),
            F.sum(when(gap_matches, 0).otherwise(item_count)).alias(
                "disagreeing_items"
            ),
        )
    )


def find_sequence_gaps(orders_df: DataFrame) -> DataFrame:
    """Find ranges of missing ``order_num`` values from 1 up to each user's highest order number."""
    order_nums_df = (
        orders_df.filter(col("order_num") >= 0)
        .select("user_id", "order_num")
        .distinct()
    )
    previous_num = coalesce("previous.order_num", lit(0))
    current_num = col("order_num")
    return (
        with_previous_row(order_nums_df, ["user_id"], ["order_num"])
        .filter(current_num - previous_num > 1)
        .select(
            "user_id",
            (previous_num + 1).alias("first_missing"),
            (current_num - 1).alias("last_missing"),
            (current_num - previous_num - 1).alias("missing_orders"),
        )
    )


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values that differ from their most frequent spelling only in case or surrounding whitespace.

    Each variant is returned with its ``row_count``, the ``usual_spelling`` and its ``usual_row_count``.
    Frequency ties are broken by choosing the first spelling in byte order.
    """
    spelling_counts_df = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("row_count"))
        .withColumn("folded", lower(strip(col(column))))
    )
    most_frequent_df = top_n_per_group(
        spelling_counts_df, ["folded"], [desc("row_count"), column], 1
    ).select(
        "folded",
        col(column).alias("usual_spelling"),
        col("row_count").alias("usual_row_count"),
    )
    return (
        lookup_join(spelling_counts_df, most_frequent_df, "folded")
        .filter(col(column) != col("usual_spelling"))
        .drop("folded")
    )
