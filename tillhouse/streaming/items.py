"""Streaming jobs for order items: deduplication, joining to orders, and hourly demand counts."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, sequence, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.functions.times import MICROS_PER_HOUR, truncate_to_utc_hour
from tillhouse.operators.conform import nans_to_nulls
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join, prune_to_batch_keys
from tillhouse.retail import ORDER_ITEMS, ORDERS
from tillhouse.runtime import folders
from tillhouse.sinks.tables import ParquetTable
from tillhouse.sources.dataset import build_feed_schema
from tillhouse.spec import TableSpec
from tillhouse.streaming.runner import BatchLog, build_foreach_batch_writer

MATCH_WINDOW_HOURS = 31 * 24

_MATCH_SCHEMA = (
    "item_line_id bigint, order_line_id bigint, id bigint, order_id bigint, total_amount double, "
    "item_came_first boolean"
)
_LINE_SCHEMA = "item_line_id bigint, order_line_id bigint, id bigint, order_id bigint, total_amount double, landed bigint"
_BATCH_STATS_SCHEMA = (
    "number bigint, low bigint, high bigint, earliest bigint, latest bigint"
)
_DEMAND_SCHEMA = "hour_start timestamp, department string, item_count bigint"


def get_deduplicated_log(spark: SparkSession, spec: TableSpec, folder: str) -> BatchLog:
    """Return the batch log that ``deduplicate_lines`` appends to."""
    return BatchLog(spark, f"{folder}/lines", build_feed_schema(spec))


def deduplicate_lines(
    lines_df: DataFrame, spec: TableSpec, folder: str
) -> DataStreamWriter:
    """Deduplicate a feed on ``line_id``, however late a duplicate arrives, and append it to the batch log."""
    deduplicated_df = nans_to_nulls(lines_df).dropDuplicates(["line_id"])
    return build_foreach_batch_writer(
        deduplicated_df,
        get_deduplicated_log(lines_df.sparkSession, spec, folder).append,
        folder,
    )


def _get_match_log(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, f"{folder}/matches", StructType.fromDDL(_MATCH_SCHEMA))


def match_items_to_orders(
    item_lines_df: DataFrame,
    order_lines_df: DataFrame,
    folder: str,
    window_hours: float = MATCH_WINDOW_HOURS,
) -> DataStreamWriter:
    """Join valid item and order lines that landed within ``window_hours`` of each other.

    A match is written by the micro-batch in which its later side arrives; read results with ``read_matches``.
    The state store holds only line ids, for deduplication. New lines are stored as Parquet and batch-joined
    with each other and with earlier micro-batches whose order id and time ranges could contain a match.
    """
    spark = item_lines_df.sparkSession
    window_micros = round(window_hours * MICROS_PER_HOUR)
    landed_micros = unix_micros("landed_at").alias("landed")
    items_df = ORDER_ITEMS.valid(item_lines_df).select(
        col("line_id").alias("item_line_id"), "id", "order_id", landed_micros
    )
    orders_df = ORDERS.valid(order_lines_df).select(
        col("line_id").alias("order_line_id"), "order_id", "total_amount", landed_micros
    )
    line_log = BatchLog(spark, f"{folder}/lines", StructType.fromDDL(_LINE_SCHEMA))
    stats_path = f"{folder}/extents"

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = line_log.append(batch_df, batch_id)
        if candidate_batch_ids := _record_stats_and_find_batches(
            new_df, batch_id, stats_path, window_micros
        ):
            history_df = prune_to_batch_keys(
                line_log.among(candidate_batch_ids), new_df, ["order_id"]
            )
            matches_df = union_by_name(
                [
                    _join_items_to_orders(
                        new_df,
                        union_by_name([new_df, history_df]),
                        window_micros,
                        "left",
                    ),
                    _join_items_to_orders(history_df, new_df, window_micros, "inner"),
                ]
            )
        else:
            matches_df = _join_items_to_orders(new_df, new_df, window_micros, "left")
        _get_match_log(spark, folder).append(matches_df, batch_id)

    return build_foreach_batch_writer(
        union_by_name([items_df, orders_df]).dropDuplicates(
            ["item_line_id", "order_line_id"]
        ),
        match_batch,
        folder,
    )


def _record_stats_and_find_batches(
    batch_df: DataFrame, batch_id: int, stats_path: str, window_micros: int
) -> list[int]:
    """Record a micro-batch's min/max order id and landing time, and return the ids of earlier batches that may match."""
    spark = batch_df.sparkSession
    schema = StructType.fromDDL(_BATCH_STATS_SCHEMA)
    min_order_id, max_order_id, min_landed, max_landed = batch_df.agg(
        F.min("order_id"), F.max("order_id"), F.min("landed"), F.max("landed")
    ).first()
    if min_landed is None:
        return []
    batch_stats = dict(
        zip(
            schema.names, (batch_id, min_order_id, max_order_id, min_landed, max_landed)
        )
    )
    folders.write_text(
        spark, folders.join(stats_path, f"{batch_id}.json"), json.dumps(batch_stats)
    )
    prior_stats_df = (
        spark.read.schema(schema)
        .json(folders.escape_glob(stats_path))
        .filter(col("number") < batch_id)
    )
    order_ids_overlap = (col("low") <= max_order_id) & (col("high") >= min_order_id)
    within_window = (col("earliest") <= max_landed + window_micros) & (
        col("latest") >= min_landed - window_micros
    )
    return [
        row.number
        for row in prior_stats_df.filter(order_ids_overlap & within_window).collect()
    ]


def _join_items_to_orders(
    item_lines_df: DataFrame, order_lines_df: DataFrame, window_micros: int, how: str
) -> DataFrame:
    """Join the item rows of ``item_lines_df`` to the order rows of ``order_lines_df`` within the time window.

    The join key includes a time bucket two windows wide, so an order that is resent for years is not
    compared with all of its items.
    """
    bucket_width = 2 * window_micros + 1
    landed_micros = col("landed")
    items_df = item_lines_df.filter(col("item_line_id").isNotNull()).select(
        "item_line_id",
        "id",
        "order_id",
        landed_micros.alias("item_at"),
        floor(landed_micros / bucket_width).alias("span"),
    )
    candidate_buckets = sequence(
        *(
            floor((landed_micros + offset) / bucket_width)
            for offset in (-window_micros, window_micros)
        )
    )
    orders_df = order_lines_df.filter(col("order_line_id").isNotNull()).select(
        "order_line_id",
        col("order_id").alias("order"),
        "total_amount",
        landed_micros.alias("order_at"),
        explode(candidate_buckets).alias("reached"),
    )
    order_delay = col("order_at") - col("item_at")
    join_conditions = [
        col("order_id") == col("order"),
        col("span") == col("reached"),
        F.abs(order_delay) <= window_micros,
    ]
    joined_df = items_df.join(orders_df, join_conditions, how).withColumn(
        "item_came_first", order_delay > 0
    )
    return joined_df.select(StructType.fromDDL(_MATCH_SCHEMA).names)


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return all matches so far, plus a row with null order columns for each unmatched item line."""
    log_df = _get_match_log(spark, folder).read()
    is_match = col("order_line_id").isNotNull()
    matches_df = log_df.filter(is_match)
    initially_unmatched_df = log_df.filter(~is_match).dropDuplicates(["item_line_id"])
    return matches_df.unionByName(
        initially_unmatched_df.join(matches_df, "item_line_id", "left_anti")
    )


def _get_demand_table(spark: SparkSession, folder: str) -> ParquetTable:
    return ParquetTable(
        spark,
        f"{folder}/demand",
        StructType.fromDDL(_DEMAND_SCHEMA),
        ("hour_start", "department"),
    )


def count_hourly_demand(
    item_lines_df: DataFrame, products_df: DataFrame, folder: str
) -> DataStreamWriter:
    """Count distinct valid items per event hour and department; read results with ``read_hourly_demand``.

    Each trigger upserts the counts that changed. They are totals rather than deltas, so replays are idempotent.
    """
    demand_table = _get_demand_table(item_lines_df.sparkSession, folder)
    items_df = ORDER_ITEMS.valid(item_lines_df).select(
        truncate_to_utc_hour(col("order_ts")).alias("hour_start"), "product_id", "id"
    )
    enriched_df = lookup_join(
        items_df, products_df.select("product_id", "department"), "product_id"
    ).drop("product_id")
    counts_df = (
        enriched_df.dropDuplicates()
        .groupBy(*demand_table.keys)
        .agg(count("*").alias("item_count"))
    )
    return build_foreach_batch_writer(
        counts_df,
        lambda updates_df, _: demand_table.merge(updates_df),
        folder,
        "update",
    )


def read_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``item_count`` per ``hour_start`` and ``department``."""
    return _get_demand_table(spark, folder).read()
