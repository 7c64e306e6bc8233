"""Streaming upserts that handle out-of-order corrections."""

import dataclasses
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.functions.times import as_utc
from tillhouse.operators.joins import prune_to_batch_keys
from tillhouse.operators.upsert import filter_newer_than_stored
from tillhouse.plans import curate
from tillhouse.plans.lake import Lake
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.sources.dataset import FEED_ORDER_COLUMNS, build_feed_schema
from tillhouse.spec import TableSpec
from tillhouse.streaming.runner import build_foreach_batch_writer


def upsert_stream(
    lines_df: DataFrame,
    lake: Lake,
    spec: TableSpec,
    folder: str,
    run_time: datetime | None = None,
) -> DataStreamWriter:
    """Upsert a stream of feed lines into a table, quarantining the invalid ones.

    Each row stores its source batch and line number in unpublished columns and is replaced only by
    a later line, so stale lines and replays have no effect. Rejected rows are timestamped with
    ``run_time``, which defaults to the time of their micro-batch. The stream must be the table's
    only writer, since a batch load would not preserve the two ordering columns.
    """
    ordering_fields = [build_feed_schema(spec)[name] for name in FEED_ORDER_COLUMNS]
    table = dataclasses.replace(
        lake.table(spec), schema=StructType([*spec.table_schema, *ordering_fields])
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        validated_batch = curate.validate_batch(
            spec,
            batch_df,
            curate.prune_parent_keys(curate.read_parent_keys(lake, spec), batch_df),
        )
        latest_df = validated_batch.latest(FEED_ORDER_COLUMNS, col("landed_at"))
        stored_df = prune_to_batch_keys(
            table.read(), validated_batch.accepted(), spec.keys
        )
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        run_concurrently(
            lake.spark,
            lambda: validated_batch.quarantine(
                lake, as_utc(run_time), f"{query_id}-{batch_id}"
            ),
            lambda: table.merge(
                filter_newer_than_stored(
                    latest_df, stored_df, spec.keys, FEED_ORDER_COLUMNS
                )
            ),
        )
        lake.publish(spec)

    return build_foreach_batch_writer(lines_df, upsert_batch, folder)
