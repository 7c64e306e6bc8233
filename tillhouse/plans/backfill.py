"""Backfill numbered batches, writing an audit row per batch and table.

Batches are applied one by one in ascending order. Progress is tracked in a folder per batch, so a run
can stop at any point and a later run resumes from storage. If no audit is needed,
``curate.merge_backlog`` produces the same tables in a single merge.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillhouse.operators.frames import empty_dataframe, union_by_name
from tillhouse.plans.curate import read_parent_keys, validate_batch_with_prefilter
from tillhouse.plans.lake import TableContents, Lake
from tillhouse.plans.stages import stage
from tillhouse.runtime import folders
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.sinks.writers import is_complete, write_once
from tillhouse.sources.dataset import FEED_ORDER_COLUMNS
from tillhouse.spec import TableSpec, group_by_dependency_level

_BATCH_PREFIX = "batch_"
_AUDIT_SCHEMA = (
    "batch_no int, table_name string, rows_read bigint, rows_rejected bigint, duplicates bigint, "
    "rows_inserted bigint, rows_updated bigint, table_rows bigint"
)


class SkippedBatchError(RuntimeError):
    """A batch arrived out of order and would overwrite rows from a later batch that was already applied."""


def _list_started_batches(spark: SparkSession, progress_folder: str) -> list[int]:
    names = folders.list_child_names(spark, progress_folder)
    return sorted(
        int(name.removeprefix(_BATCH_PREFIX))
        for name in names
        if name.startswith(_BATCH_PREFIX)
    )


def _progress_path(progress_folder: str, number: int, name: str) -> str:
    return folders.join(progress_folder, f"{_BATCH_PREFIX}{number}", name)


def read_audit(spark: SparkSession, progress_folder: str) -> DataFrame:
    """Read the audit rows of all completed batches."""
    paths = [
        _progress_path(progress_folder, number, "audit")
        for number in _list_started_batches(spark, progress_folder)
    ]
    completed_paths = [
        folders.escape_glob(path) for path in paths if is_complete(spark, path)
    ]
    schema = StructType.fromDDL(_AUDIT_SCHEMA)
    return (
        spark.read.schema(schema).parquet(*completed_paths)
        if completed_paths
        else empty_dataframe(spark, schema)
    )


def backfill(
    lake: Lake,
    feeds: TableContents,
    progress_folder: str,
    run_time: datetime,
    stop_after: int | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Apply pending batches, up to and including ``stop_after``, and return the full audit log.

    ``after_batch`` is called with each batch's number once all its tables are merged, and again on
    resume if the run stopped before the batch was recorded. A new batch that is older than one already
    started raises ``SkippedBatchError`` before anything is written.
    """
    numbers_df = union_by_name(
        feed.select("batch_no") for feed in feeds.values()
    ).distinct()
    batches = sorted(row.batch_no for row in numbers_df.collect())
    started = _list_started_batches(lake.spark, progress_folder)
    if skipped := [
        number
        for number in batches
        if started and number < started[-1] and number not in started
    ]:
        raise SkippedBatchError(
            f"Not applied before batch {started[-1]}: batch {', '.join(map(str, skipped))}"
        )
    for number in batches:
        audit_path = _progress_path(progress_folder, number, "audit")
        if (stop_after is None or number <= stop_after) and not is_complete(
            lake.spark, audit_path
        ):
            apply_to_table, audit_rows = (
                partial(_apply_batch, lake, number, progress_folder, run_time),
                [],
            )
            for specs in group_by_dependency_level(feeds):
                audit_rows += run_concurrently(
                    lake.spark,
                    *(partial(apply_to_table, spec, feeds[spec]) for spec in specs),
                )
            if after_batch:
                after_batch(number)
            write_once(union_by_name(audit_rows), audit_path)
    return read_audit(lake.spark, progress_folder)


def _apply_batch(
    lake: Lake,
    number: int,
    progress_folder: str,
    run_time: datetime,
    spec: TableSpec,
    feed: DataFrame,
) -> DataFrame:
    """Validate and merge one batch of one table, and return its audit row."""
    with stage(spec.name):
        table = lake.table(spec)
        batch_df = feed.filter(col("batch_no") == number)
        table.recover()
        # The insert count needs the pre-merge row count, so save it first in case the batch is retried.
        row_count_df = table.read().agg(count("*").alias("size"))
        count_before, batch = run_concurrently(
            lake.spark,
            lambda: write_once(
                row_count_df, _progress_path(progress_folder, number, spec.name)
            ).first()[0],
            lambda: validate_batch_with_prefilter(
                spec, batch_df, read_parent_keys(lake, spec)
            ),
        )
        merged, rejected = run_concurrently(
            lake.spark,
            partial(table.merge, batch.latest(FEED_ORDER_COLUMNS, col("landed_at"))),
            partial(batch.quarantine, lake, run_time, f"batch-{number}"),
        )
        lake.publish(spec)
        count_after = lake.published(spec).count()
    inserted = count_after - count_before
    duplicates = batch.rows_read - rejected - merged
    audit_row = (
        number,
        spec.name,
        batch.rows_read,
        rejected,
        duplicates,
        inserted,
        merged - inserted,
        count_after,
    )
    schema = StructType.fromDDL(_AUDIT_SCHEMA)
    return lake.spark.range(1, numPartitions=1).select(
        *(
            lit(value).cast(field.dataType).alias(field.name)
            for field, value in zip(schema, audit_row)
        )
    )
