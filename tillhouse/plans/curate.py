"""Core steps of every load: validate a batch, quarantine invalid rows, and merge the rest."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators import integrity
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.integrity import ForeignKey
from tillhouse.operators.joins import (
    anti_join,
    prune_to_batch_keys,
    split_by_key_bitmap,
)
from tillhouse.operators.rules import tag_failures
from tillhouse.plans.lake import TableContents, Lake
from tillhouse.plans.stages import stage
from tillhouse.runtime.scratch import checkpoint_and_measure, checkpoint_dataframe
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.sources.dataset import FEED_ORDER_COLUMNS
from tillhouse.spec import INGESTED_AT, TableSpec, group_by_dependency_level

ParentKeys = Mapping[ForeignKey, DataFrame]
"""The ``integrity.get_known_keys`` result for each foreign key, in the order in which they are checked."""


@dataclass(frozen=True)
class ScreenedBatch:
    """Rows tagged with their validation result, checkpointed so that all sinks see the same split.

    ``batch`` names the column that identifies each row's batch, if the rows span several batches.
    """

    spec: TableSpec
    tagged: DataFrame
    rows_read: int
    rows_faulty: int
    batch: str | None = None

    def check_parents(self, parents: ParentKeys) -> "ScreenedBatch":
        """Return the batch with orphans tagged too, for rows validated before the parent keys were available."""
        if not parents:
            return self
        return _materialize_batch(
            self.spec,
            integrity.tag_reject_causes(self.tagged, parents, self.batch),
            self.batch,
        )

    def accepted(self) -> DataFrame:
        """Return the valid rows, including those with duplicate keys."""
        return integrity.accepted(self.tagged)

    def rejected(self) -> DataFrame:
        """Return all rule failures, including duplicates, plus orphans deduplicated within each batch."""
        if not self.spec.foreign_keys:
            return self.tagged.filter(col("cause").isNotNull())
        dedup_cols = [*filter(None, [self.batch]), *self.spec.source_columns]
        return integrity.rejected(self.tagged, dedup_cols)

    def latest(self, order_cols: Sequence[str], ingested_at: Column) -> DataFrame:
        """Return one row per key to merge. Validation runs first, so an invalid row never replaces a valid one."""
        df = self.accepted()
        df = (
            latest_per_key(df, self.spec.keys, order_cols)
            if order_cols
            else df.dropDuplicates(self.spec.keys)
        )
        return df.withColumn(INGESTED_AT, ingested_at)

    def quarantine(
        self, lake: Lake, run_time: datetime, load_id: str | None = None
    ) -> int:
        """Quarantine the rejected rows and return their count. Nothing is written if there are none."""
        if not self.rows_faulty:
            return 0
        return lake.quarantine.append(self.spec, self.rejected(), run_time, load_id)


def tag(
    spec: TableSpec, df: DataFrame, parents: ParentKeys, batch_col: str | None = None
) -> DataFrame:
    """Prepare rows and add their ``failed_rules`` and ``cause``."""
    return integrity.tag_reject_causes(
        tag_failures(spec.prepare(df), spec.rules()), parents, batch_col
    )


def validate_batch(
    spec: TableSpec, df: DataFrame, parents: ParentKeys, batch_col: str | None = None
) -> ScreenedBatch:
    """Validate typed rows in one pass. With ``batch_col``, a parent must arrive no later than the row's batch."""
    return _materialize_batch(spec, tag(spec, df, parents, batch_col), batch_col)


def validate_batch_with_prefilter(
    spec: TableSpec, df: DataFrame, parents: ParentKeys
) -> ScreenedBatch:
    """Validate like ``validate_batch``, optimized for a single batch that is cheap to re-read.

    Missing parents are found from the key columns alone, and only rows that may reference one are shuffled.
    """

    def find_missing_keys(key: ForeignKey) -> DataFrame:
        return checkpoint_dataframe(
            anti_join(df.select(key.column).distinct(), parents[key], [key.column])
        )

    if not parents:
        return validate_batch(spec, df, parents)
    orphan_candidates, matched_df = [], df
    for key, missing_keys in zip(
        parents,
        run_concurrently(
            df.sparkSession, *(partial(find_missing_keys, key) for key in parents)
        ),
    ):
        candidate_df, matched_df = split_by_key_bitmap(
            matched_df, missing_keys, [key.column]
        )
        orphan_candidates.append(candidate_df)
    return _materialize_batch(
        spec,
        union_by_name(
            [
                tag(spec, matched_df, {}),
                tag(spec, union_by_name(orphan_candidates), parents),
            ]
        ),
        None,
    )


def _materialize_batch(
    spec: TableSpec, tagged_df: DataFrame, batch_col: str | None
) -> ScreenedBatch:
    tagged_df, counts = checkpoint_and_measure(
        tagged_df, rows_read=count("*"), rows_faulty=count("cause")
    )
    return ScreenedBatch(spec, tagged_df, batch=batch_col, **counts)


def read_parent_keys(lake: Lake, spec: TableSpec) -> ParentKeys:
    """Read the current keys of a table's parents from the lake. Raises if a parent is partially written."""
    return {
        key: integrity.get_known_keys(key.column, lake.table(parent).read())
        for key, parent in spec.foreign_keys.items()
    }


def prune_parent_keys(parents: ParentKeys, df: DataFrame) -> ParentKeys:
    """Keep only the parent keys that ``df`` references; worthwhile if the parents are far larger."""
    return {
        key: prune_to_batch_keys(parent_keys, df, [key.column])
        for key, parent_keys in parents.items()
    }


def get_latest_valid(spec: TableSpec, feed: DataFrame) -> DataFrame:
    """Return the latest valid row for each key across all batches of a feed."""
    return latest_per_key(spec.valid(feed), spec.keys, FEED_ORDER_COLUMNS)


def get_latest_valid_per_batch(spec: TableSpec, feed: DataFrame) -> DataFrame:
    """Return the latest valid row for each key within each batch of a feed."""
    return latest_per_key(spec.valid(feed), [*spec.keys, "batch_no"], ["line_id"])


def _commit(
    lake: Lake, batch: ScreenedBatch, df: DataFrame, run_time: datetime
) -> None:
    run_concurrently(
        lake.spark,
        lambda: batch.quarantine(lake, run_time),
        lambda: lake.table(batch.spec).merge(df),
    )
    lake.publish(batch.spec)


def merge_batch(
    lake: Lake,
    spec: TableSpec,
    df: DataFrame,
    run_time: datetime,
    order_cols: Sequence[str] = (),
) -> None:
    """Validate and upsert typed rows as one batch, overwriting matching stored rows even if they are newer.

    For each key, the latest valid row by ``order_cols`` is merged, or an arbitrary one if no order is given.
    """
    batch = validate_batch(spec, df, read_parent_keys(lake, spec))
    _commit(
        lake, batch, batch.latest(order_cols, timestamp_literal(run_time)), run_time
    )


def merge_backlog(
    lake: Lake,
    spec: TableSpec,
    feed: DataFrame,
    parents: ParentKeys,
    run_time: datetime,
) -> None:
    """Apply a whole feed in a single merge, producing the same table as merging it batch by batch.

    Each row's ingestion timestamp is its ``landed_at`` time.
    """
    batch = validate_batch(spec, feed, parents, "batch_no")
    _commit(lake, batch, batch.latest(FEED_ORDER_COLUMNS, col("landed_at")), run_time)


def run_initial_load(lake: Lake, feeds: TableContents, run_time: datetime) -> None:
    """Create tables from their feeds alone, parents first, overwriting any existing data at the target."""

    def create_table(spec: TableSpec) -> None:
        with stage(spec.name):
            batch = validate_batch(spec, feeds[spec], read_parent_keys(lake, spec))
            write_table = partial(
                lake.table(spec).create,
                batch.latest(FEED_ORDER_COLUMNS, timestamp_literal(run_time)),
            )
            run_concurrently(
                lake.spark, write_table, partial(batch.quarantine, lake, run_time)
            )
            lake.publish(spec)

    for specs in group_by_dependency_level(feeds):
        run_concurrently(lake.spark, *(partial(create_table, spec) for spec in specs))
