"""Ingest each delivery of raw files into curated tables exactly once, then archive the files."""

import dataclasses
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, trunc, unix_date, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.functions.times import to_utc_date
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import anti_join
from tillhouse.plans import archive
from tillhouse.plans.lake import Lake
from tillhouse.plans.load import load_tables
from tillhouse.retail import TABLES
from tillhouse.runtime import folders
from tillhouse.runtime.scratch import checkpoint_and_measure, scratch_scope
from tillhouse.sinks.writers import is_complete, write_once
from tillhouse.sources.headers import ACCEPTED
from tillhouse.sources.landed import LandedFiles
from tillhouse.spec import TableSpec
from tillhouse.streaming.runner import (
    BatchLog,
    run_available_now,
    build_foreach_batch_writer,
)

FILE_EVENT_SCHEMA = "file_path string, modified_at timestamp, size_bytes bigint"

_EPOCH = datetime.fromtimestamp(0, UTC)


def ingest_deliveries(
    file_stream: LandedFiles,
    lake: Lake,
    state_dir: str,
    specs: Sequence[TableSpec] = TABLES,
    archive_prefix: str = archive.ARCHIVE_PREFIX,
) -> DataStreamWriter:
    """Load the files in each micro-batch as one delivery, then archive the loaded files.

    ``file_stream.listing`` can be any stream with ``FILE_EVENT_SCHEMA``, such as storage event
    notifications. Rows are timestamped with their delivery's latest ``modified_at``. ``state_dir``
    stores the checkpoint and each delivery's manifests, so replaying a batch whose files have
    already left the raw zone only completes the archiving step.
    """

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        manifest_dir = folders.join(state_dir, "deliveries", str(batch_id))
        listing_path = folders.join(manifest_dir, "announced")
        loaded_path = folders.join(manifest_dir, "loaded")
        write_once(
            latest_per_key(events_df, ["file_path"], ["modified_at"]), listing_path
        )
        listing = folders.read_parquet(lake.spark, listing_path, FILE_EVENT_SCHEMA)
        max_modified_micros = listing.agg(unix_micros(F.max("modified_at"))).first()[0]
        if max_modified_micros is None:
            return
        landed_at = _EPOCH + timedelta(microseconds=max_modified_micros)
        if not is_complete(lake.spark, loaded_path):
            files = dataclasses.replace(file_stream, listing=listing)
            with scratch_scope(lake.spark):
                loads = load_tables(
                    lake,
                    files,
                    landed_at,
                    specs,
                    load_id=f"delivery-{batch_id}-{max_modified_micros}",
                )
                write_once(
                    union_by_name(load.files for load in loads).filter(
                        col("status") == ACCEPTED
                    ),
                    loaded_path,
                )
        loaded_files_df = folders.read_parquet(
            lake.spark, loaded_path, "file_path string"
        )
        archive.require_moved(
            archive.archive_files(
                loaded_files_df, file_stream.root, landed_at, archive_prefix
            )
        )

    return build_foreach_batch_writer(file_stream.listing, process_batch, state_dir)


def ingest_new_files(
    files: LandedFiles,
    lake: Lake,
    state_dir: str,
    archive_prefix: str = archive.ARCHIVE_PREFIX,
    specs: Sequence[TableSpec] = TABLES,
) -> int:
    """Ingest files not seen by earlier calls and return the number of deliveries.

    This drives ``ingest_deliveries`` for storage without event notifications. New files are grouped
    into one delivery per UTC month of ``modified_at``, oldest first. An overwritten file, such as a
    corrected version of a rejected one, has a new ``modified_at`` and counts as new.
    """
    event_log = BatchLog(
        lake.spark,
        folders.join(state_dir, "notices"),
        StructType.fromDDL(FILE_EVENT_SCHEMA),
    )

    def process_pending_events() -> None:
        file_stream = dataclasses.replace(files, listing=event_log.as_stream())
        run_available_now(
            ingest_deliveries(file_stream, lake, state_dir, specs, archive_prefix)
        )

    next_batch_id = event_log.next_number()
    # Never read a partially written batch. It is overwritten below, and all earlier batches are processed.
    if next_batch_id and not event_log.was_begun(next_batch_id):
        process_pending_events()
    month = trunc(to_utc_date(col("modified_at")), "month")
    new_files_df = anti_join(
        files.listing, event_log.before(next_batch_id), ["file_path", "modified_at"]
    )
    new_files_df, metrics = checkpoint_and_measure(
        new_files_df, months=collect_set(unix_date(month))
    )
    for batch_id, month_start in enumerate(sorted(metrics["months"]), next_batch_id):
        event_log.append(new_files_df.filter(unix_date(month) == month_start), batch_id)
        process_pending_events()
    return len(metrics["months"])
