"""Timestamped archiving of raw files: plan moves from a storage listing and execute them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
)

from tillhouse.functions.times import as_utc, parse_instant
from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import semi_join, lookup_join
from tillhouse.sources.file_tasks import list_files, move_files
from tillhouse.sources.landed import RAW_PREFIX

ARCHIVE_PREFIX = "archived"
MOVES_SHOWN = 20

_STAMP_FORMAT = "%Y/%m/%d/%H%M%S"
_STAMPED_KEY = r"(?s)\A(\d{4})/(\d\d)/(\d\d)/(\d\d)(\d\d)(\d\d)/(.*)"


class IncompleteMoveError(RuntimeError):
    """Some files could not be moved; all others were."""


def is_file_under(key: Column, prefix: str) -> Column:
    """Check whether an object key is under ``prefix`` and is not a folder marker."""
    return key.startswith(prefix.strip("/") + "/") & ~key.endswith("/")


def archive_key(
    key: Column, run_time: datetime, archive_prefix: str = ARCHIVE_PREFIX
) -> Column:
    """Build an object's archive key for a run: ``<prefix>/yyyy/MM/dd/HHmmss/<original key>``."""
    return concat(
        lit(f"{archive_prefix.strip('/')}/{as_utc(run_time):{_STAMP_FORMAT}}/"), key
    )


def manifest(
    objects: DataFrame,
    run_time: datetime,
    raw_prefix: str = RAW_PREFIX,
    archive_prefix: str = ARCHIVE_PREFIX,
) -> DataFrame:
    """Return every raw object in a storage listing with its destination archive key."""
    key = col("object_key")
    return objects.filter(is_file_under(key, raw_prefix)).select(
        "bucket_name",
        key.alias("source_key"),
        archive_key(key, run_time, archive_prefix).alias("archive_key"),
        "size_bytes",
    )


def build_archive_report(
    objects: DataFrame,
    run_time: datetime,
    max_entries: int = MOVES_SHOWN,
    raw_prefix: str = RAW_PREFIX,
    archive_prefix: str = ARCHIVE_PREFIX,
) -> DataFrame:
    """Report each bucket's move count and first ``max_entries`` moves; a bucket with none has ``entry_no`` 0."""
    moves = manifest(objects, run_time, raw_prefix, archive_prefix)
    first_moves = top_n_per_group(
        moves, ["bucket_name"], ["source_key"], max_entries, "entry_no"
    )
    move_counts = objects.groupBy("bucket_name").agg(
        count_if(is_file_under(col("object_key"), raw_prefix)).alias("archived_count")
    )
    return move_counts.join(first_moves, "bucket_name", "left").select(
        "bucket_name",
        coalesce("entry_no", lit(0)).alias("entry_no"),
        "source_key",
        "archive_key",
        "archived_count",
    )


def build_restore_plan(
    objects: DataFrame,
    raw_prefix: str = RAW_PREFIX,
    archive_prefix: str = ARCHIVE_PREFIX,
) -> DataFrame:
    """List the files in each bucket's latest archive run, flagging those that would overwrite a raw file."""
    key = col("object_key")
    relative_key = substr(key, lit(len(archive_prefix.strip("/")) + 2))
    timestamp_text = regexp_replace(relative_key, _STAMPED_KEY, "$1-$2-$3 $4:$5:$6")
    archived_files = (
        objects.filter(is_file_under(key, archive_prefix))
        .select(
            "bucket_name",
            regexp_extract(relative_key, _STAMPED_KEY, 7).alias("restore_key"),
            key.alias("archive_key"),
            parse_instant(timestamp_text).alias("archived_at"),
            "size_bytes",
        )
        .filter(
            is_file_under(col("restore_key"), raw_prefix)
            & col("archived_at").isNotNull()
        )
    )
    latest_runs = archived_files.groupBy("bucket_name").agg(
        F.max("archived_at").alias("archived_at")
    )
    existing_files = objects.filter(is_file_under(key, raw_prefix)).select(
        "bucket_name", key.alias("restore_key"), lit(True).alias("would_overwrite")
    )
    latest_files = semi_join(
        archived_files, latest_runs, ["bucket_name", "archived_at"]
    )
    return lookup_join(
        latest_files, existing_files, ["bucket_name", "restore_key"]
    ).fillna({"would_overwrite": False})


def archive_files(
    paths: DataFrame,
    root: str,
    run_time: datetime,
    archive_prefix: str = ARCHIVE_PREFIX,
) -> DataFrame:
    """Move each ``file_path`` under ``root`` into the run's archive; see ``move_files``."""
    target_path = archive_key(col("file_path"), run_time, archive_prefix)
    return move_files(paths.withColumn("target_path", target_path), root)


def to_object_listing(listing: DataFrame, bucket: str) -> DataFrame:
    """Convert a landing folder's file listing to the storage listing schema."""
    column_mapping = {"file_path": "object_key", "modified_at": "last_modified"}
    return listing.withColumnsRenamed(column_mapping).withColumn(
        "bucket_name", lit(bucket)
    )


def restore_latest(
    spark: SparkSession,
    root: str,
    raw_prefix: str = RAW_PREFIX,
    archive_prefix: str = ARCHIVE_PREFIX,
) -> DataFrame:
    """Move the latest archived batch back for reprocessing, except where a newer file has landed."""
    listing = union_by_name(
        list_files(spark, root, prefix) for prefix in (raw_prefix, archive_prefix)
    )
    plan = build_restore_plan(
        to_object_listing(listing, root), raw_prefix, archive_prefix
    ).filter(~col("would_overwrite"))
    return move_files(
        plan.withColumnsRenamed(
            {"archive_key": "file_path", "restore_key": "target_path"}
        ),
        root,
    )


def require_moved(moves: DataFrame) -> None:
    """Raise ``IncompleteMoveError`` if any move failed, with the failure count and the first few errors."""
    failed_moves = moves.filter(col("error").isNotNull())
    if examples := failed_moves.orderBy("file_path").take(MOVES_SHOWN):
        details = "; ".join(f"{row.file_path} ({row.error})" for row in examples)
        raise IncompleteMoveError(
            f"{failed_moves.count()} of {moves.count()} files did not move: {details}"
        )
