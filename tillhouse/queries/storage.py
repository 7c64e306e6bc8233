"""Health checks, archive plans and retention, based on the stored tables and storage listings."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import archive, health, inventory
from tillhouse.queries.workspace import (
    LOAD_TIME,
    SNAPSHOT_TIME,
    create_landing_folder,
    new_results_path,
)
from tillhouse.retail import TABLES
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landed import RAW_PREFIX, LandedFiles


def _read_stored_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return {spec.name: Dataset(spark, sf_dir).stored(spec) for spec in TABLES}


def _objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).table("bucket_objects")


def row_count_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each stored table has rows; ``health.require_rows`` raises if one is empty.

    This is the last check before raw files are archived. Returns one row per table, even if empty.
    """
    return health.count_table_rows(_read_stored_tables(spark, sf_dir))


def table_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the time since the last ingestion into each stored table.

    The age is based on the rows' ``ingestion_timestamp``, so a run that wrote nothing cannot make a
    table look fresh. A table is stale after more than 24 hours.
    """
    return health.compute_freshness(_read_stored_tables(spark, sf_dir), SNAPSHOT_TIME)


def table_health(
    spark: SparkSession,
    sf_dir: str,
    now: datetime = SNAPSHOT_TIME,
    max_age_hours: float = health.MAX_AGE_HOURS,
) -> DataFrame:
    """Check the commit log, catalog entry and commit age of each shop's three tables.

    Reads only the storage and catalog listings, so it scales to any number of shops without opening
    data files. Returns three rows per shop. A table is stale if its last commit is older than
    ``max_age_hours`` (24 by default).
    """
    catalog_entries = Dataset(spark, sf_dir).table("catalog_entries")
    return health.compute_listing_health(
        _objects(spark, sf_dir), catalog_entries, now, max_age_hours
    )


def quality_gate(
    spark: SparkSession,
    sf_dir: str,
    now: datetime = SNAPSHOT_TIME,
    max_age_hours: float = health.MAX_AGE_HOURS,
) -> DataFrame:
    """Evaluate the quality gate for each shop; ``health.require_passed`` raises if one fails.

    ``verdict`` is the most severe failure among the shop's tables: a missing commit log, then a
    missing catalog entry, then staleness. ``failed_tables`` lists the tables with that failure.
    """
    return health.evaluate_quality_gate(table_health(spark, sf_dir, now, max_age_hours))


def partition_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a manifest of all data files and summarize them by shop, table and partition.

    Folder names are decoded into partition values. File counts and sizes help detect missing days,
    oversized partitions and too many small files.
    """
    return inventory.crawl_partitions(
        _objects(spark, sf_dir), new_results_path(spark, "manifest")
    )


def catalog_sync_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan the actions needed to sync each shop's catalog with the tables in its storage.

    Returns one row per shop and table found in the catalog or in storage, including leftover
    tables. ``action`` is one of register, review, repoint, refresh or none.
    """
    return inventory.build_catalog_sync_plan(
        _objects(spark, sf_dir), Dataset(spark, sf_dir).table("catalog_entries")
    )


def object_expiry(
    spark: SparkSession,
    sf_dir: str,
    now: datetime = SNAPSHOT_TIME,
    retention_days: Mapping[str, float] = inventory.RETENTION_DAYS,
) -> DataFrame:
    """Write the expired object keys and count retained and expired objects per shop and zone.

    By default, archived files expire after 90 days and rejected records after 30. Nothing is
    deleted here: the key list is the input for the object store's bulk delete.
    """
    return inventory.expire_objects(
        _objects(spark, sf_dir), now, new_results_path(spark, "expired"), retention_days
    )


def archive_manifest(
    spark: SparkSession,
    sf_dir: str,
    raw_prefix: str = RAW_PREFIX,
    archive_prefix: str = archive.ARCHIVE_PREFIX,
) -> DataFrame:
    """Map each raw object to its timestamped archive key.

    The archive key is the full source key under a run timestamp prefix, which prevents collisions
    and allows each file to be restored to its original location.
    """
    return archive.manifest(
        _objects(spark, sf_dir), SNAPSHOT_TIME, raw_prefix, archive_prefix
    )


def landing_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an archive manifest by walking a landing folder, including hidden and empty files.

    This is ``archive_manifest`` for storage that provides no object listing. Returns one row per
    file in the raw zone, with its archive key and size.
    """
    root = create_landing_folder(Dataset(spark, sf_dir)).root
    object_listing = archive.to_object_listing(
        LandedFiles.in_folder(spark, root).listing, root
    )
    return archive.manifest(object_listing, LOAD_TIME).drop("bucket_name")


def archive_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each shop's archived file count and its first twenty moves.

    This is the operator's summary of an archive run. A shop with nothing to archive still gets a
    row, so missing output is never mistaken for success.
    """
    return archive.build_archive_report(_objects(spark, sf_dir), SNAPSHOT_TIME)


def archive_restore_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a plan to restore each shop's latest archived batch to its raw zone.

    Returns one row per file in the latest run, as determined by the timestamp in the archive key.
    ``would_overwrite`` indicates that a newer file has since landed under the same name.
    """
    return archive.build_restore_plan(_objects(spark, sf_dir))
