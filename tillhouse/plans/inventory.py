"""Partition discovery, catalog sync planning and retention reporting from a storage listing."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    split,
    struct,
    substr,
    when,
)

from tillhouse.functions.text import percent_decode
from tillhouse.functions.times import older_than
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.archive import ARCHIVE_PREFIX
from tillhouse.plans.health import LOG_FOLDER
from tillhouse.plans.lake import QUARANTINE_PREFIX, TABLE_PREFIX
from tillhouse.retail import TABLE_NAMES
from tillhouse.sinks.writers import export_parquet

RETENTION_DAYS = {ARCHIVE_PREFIX: 90, QUARANTINE_PREFIX: 30}
"""Retention period for each zone, in 24-hour days."""

_LOG_OBJECT_PATTERN = rf"\A([^/]+)/{LOG_FOLDER}/"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DATA_FILE_PATTERN = r"\A([^/]*)/([^/=]*=[^/]*)/[^/]*\.parquet\z"


def find_data_files(
    objects: DataFrame,
    tables: Sequence[str] = TABLE_NAMES,
    table_prefix: str = TABLE_PREFIX,
) -> DataFrame:
    """Return the objects matching ``<prefix>/TABLE/COLUMN=VALUE/NAME.parquet``, with their table and partition."""
    prefix = table_prefix.strip("/") + "/"
    relative_key = substr("object_key", lit(len(prefix) + 1))
    return (
        objects.filter(col("object_key").startswith(prefix))
        .withColumn("table_name", regexp_extract(relative_key, _DATA_FILE_PATTERN, 1))
        .withColumn(
            "partition_folder", regexp_extract(relative_key, _DATA_FILE_PATTERN, 2)
        )
        .filter(col("table_name").isin(list(tables)))
    )


def crawl_partitions(
    objects: DataFrame, manifest_folder: str, table_prefix: str = TABLE_PREFIX
) -> DataFrame:
    """Write a manifest of the files from ``find_data_files``, and return one row per partition."""
    files = export_parquet(
        find_data_files(objects, table_prefix=table_prefix), manifest_folder
    )
    key_value = split("partition_folder", "=", 2)
    return files.groupBy("bucket_name", "table_name", "partition_folder").agg(
        key_value[0].alias("partition_column"),
        when(key_value[1] != _NULL_PARTITION, percent_decode(key_value[1])).alias(
            "partition_value"
        ),
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("last_modified").alias("last_modified"),
    )


def build_catalog_sync_plan(
    objects: DataFrame, catalog_entries: DataFrame, table_prefix: str = TABLE_PREFIX
) -> DataFrame:
    """Return the catalog sync ``action`` for each bucket and table that has a commit log or a catalog entry.

    The first matching action applies: ``register`` (no entry), ``review`` (no log; entries are never
    dropped automatically), ``repoint`` (the entry points to another location), ``refresh`` (commits
    are newer than the entry), or ``none``.
    """
    prefix = table_prefix.strip("/") + "/"
    log_table_name = regexp_extract(
        substr("object_key", lit(len(prefix) + 1)), _LOG_OBJECT_PATTERN, 1
    )
    commits = (
        objects.filter(col("object_key").startswith(prefix))
        .select("bucket_name", log_table_name.alias("table_name"), "last_modified")
        .filter(col("table_name") != "")
    )
    committed_at = col("latest_commit_at")
    registered_at = col("registered_at")
    has_expected_path = btrim("table_path", lit("/")).eqNullSafe(
        concat(lit(prefix), "table_name")
    )
    action = (
        when(registered_at.isNull(), "register")
        .when(committed_at.isNull(), "review")
        .when(~col("at_home"), "repoint")
        .when(committed_at > registered_at, "refresh")
        .otherwise("none")
    )
    return (
        union_by_name(
            [commits, catalog_entries.withColumn("at_home", has_expected_path)]
        )
        .groupBy("bucket_name", "table_name")
        .agg(
            F.max("last_modified").alias("latest_commit_at"),
            F.max("updated_at").alias("registered_at"),
            bool_and("at_home").alias("at_home"),
        )
        .withColumn("action", action)
        .drop("at_home")
    )


def expire_objects(
    objects: DataFrame,
    now: datetime,
    expired_folder: str,
    retention_days: Mapping[str, float] = RETENTION_DAYS,
) -> DataFrame:
    """Write a manifest of expired objects, and return retained and expired totals per bucket and zone.

    Nothing is deleted here; the manifest is the input for the object store's bulk deletion.
    """
    zone_rules = [
        when(
            col("object_key").startswith(f"{zone}/"),
            struct(
                lit(zone).alias("zone"),
                older_than(col("last_modified"), days * 24, now).alias("expired"),
            ),
        )
        for zone, days in retention_days.items()
    ]
    classified = (
        objects.withColumn("verdict", coalesce(*zone_rules))
        .filter(col("verdict").isNotNull())
        .select(*objects.columns, "verdict.*")
    )
    classified.filter("expired").drop("expired").write.parquet(expired_folder)
    totals = []
    for name, condition in (("kept", ~col("expired")), ("expired", col("expired"))):
        totals.append(count_if(condition).alias(f"{name}_objects"))
        totals.append(
            F.sum(when(condition, col("size_bytes")).otherwise(0)).alias(
                f"{name}_bytes"
            )
        )
    return classified.groupBy("bucket_name", "zone").agg(*totals)
