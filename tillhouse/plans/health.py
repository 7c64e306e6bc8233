"""Health checks that verify tables exist, are registered in the catalog, are fresh and are not empty.

Each check returns a report. The ``require_`` functions raise if a report contains failures, for
callers that need to fail fast.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType, TimestampType

from tillhouse.functions.text import concat_matching_names
from tillhouse.functions.times import (
    as_utc,
    hours_between,
    timestamp_literal,
    older_than,
)
from tillhouse.operators.frames import empty_dataframe, union_by_name, union_tables
from tillhouse.plans.lake import TABLE_PREFIX, Lake
from tillhouse.retail import TABLE_NAMES, TABLES
from tillhouse.runtime import folders
from tillhouse.runtime.scratch import checkpoint_and_measure
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.sinks.tables import ParquetTable
from tillhouse.spec import INGESTED_AT, TableSpec

MAX_AGE_HOURS = 24.0
PASSED = "passed"
LOG_FOLDER = "_delta_log"

_MAX_REPORTED_FAILURES = 20


class UnhealthyTablesError(RuntimeError):
    """Raised when a health check fails. The message lists the failing tables."""


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the total ``row_count`` and a ``has_rows`` flag for each table."""
    counts = union_tables(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()}
    )
    return counts.withColumn("has_rows", col("row_count") > 0)


def require_rows(counts: DataFrame) -> None:
    """Raise if ``count_table_rows`` found empty tables."""
    if empty_tables := [row.table_name for row in counts.collect() if not row.has_rows]:
        raise UnhealthyTablesError(f"Tables without rows: {', '.join(empty_tables)}")


def _with_age(
    report: DataFrame, timestamp_column: str, now: datetime, max_age_hours: float
) -> DataFrame:
    return report.withColumns(
        {
            "age_hours": hours_between(col(timestamp_column), timestamp_literal(now)),
            "is_stale": older_than(col(timestamp_column), max_age_hours, now),
        }
    )


def compute_freshness(
    tables: Mapping[str, DataFrame], now: datetime, max_age_hours: float = MAX_AGE_HOURS
) -> DataFrame:
    """Report each table's freshness. ``latest_write`` comes from its rows, so an empty run cannot advance it."""
    aggregations = [
        F.max(INGESTED_AT).alias("latest_write"),
        coalesce(max_by("count", INGESTED_AT), lit(0)).alias("latest_rows"),
    ]
    latest = union_tables(
        {
            name: df.groupBy(INGESTED_AT).count().agg(*aggregations)
            for name, df in tables.items()
        }
    )
    return _with_age(latest, "latest_write", now, max_age_hours)


def is_commit_log_key(table_name: str, table_prefix: str = TABLE_PREFIX) -> Column:
    """Return a condition that is true when ``object_key`` belongs to the table's commit log."""
    return col("object_key").startswith(
        f"{table_prefix.strip('/')}/{table_name}/{LOG_FOLDER}/"
    )


def compute_listing_health(
    objects: DataFrame,
    catalog_entries: DataFrame,
    now: datetime,
    max_age_hours: float = MAX_AGE_HOURS,
    tables: Sequence[str] = TABLE_NAMES,
    table_prefix: str = TABLE_PREFIX,
) -> DataFrame:
    """Report commit log presence, catalog registration and commit age per bucket and required table.

    The two listings are unioned and reduced to one row per bucket in a single aggregation, avoiding a join.
    """
    last_modified = col("last_modified")
    table_aggregations = [
        struct(
            lit(name).alias("table_name"),
            (count_if(col("table_name") == name) > 0).alias("in_catalog"),
            F.max(when(is_commit_log_key(name, table_prefix), last_modified)).alias(
                "latest_commit_at"
            ),
        )
        for name in tables
    ]
    report = (
        union_by_name([objects, catalog_entries])
        .groupBy("bucket_name")
        .agg(array(*table_aggregations).alias("tables"))
        .select("bucket_name", inline("tables"))
        .select(
            "bucket_name",
            "table_name",
            col("latest_commit_at").isNotNull().alias("log_present"),
            "in_catalog",
            "latest_commit_at",
        )
    )
    return _with_age(report, "latest_commit_at", now, max_age_hours)


def compute_lake_health(
    lake: Lake,
    now: datetime,
    max_age_hours: float = MAX_AGE_HOURS,
    specs: Sequence[TableSpec] = TABLES,
) -> DataFrame:
    """Build a lake's health report for ``evaluate_quality_gate``, using its database as the shop's ``bucket_name``."""
    return get_table_states(
        lake, [spec.name for spec in specs], now, max_age_hours
    ).withColumns(
        {
            "bucket_name": lit(lake.database),
            "log_present": col("written"),
            "in_catalog": col("registered"),
        }
    )


def get_table_states(
    lake: Lake,
    names: Sequence[str],
    now: datetime,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Return ``written``, ``registered``, ``row_count``, ``latest_write`` and ``is_stale`` for each table.

    State is read from storage only. A table left partially published by an interrupted write counts as not written.
    """
    timestamp_schema = StructType().add(INGESTED_AT, TimestampType())

    def read_state(name: str) -> DataFrame:
        table = ParquetTable(
            lake.spark, folders.join(lake.table_folder, name), timestamp_schema, keys=()
        )
        table_exists = table.exists()
        return (
            table.read()
            if table_exists
            else empty_dataframe(lake.spark, timestamp_schema)
        ).select(
            lit(table_exists).alias("written"),
            lit(lake.is_published(name)).alias("registered"),
            count("*").alias("row_count"),
            F.max(INGESTED_AT).alias("latest_write"),
        )

    states = dict(
        zip(
            names,
            run_concurrently(
                lake.spark, *(partial(read_state, name) for name in names)
            ),
        )
    )
    return union_tables(states).withColumn(
        "is_stale", older_than(col("latest_write"), max_age_hours, now)
    )


def gate(
    spark: SparkSession,
    database: str,
    table_folder: str,
    required: Sequence[str] = TABLE_NAMES,
    max_age_hours: float = MAX_AGE_HOURS,
    now: datetime | None = None,
) -> DataFrame:
    """Return a snapshot of ``get_table_states`` for the required tables, with the overall ``verdict`` on each row.

    This is a standalone, read-only job that does not depend on the load's in-memory state.
    The verdict is the most severe failure across all tables, or ``passed``.
    """
    lake = Lake(spark, database, table_folder, quarantine_folder="")
    checks = {
        failure: bool_or(condition)
        for failure, condition in _table_failure_conditions().items()
    }
    states, metrics = checkpoint_and_measure(
        get_table_states(lake, required, as_utc(now), max_age_hours), **checks
    )
    return states.withColumn(
        "verdict",
        lit(next((failure for failure in checks if metrics[failure]), PASSED)),
    )


def require_usable(report: DataFrame) -> None:
    """Raise if the ``gate`` report failed, listing the tables that caused its verdict."""
    matches_verdict = coalesce(
        *(
            when(col("verdict") == failure, condition)
            for failure, condition in _table_failure_conditions().items()
        )
    )
    if failed := report.filter(matches_verdict).collect():
        names = ", ".join(row.table_name for row in failed)
        raise UnhealthyTablesError(
            f"Quality gate failed: {failed[0].verdict} ({names})"
        )


def _table_failure_conditions() -> dict[str, Column]:
    return {
        "missing_table": ~col("written"),
        "missing_catalog_entry": ~col("registered"),
        "stale": col("is_stale"),
        "empty": col("row_count") == 0,
    }


def evaluate_quality_gate(
    health: DataFrame, tables: Sequence[str] = TABLE_NAMES
) -> DataFrame:
    """Return each bucket's most severe failure (or ``passed``) as ``verdict``, with the matching ``failed_tables``."""
    checks = {
        "missing_log": ~col("log_present"),
        "missing_catalog_entry": ~col("in_catalog"),
        "stale": col("is_stale"),
    }
    bucket_failures = health.groupBy("bucket_name").agg(
        *(
            concat_matching_names(
                {
                    name: bool_or(condition & (col("table_name") == name))
                    for name in tables
                }
            ).alias(failure)
            for failure, condition in checks.items()
        )
    )
    verdict = coalesce(
        *(when(col(failure).isNotNull(), failure) for failure in checks), lit(PASSED)
    )
    return bucket_failures.select(
        "bucket_name",
        verdict.alias("verdict"),
        coalesce(*checks).alias("failed_tables"),
    )


def require_passed(report: DataFrame) -> None:
    """Raise if ``evaluate_quality_gate`` reported a failure, listing the failed tables of the first few buckets."""
    failed = (
        report.filter(col("verdict") != PASSED)
        .orderBy("bucket_name")
        .take(_MAX_REPORTED_FAILURES)
    )
    if failed:
        details = (
            f"{row.bucket_name}: {row.verdict} ({row.failed_tables})" for row in failed
        )
        raise UnhealthyTablesError("Quality gate failed for " + "; ".join(details))
