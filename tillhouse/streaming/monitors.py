"""Live monitors that keep small aggregates in the state store and overwrite a report on each trigger."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    floor,
    lead,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.functions.times import add_hours, hours_between, timestamp_literal
from tillhouse.plans.health import MAX_AGE_HOURS, is_commit_log_key
from tillhouse.retail import TABLE_NAMES
from tillhouse.sinks.tables import ParquetTable
from tillhouse.spec import TableSpec
from tillhouse.streaming.runner import build_foreach_batch_writer

_RULE_FAILURES_SCHEMA = "batch_no int, rule_name string, rows_seen bigint, rows_failed bigint, failure_rate double"
_STALE_PERIODS_SCHEMA = (
    "bucket_name string, table_name string, "
    "stale_from timestamp, stale_until timestamp, stale_hours double"
)


def rule_failures(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the report table maintained by ``monitor_rule_failures``."""
    schema = StructType.fromDDL(_RULE_FAILURES_SCHEMA)
    return ParquetTable(
        spark, f"{folder}/rule_failures", schema, ("batch_no", "rule_name")
    )


def monitor_rule_failures(
    lines_df: DataFrame, spec: TableSpec, folder: str
) -> DataStreamWriter:
    """Count failures per validation rule and feed batch. The state holds one row per batch."""
    report_table = rule_failures(lines_df.sparkSession, folder)
    rules = spec.rules()
    counts_df = (
        spec.prepare(lines_df)
        .groupBy("batch_no")
        .agg(
            count("*").alias("rows_seen"),
            *(count_if(rule).alias(name) for name, rule in rules.items()),
        )
    )

    def write_report(wide_df: DataFrame, _: int) -> None:
        long_df = wide_df.unpivot(
            ["batch_no", "rows_seen"], list(rules), "rule_name", "rows_failed"
        )
        report_table.create(
            long_df.withColumn("failure_rate", col("rows_failed") / col("rows_seen"))
        )

    return build_foreach_batch_writer(counts_df, write_report, folder, "complete")


def get_stale_periods_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the report table maintained by ``monitor_table_freshness``."""
    keys = ("bucket_name", "table_name", "stale_from")
    return ParquetTable(
        spark,
        f"{folder}/stale_periods",
        StructType.fromDDL(_STALE_PERIODS_SCHEMA),
        keys,
    )


def monitor_table_freshness(
    objects_df: DataFrame,
    folder: str,
    now: datetime | None = None,
    max_age_hours: float = MAX_AGE_HOURS,
    tables: Sequence[str] = TABLE_NAMES,
) -> DataStreamWriter:
    """Record each period in which a table's latest commit was older than ``max_age_hours``.

    A gap that long cannot fit inside a tumbling window of ``max_age_hours``, so the state keeps only
    the first and last commit per window. A late commit can split or remove a period already reported.
    Staleness is measured as of ``now``, which defaults to the time of each trigger.
    """
    report_table = get_stale_periods_table(objects_df.sparkSession, folder)
    as_of_time = current_timestamp() if now is None else timestamp_literal(now)
    commit_time = col("last_modified")
    table_name = coalesce(*(when(is_commit_log_key(name), name) for name in tables))
    window_index = floor(unix_seconds(commit_time) / max(int(max_age_hours * 3600), 1))
    commit_ranges_df = (
        objects_df.withColumn("table_name", table_name)
        .filter(col("table_name").isNotNull() & (commit_time <= as_of_time))
        .groupBy("bucket_name", "table_name", window_index.alias("span"))
        .agg(F.min(commit_time).alias("first"), F.max(commit_time).alias("last"))
    )

    def write_report(batch_df: DataFrame, _: int) -> None:
        window_spec = Window.partitionBy("bucket_name", "table_name").orderBy("span")
        periods_df = batch_df.withColumns(
            {
                "stale_from": add_hours(col("last"), max_age_hours),
                "stale_until": lead("first").over(window_spec),
            }
        )
        stale_hours = hours_between(
            col("stale_from"), coalesce("stale_until", as_of_time)
        )
        report_table.create(
            periods_df.withColumn("stale_hours", stale_hours).filter(
                col("stale_hours") > 0
            )
        )

    return build_foreach_batch_writer(
        commit_ranges_df, write_report, folder, "complete"
    )
