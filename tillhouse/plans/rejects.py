"""Quarantine maintenance: summaries, sampling, retries and retention.

Every function takes quarantine lines with ``entry_id`` (higher is newer), ``table_name`` and ``json_text``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from tillhouse.functions.json_objects import parse_object, cast_field
from tillhouse.functions.times import (
    timestamp_literal,
    older_than,
    parse_instant,
    to_utc_date,
)
from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.integrity import RULE_CAUSE
from tillhouse.operators.joins import lookup_join, prune_to_batch_keys
from tillhouse.plans import curate
from tillhouse.plans.inventory import RETENTION_DAYS
from tillhouse.plans.lake import QUARANTINE_PREFIX, Lake
from tillhouse.retail import TABLES
from tillhouse.runtime.scratch import checkpoint_dataframe
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.sinks.quarantine import write_quarantine_lines
from tillhouse.spec import INGESTED_AT, TableSpec

QUARANTINE_RETENTION_DAYS = RETENTION_DAYS[QUARANTINE_PREFIX]

_SAMPLE_BUCKETS = 256
_REASON_FIELD = StructField("reject_reason", StringType())
_REJECTED_AT_FIELD = StructField("rejected_at", StringType())


def parse_lines(lines: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Parse ``fields`` from ``json_text`` and add ``readable``. Missing, mistyped or unparseable fields are null."""
    parsed = col("_object")
    typed_columns = {
        field.name: cast_field(parsed[field.name], field.dataType) for field in fields
    }
    return (
        lines.withColumn("_object", parse_object(col("json_text"), typed_columns))
        .withColumns({"readable": parsed.isNotNull(), **typed_columns})
        .drop("_object")
    )


def summarize(lines: DataFrame, specs: Sequence[TableSpec] = TABLES) -> DataFrame:
    """Count lines, unparseable lines and business keys per table, rejection date and reason."""
    key_fields = {spec.name: spec.source_schema[spec.keys[0]] for spec in specs}
    key = coalesce(
        *(
            when(col("table_name") == name, col(field.name))
            for name, field in key_fields.items()
        )
    )
    rejected_day = to_utc_date(parse_instant(col("rejected_at")))
    return (
        parse_lines(lines, [*key_fields.values(), _REASON_FIELD, _REJECTED_AT_FIELD])
        .withColumns({"key": key, "rejected_day": rejected_day})
        .groupBy("table_name", "rejected_day", "reject_reason")
        .agg(
            count("*").alias("line_count"),
            count_if(~col("readable")).alias("unreadable_lines"),
            count_distinct("key").alias("distinct_keys"),
            count_if(col("key").isNull()).alias("keyless_lines"),
        )
    )


def sample(lines: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample the ``size`` lines per table with the lowest seeded hash of ``entry_id``, or all if there are fewer.

    The sample is deterministic, so neither input order nor task retries can change it.
    """
    entry_hash = xxhash64(lit(seed), "entry_id")
    # Take the top N per hash bucket first, so a table's lines are spread across tasks even for a large sample.
    bucketed = lines.withColumn("_share", pmod(entry_hash, lit(_SAMPLE_BUCKETS)))
    candidates = top_n_per_group(
        bucketed, ["table_name", "_share"], [entry_hash, "entry_id"], size, "_lot"
    )
    sampled = top_n_per_group(
        candidates, ["table_name"], [entry_hash, "entry_id"], size, "_lot"
    )
    numbered = top_n_per_group(sampled, ["table_name"], ["entry_id"], size, "sample_no")
    populations = lines.groupBy("table_name").agg(count("*").alias("population"))
    return numbered.join(populations, "table_name").select(
        "table_name", "sample_no", "entry_id", "json_text", "population"
    )


def apply_retention(
    lines: DataFrame,
    now: datetime,
    output_folder: str,
    days: float = QUARANTINE_RETENTION_DAYS,
) -> DataFrame:
    """Write and return a new quarantine without the lines older than ``days``. Lines of unknown age are retained."""
    timestamped = parse_lines(lines, [_REJECTED_AT_FIELD]).select(
        *lines.columns, parse_instant(col("rejected_at")).alias("rejected_at")
    )
    # Filtering after the checkpoint keeps the optimizer from parsing each line again in the filter.
    retained = checkpoint_dataframe(timestamped).filter(
        ~older_than(col("rejected_at"), days * 24, now)
    )
    write_quarantine_lines(retained, output_folder)
    return retained


def redrive(
    lake: Lake,
    spec: TableSpec,
    lines: DataFrame,
    parent_keys: curate.ParentKeys,
    run_time: datetime,
    output_folder: str,
) -> DataFrame:
    """Retry a table's quarantined lines, and return each with its fields and ``outcome``.

    The latest valid line per key is merged unless the key already exists in the table, because a
    stored row is considered newer than any reject. Lines that still fail, and lines from other
    tables, are written to ``output_folder`` as the new quarantine.
    """
    table = lake.table(spec)
    table.recover()
    is_target_table = col("table_name") == spec.name
    parsed = checkpoint_dataframe(
        parse_lines(lines.filter(is_target_table), spec.source_schema.fields)
    )
    existing_keys = prune_to_batch_keys(table.read(), parsed, spec.keys).select(
        *spec.keys, lit(True).alias("_stored")
    )
    skip_reason = (
        when(~col("readable"), "unreadable")
        .when(col("cause") == RULE_CAUSE, "invalid")
        .when(col("_stored"), "already_stored")
        .otherwise(col("cause"))
    )
    tagged = curate.tag(spec, parsed, curate.prune_parent_keys(parent_keys, parsed))
    classified = checkpoint_dataframe(
        lookup_join(tagged, existing_keys, spec.keys).withColumn("outcome", skip_reason)
    )
    valid_lines = classified.filter(col("outcome").isNull())
    latest_entries = valid_lines.groupBy(*spec.keys).agg(
        F.max("entry_id").alias("_last")
    )
    dedup_outcome = when(col("entry_id") == col("_last"), "recovered").otherwise(
        "superseded"
    )
    outcomes = lookup_join(classified, latest_entries, spec.keys).withColumn(
        "outcome", coalesce("outcome", dedup_outcome)
    )
    recovered = outcomes.filter(col("outcome") == "recovered")
    failed_lines = classified.filter(col("outcome") != "already_stored")
    run_concurrently(
        lake.spark,
        lambda: table.merge(
            recovered.withColumn(INGESTED_AT, timestamp_literal(run_time))
        ),
        lambda: write_quarantine_lines(
            union_by_name([failed_lines, lines.filter(~is_target_table)]), output_folder
        ),
    )
    lake.publish(spec)
    return outcomes.select("entry_id", *spec.source_columns, "outcome")
