"""Rebuild curated tables corrupted by interrupted merges or manual edits."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.frames import union_tables
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.curate import read_parent_keys, validate_batch
from tillhouse.plans.lake import TableContents, Lake
from tillhouse.plans.stages import stage
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.spec import INGESTED_AT, TableSpec, group_by_dependency_level


def repair(
    lake: Lake,
    corrupt_tables: TableContents,
    id_columns: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Rewrite corrupt tables into the lake, parents first, restoring the invariants that a load guarantees.

    Derived columns are recomputed, and invalid or orphaned rows are quarantined. The rest are deduplicated
    to the latest row per key, which keeps its ``ingestion_timestamp``; ties are broken by column values.
    The result gives the ``outcome`` of each input row, identified by ``id_columns``: ``kept``,
    ``superseded`` or its rejection cause. For kept rows, ``mended_columns`` lists the corrected columns.
    """

    def rebuild_table(spec: TableSpec) -> DataFrame:
        columns = spec.row_schema.names
        with stage(spec.name):
            batch = validate_batch(
                spec,
                corrupt_tables[spec].withColumn("as_found", struct(*columns)),
                read_parent_keys(lake, spec),
            )
            changed_columns = concat_matching_names(
                {name: ~col(name).eqNullSafe(col("as_found")[name]) for name in columns}
            )
            valid_rows = (
                batch.accepted()
                .withColumn("mended_columns", changed_columns)
                .drop("as_found")
            )
            latest = materialize(
                latest_per_key(
                    valid_rows,
                    spec.keys,
                    [INGESTED_AT, *spec.source_columns, *id_columns],
                )
            )
            run_concurrently(
                lake.spark,
                partial(lake.table(spec).create, latest),
                partial(batch.quarantine, lake, run_time),
            )
            lake.publish(spec)
        retained = latest.select(
            *id_columns, lit("kept").alias("outcome"), "mended_columns"
        )
        outcome = coalesce("cause", "outcome", lit("superseded")).alias("outcome")
        return lookup_join(batch.tagged, retained, id_columns).select(
            *id_columns, outcome, "mended_columns"
        )

    reports = {}
    for specs in group_by_dependency_level(corrupt_tables):
        level_reports = run_concurrently(
            lake.spark, *(partial(rebuild_table, spec) for spec in specs)
        )
        reports |= {spec.name: report for spec, report in zip(specs, level_reports)}
    return union_tables(reports)
