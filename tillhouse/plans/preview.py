"""Dry-run a load and report the outcome per file, without modifying the lake."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count, count_if, lit

from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.frames import union_by_name, union_tables
from tillhouse.operators.integrity import RULE_CAUSE, get_known_keys
from tillhouse.plans.lake import Lake
from tillhouse.plans.scan import scan_files
from tillhouse.retail import TABLES
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.sources.headers import ACCEPTED
from tillhouse.sources.landed import FILE_ORDER_COLUMNS, LandedFiles
from tillhouse.spec import TableSpec


def preview_load(
    lake: Lake, files: LandedFiles, specs: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Return one report row per input file. ``specs`` must include all parent tables and list them first.

    A file's ``rows_read`` are split into ``rule_failures``, ``orphans``, rows ``superseded`` by a
    later row with the same key, and rows that would be ``merged``.
    """
    scans = run_concurrently(
        lake.spark, *(partial(scan_files, files, spec) for spec in specs)
    )
    upserts, reports = {}, {}
    for spec, scan in zip(specs, scans):
        parent_keys = {
            key: get_known_keys(
                key.column, union_by_name([lake.table(parent).read(), upserts[parent]])
            ).distinct()
            for key, parent in spec.foreign_keys.items()
        }
        batch = scan.checked_against(parent_keys)
        latest = latest_per_key(batch.accepted(), spec.keys, FILE_ORDER_COLUMNS)
        upserts[spec] = materialize(
            latest.select(*spec.keys, "file_path", lit(True).alias("wins"))
        )
        reports[spec.name] = _count_row_outcomes(
            scan.files, batch.tagged, upserts[spec]
        )
    return union_tables(reports)


def _count_row_outcomes(
    file_statuses: DataFrame, tagged: DataFrame, upserts: DataFrame
) -> DataFrame:
    rows_read = count("record_no")
    rows_merged = count("wins")
    cause = col("cause")
    return (
        union_by_name([file_statuses, tagged, upserts])
        .groupBy("file_path")
        .agg(
            bool_and(col("status") == ACCEPTED).alias("accepted"),
            rows_read.alias("rows_read"),
            count_if(cause == RULE_CAUSE).alias("rule_failures"),
            count_if(cause != RULE_CAUSE).alias("orphans"),
            (rows_read - count(cause) - rows_merged).alias("superseded"),
            rows_merged.alias("merged"),
        )
    )
