"""Table maintenance jobs: sales table refresh, customer erasure, compaction and repair."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tillhouse.functions.times import timestamp_literal, to_utc_date
from tillhouse.operators.frames import union_tables
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import erasure, sales_table
from tillhouse.plans.backfill import backfill
from tillhouse.plans.repair import repair
from tillhouse.queries.workspace import (
    LOAD_TIME,
    SNAPSHOT_TIME,
    create_isolated_lake,
    create_materialized_lake,
)
from tillhouse.retail import ORDER_ITEMS, ORDERS, TABLES
from tillhouse.runtime import folders
from tillhouse.runtime.scratch import checkpoint_dataframe, create_scratch_folder
from tillhouse.runtime.tasks import run_concurrently
from tillhouse.sinks.tables import ParquetTable
from tillhouse.sources.dataset import Dataset
from tillhouse.spec import INGESTED_AT, TableSpec

log = logging.getLogger(__name__)

DORMANT_SINCE = datetime(2025, 2, 1, tzinfo=UTC)


def refresh_sales_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all pending batches and return each item with its current order and product attributes.

    The sales table is refreshed after each batch, including items that were not resent but whose
    order or product was corrected. ``changed_batch`` is the last batch that changed a row's values,
    which lets consumers read incrementally. Returns one row per item.
    """
    data = Dataset(spark, sf_dir)
    lake = create_isolated_lake(data, *TABLES)
    feeds = {spec: data.feed(spec) for spec in TABLES}
    sales_table.build(lake)
    refresh = partial(sales_table.refresh, lake, feeds)
    backfill(
        lake,
        feeds,
        create_scratch_folder(spark, "progress"),
        LOAD_TIME,
        after_batch=refresh,
    )
    return sales_table.table(lake).read()


def erase_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase customers inactive since February from the orders, items and quarantine tables.

    Deletes their orders and every item and quarantine line that references those customers or orders.
    Logs the deletion counts and returns one row per remaining record, read back from storage.
    """
    data = Dataset(spark, sf_dir)
    lake = create_materialized_lake(data, ORDERS, ORDER_ITEMS)
    quarantine_df = data.table("quarantine_lines")
    quarantine_table = ParquetTable(
        spark,
        folders.join(lake.quarantine_folder, "lines"),
        quarantine_df.schema,
        ("entry_id",),
    )
    quarantine_table.create(quarantine_df)
    last_orders = (
        data.stored(ORDERS).groupBy("user_id").agg(F.max("order_ts").alias("latest"))
    )
    log.info(
        "%s",
        erasure.erase_users(
            lake,
            last_orders.filter(col("latest") < timestamp_literal(DORMANT_SINCE)),
            quarantine_table,
        ),
    )

    def select_keys(df: DataFrame, key: str) -> DataFrame:
        return df.select(col(key).alias("row_key"), "order_id", "user_id")

    tables = {
        spec.name: select_keys(lake.table(spec).read(), *spec.keys)
        for spec in (ORDERS, ORDER_ITEMS)
    }
    return union_tables(
        {
            **tables,
            "quarantine": select_keys(
                erasure.with_references(quarantine_table.read()), "entry_id"
            ),
        }
    )


def compact_tables(
    spark: SparkSession, sf_dir: str, file_bytes: int = 128 * 2**20
) -> DataFrame:
    """Compact the small files left by daily loads in all three tables and return partition statistics.

    Each table is first written with separate files per ingestion date. Returns one row per
    partition with its row count, its latest ingestion timestamp (unchanged by compaction) and its
    file counts before and after.
    """
    data = Dataset(spark, sf_dir)
    lake = create_isolated_lake(data)
    ingestion_date = to_utc_date(col(INGESTED_AT))

    def compact_and_report(spec: TableSpec) -> DataFrame:
        table, [partition_col] = lake.table(spec), spec.partition_by
        table.create(data.stored(spec).limit(0))
        table.append(data.stored(spec), apart=ingestion_date)
        stats_before = checkpoint_dataframe(
            table.partitions().select(
                partition_col, col("file_count").alias("files_before")
            )
        )
        table.compact(file_bytes)
        lake.publish(spec)
        write_metrics = F.max(INGESTED_AT).alias("latest_write"), count_distinct(
            ingestion_date
        ).alias("write_days")
        stats_after = table.partitions(*write_metrics)
        return lookup_join(stats_after, stats_before, partition_col).select(
            col(partition_col).cast("string").alias("partition_value"),
            *(
                "row_count",
                "min_key",
                "max_key",
                "latest_write",
                "write_days",
                "files_before",
            ),
            col("file_count").alias("files_after"),
        )

    reports = run_concurrently(
        spark, *(partial(compact_and_report, spec) for spec in TABLES)
    )
    return union_tables({spec.name: report for spec, report in zip(TABLES, reports)})


def repair_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the damaged tables to restore their integrity and return the outcome for each row.

    A row is kept, superseded by a later row with the same key, or quarantined for a rule violation
    or a missing parent. ``mended_columns`` lists the corrected columns of a kept row, such as a date
    that did not match its source string. Run ``damage_report`` first to check whether repair is needed.
    """
    data = Dataset(spark, sf_dir)
    return repair(
        create_isolated_lake(data),
        {spec: data.damaged(spec) for spec in TABLES},
        ["row_id"],
        SNAPSHOT_TIME,
    )
