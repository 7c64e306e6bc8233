"""Merge the pending feeds into the stored tables, using an isolated lake for each job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.operators import upsert
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.frames import union_by_name, union_tables
from tillhouse.operators.history import build_version_history
from tillhouse.plans import curate
from tillhouse.plans.backfill import backfill
from tillhouse.plans.lake import Lake
from tillhouse.queries.workspace import (
    LOAD_TIME,
    create_isolated_lake,
    new_results_path,
    get_all_parent_keys,
    create_materialized_lake,
)
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tillhouse.runtime.scratch import checkpoint_dataframe, create_scratch_folder
from tillhouse.sinks.tables import ParquetTable
from tillhouse.sinks.writers import export_parquet
from tillhouse.sources.dataset import FEED_ORDER_COLUMNS, Dataset
from tillhouse.spec import INGESTED_AT, TableSpec, with_time_formats

SENDERS_TIME_FORMATS = dict.fromkeys(
    (ORDERS.name, ORDER_ITEMS.name),
    ("yyyy-MM-dd HH:mm", "M/d/yyyy", "dd.MM.yyyy HH:mm", "dd.MM.yyyy"),
)


def _build_merged_lake(data: Dataset, spec: TableSpec) -> Lake:
    lake = create_isolated_lake(data, spec)
    curate.merge_backlog(
        lake, spec, data.feed(spec), get_all_parent_keys(data, spec), LOAD_TIME
    )
    return lake


def curate_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the latest version of each product in the backlog into the products table.

    The latest record has the highest batch number, then the highest line number. It replaces the entire
    stored row and uses its landing time as the ingestion timestamp. Records without an id are quarantined.
    The table is partitioned by department and registered in the catalog. Returns one row per product.
    """
    return _build_merged_lake(Dataset(spark, sf_dir), PRODUCTS).table(PRODUCTS).read()


def curate_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the latest valid version of each order in the backlog into the orders table.

    A single merge gives the same result as merging the batches sequentially. Invalid records are
    quarantined first, so an invalid resend never overwrites a valid order. The table is partitioned
    by business date and registered in the catalog. Returns one row per order.
    """
    return _build_merged_lake(Dataset(spark, sf_dir), ORDERS).table(ORDERS).read()


def curate_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the latest valid version of each order item that passes point-in-time foreign key checks.

    A record is accepted only if its product and order were already stored or arrived as valid records
    in the same or an earlier batch, as if the batches had been loaded on time. The rest are quarantined.
    The table is partitioned by business date and registered in the catalog. Returns one row per item.
    """
    return (
        _build_merged_lake(Dataset(spark, sf_dir), ORDER_ITEMS)
        .table(ORDER_ITEMS)
        .read()
    )


def curate_with_time_formats(
    spark: SparkSession,
    sf_dir: str,
    time_formats: Mapping[str, Sequence[str]] = SENDERS_TIME_FORMATS,
) -> DataFrame:
    """Merge the order and item backlogs, also accepting sender-specific date and time formats.

    Values that only parse with a custom format are normalized before validation. Their records are
    then deduplicated like any other, and recovered orders count as parents in foreign key checks.
    Returns one row per order and per item.
    """
    data = Dataset(spark, sf_dir)
    _, *specs = with_time_formats(TABLES, time_formats)
    lake = create_isolated_lake(data, *specs)
    for spec in specs:
        curate.merge_backlog(
            lake, spec, data.feed(spec), get_all_parent_keys(data, spec), LOAD_TIME
        )
    columns = (
        "order_id",
        "user_id",
        "order_timestamp",
        "date",
        "order_ts",
        "order_date",
        INGESTED_AT,
    )
    return union_tables(
        {
            s.name: lake.table(s).read().select(col(*s.keys).alias("row_key"), *columns)
            for s in specs
        }
    )


def curate_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all three tables and return one audit row per batch and table.

    Each audit row breaks down the rows read into rejected, duplicate, inserted and updated counts, and
    gives the table's resulting row count. Progress is checkpointed after each batch, so an interrupted
    backfill can resume with identical results; see ``tillhouse.plans.backfill``.
    """
    data = Dataset(spark, sf_dir)
    feeds = {spec: data.feed(spec) for spec in TABLES}
    return backfill(
        create_isolated_lake(data, *TABLES),
        feeds,
        create_scratch_folder(spark, "progress"),
        LOAD_TIME,
    )


def first_load_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the initial load of all three tables from the feeds alone and return partition statistics.

    Each feed is treated as a single batch, and any existing data at the target is overwritten.
    Returns one row per table and partition, with its row count, key range and file count, to help
    spot partition skew that would slow down queries.
    """
    data = Dataset(spark, sf_dir)
    lake = create_isolated_lake(data)
    curate.run_initial_load(lake, {spec: data.feed(spec) for spec in TABLES}, LOAD_TIME)

    def get_partition_stats(spec: TableSpec) -> DataFrame:
        [partition_column] = spec.partition_by
        partition_value = col(partition_column).cast("string").alias("partition_value")
        return (
            lake.table(spec)
            .partitions()
            .select(partition_value, "*")
            .drop(partition_column)
        )

    return union_tables({spec.name: get_partition_stats(spec) for spec in TABLES})


def upsert_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the orders backlog, then replay its oldest batch and return the orders table.

    This simulates reprocessing an archived batch. No duplicates are created, but merges are
    last-write-wins, so the replayed orders revert to their old values and get the run time as their
    ingestion timestamp. Returns one row per order.
    """
    data = Dataset(spark, sf_dir)
    lake = _build_merged_lake(data, ORDERS)
    feed_df = data.feed(ORDERS)
    min_batch_no = feed_df.agg(F.min("batch_no")).first()[0]
    curate.merge_batch(
        lake,
        ORDERS,
        feed_df.filter(col("batch_no") == min_batch_no),
        LOAD_TIME,
        ["line_id"],
    )
    return lake.table(ORDERS).read()


def upsert_partition_move(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the latest orders and reconcile the row counts of each partition.

    An order whose business date was corrected must be removed from its old partition, even if that
    leaves the partition empty. Returns one row per date, with the written table's row counts before
    and after the merge, and the inserts, updates and moves that explain the difference.
    """
    data = Dataset(spark, sf_dir)
    table = create_materialized_lake(data, ORDERS).table(ORDERS)
    latest_df = checkpoint_dataframe(curate.get_latest_valid(ORDERS, data.feed(ORDERS)))

    def count_rows_by_date(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("order_date").agg(count("*").alias(count_column))

    stored_df = table.read()
    changes_df = upsert.count_partition_changes(
        latest_df, stored_df, ORDERS.keys, "order_date"
    )
    pre_merge_df = checkpoint_dataframe(
        union_by_name([count_rows_by_date(stored_df, "rows_before"), changes_df])
    )
    table.merge(latest_df.withColumn(INGESTED_AT, col("landed_at")))
    counts_df = union_by_name(
        [pre_merge_df, count_rows_by_date(table.read(), "rows_after")]
    )
    return counts_df.groupBy("order_date").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts_df.columns[1:])
    )


def upsert_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the pending products by key, labeling each row as kept, updated or inserted.

    Nothing is written, so this previews the effect of the pending product batches before they are
    applied. Returns one row per product.
    """
    data = Dataset(spark, sf_dir)
    merge_inputs = (
        PRODUCTS.prepare(data.stored(PRODUCTS)),
        curate.get_latest_valid(PRODUCTS, data.feed(PRODUCTS)),
    )
    return upsert.upsert(
        *(df.select(PRODUCTS.source_columns) for df in merge_inputs), PRODUCTS.keys
    )


def upsert_composite_key(
    spark: SparkSession, sf_dir: str, keys: tuple[str, ...] = ("order_id", "product_id")
) -> DataFrame:
    """Build a table of the latest item per order and product by upserting on the composite key.

    A product can appear more than once in an order; this table holds the current record for each
    pair. The target is the stored item with the highest id, and the latest valid incoming record
    replaces it. ``merge_action`` indicates whether a pair was kept, updated or inserted.
    """
    data = Dataset(spark, sf_dir)
    columns = [
        "order_id",
        "product_id",
        "id",
        "user_id",
        "add_to_cart_order",
        "reordered",
    ]
    target_df = latest_per_key(data.stored(ORDER_ITEMS), keys, ["id"])
    source_df = latest_per_key(
        ORDER_ITEMS.valid(data.feed(ORDER_ITEMS)), keys, FEED_ORDER_COLUMNS
    )
    merged_df = upsert.upsert(
        target_df.select(columns), source_df.select(columns), keys
    )
    table = ParquetTable(
        spark, new_results_path(spark, "order_products"), merged_df.schema, keys
    )
    table.create(merged_df)
    return table.read()


def merge_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the changes from merging the pending order batches, without writing anything.

    Returns one row per valid incoming order, classified as an insert, an update (with the changed
    columns) or an unchanged resend, along with the old and new amounts. Use it to review a backlog
    before it overwrites stored data.
    """
    data = Dataset(spark, sf_dir)
    compare_columns = [
        name for name in ORDERS.source_columns if name not in ORDERS.keys
    ]
    latest_df = curate.get_latest_valid(ORDERS, data.feed(ORDERS))
    return upsert.preview_changes(
        latest_df, data.stored(ORDERS), ORDERS.keys, compare_columns
    ).select(
        "order_id",
        "change_type",
        "changed_columns",
        col("stored.total_amount").alias("old_amount"),
        col("total_amount").alias("new_amount"),
    )


def product_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 product history, preserving versions that a merge would overwrite.

    A version starts with the stored row or with a batch that changes the product's name or
    department, and stays valid until the next such batch. This lets reports look up a product's
    department at a point in time.
    """
    data = Dataset(spark, sf_dir)
    tracked_columns = [
        name for name in PRODUCTS.source_columns if name not in PRODUCTS.keys
    ]
    updates_df = curate.get_latest_valid_per_batch(PRODUCTS, data.feed(PRODUCTS))
    history_df = build_version_history(
        PRODUCTS.prepare(data.stored(PRODUCTS)),
        updates_df,
        PRODUCTS.keys,
        tracked_columns,
    )
    return export_parquet(history_df, new_results_path(spark, "product_history"))
