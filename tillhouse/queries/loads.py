"""Load landed CSV files and workbooks into the stored tables.

All jobs run the same steps per table: reject files that are unreadable or missing a required column,
cast the values, quarantine invalid and orphan rows, deduplicate to the latest record per key, merge
into a partitioned table and register it in the catalog. See ``tillhouse.plans.load``.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from tillhouse.operators.frames import union_by_name
from tillhouse.plans import health
from tillhouse.plans.curate import ScreenedBatch
from tillhouse.plans.lake import Lake
from tillhouse.plans.load import BeforeMergeHook, load_folder, load_tables
from tillhouse.plans.preview import preview_load
from tillhouse.plans.stages import StageError
from tillhouse.plans.workflow import run_workflow
from tillhouse.queries.workspace import (
    LOAD_TIME,
    create_landing_folder,
    create_isolated_lake,
)
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS, TABLE_NAMES, TABLES
from tillhouse.runtime import folders
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landed import LandedFiles
from tillhouse.spec import TableSpec

_DRILL_COLUMNS = (
    "product_id",
    "department",
    "product_name",
    "order_id",
    "user_id",
    "total_amount",
    "order_date",
)


def _load_with_parents(data: Dataset, spec: TableSpec) -> DataFrame:
    specs = [*spec.foreign_keys.values(), spec]
    lake = create_isolated_lake(data, *specs)
    load_tables(lake, LandedFiles(data.table("landed_files")), LOAD_TIME, specs)
    return lake.table(spec).read()


def _load_by_folder_names(
    lake: Lake, files: LandedFiles, before_merge: BeforeMergeHook | None = None
) -> DataFrame:
    raw_files_df = files.listing.filter(col("file_path").startswith(f"{files.prefix}/"))
    return load_folder(
        lake.spark,
        lake.database,
        folders.join(files.root, files.prefix),
        lake.table_folder,
        lake.quarantine_folder,
        LOAD_TIME,
        listing=raw_files_df.withColumn(
            "file_path", substr("file_path", lit(len(files.prefix) + 2))
        ),
        baselines=lake.baselines,
        before_merge=before_merge,
    )


def load_products_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the landed CSV files, merge them into the products table and return the table.

    Records without a ``product_id`` are quarantined. The rest are deduplicated by keeping the record
    from the newest file, with ties going to the later path and line. That record replaces the entire
    stored row, even if the product moves to another department. Returns one row per product.
    """
    return _load_with_parents(Dataset(spark, sf_dir), PRODUCTS)


def load_orders_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast and validate the landed workbooks, merge them into the orders table and return the table.

    An order requires an id, a user, a parseable timestamp and a non-negative amount; an unparseable
    business date only leaves ``order_date`` null. Corrections arrive as resends, so the latest valid
    record replaces the stored row. Returns one row per order.
    """
    return _load_with_parents(Dataset(spark, sf_dir), ORDERS)


def load_order_items_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the order item workbooks with foreign key checks and return the order items table.

    Products and orders are loaded first, so an item may reference a parent from the same delivery.
    Items whose product or order is still missing are quarantined, which preserves referential
    integrity in the curated tables. Returns one row per item.
    """
    return _load_with_parents(Dataset(spark, sf_dir), ORDER_ITEMS)


def load_all_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all three tables from a landing folder and return load metrics per table.

    The metrics cover files read and rejected, rows read, rejected and written, and the final row
    count. Rows that were neither rejected nor written were duplicates.
    """
    data = Dataset(spark, sf_dir)
    return _load_by_folder_names(
        create_isolated_lake(data, *TABLES), create_landing_folder(data)
    )


def load_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the load and report the outcome for each landed file, without writing to any table.

    Returns one row per product, order or item file, with its acceptance status and its counts of
    invalid, orphan, superseded and merged rows. The load only reports counts per table; this report
    attributes them to source files, and therefore to senders.
    """
    data = Dataset(spark, sf_dir)
    return preview_load(
        create_isolated_lake(data, *TABLES), LandedFiles(data.table("landed_files"))
    )


def load_gate_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a landing folder, run the quality gate, archive the files and return their locations.

    Files leave the raw zone only after all tables are verified as written, registered, fresh and
    non-empty, so a failed run is safe to retry. Rejected files stay for their senders to correct.
    Returns one row per landed file, with its size measured at its final path.
    """
    data = Dataset(spark, sf_dir)
    report = run_workflow(
        create_isolated_lake(data, *TABLES), create_landing_folder(data), LOAD_TIME
    )
    if not report.gate_failed:
        report.raise_on_failure()
    return report.file_locations()


def gate_after_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the standalone quality gate four times after a load, using only persisted table state.

    The first check runs exactly one day after the load and the others one second later, when the
    tables are stale. The orders catalog entry is dropped before the third, and the fourth also requires
    a table that was never loaded. Returns one row per check and required table, with the check's result.
    """
    data = Dataset(spark, sf_dir)
    lake = create_isolated_lake(data, *TABLES)
    _load_by_folder_names(lake, create_landing_folder(data))
    run_gate = partial(health.gate, spark, lake.database, lake.table_folder)
    freshness_deadline = LOAD_TIME + timedelta(hours=health.MAX_AGE_HOURS)
    stale_time = freshness_deadline + timedelta(seconds=1)
    reports = [run_gate(now=freshness_deadline), run_gate(now=stale_time)]
    lake.withdraw(ORDERS.name)
    reports += [
        run_gate(now=stale_time),
        run_gate((*TABLE_NAMES, "returns"), now=stale_time),
    ]
    return union_by_name(
        df.select(lit(check_no).alias("check_no"), "*")
        for check_no, df in enumerate(reports, 1)
    )


def load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a failure just before the order items merge, rerun the load and return all rows.

    The rerun relies only on persisted state. The result contains every row of the three tables and
    matches that of an uninterrupted load, showing that a rerun is enough to recover from a failure.
    """

    def fail_before_items_merge(batch: ScreenedBatch) -> None:
        if batch.spec.name == ORDER_ITEMS.name:
            raise InterruptedError("stopped for the drill")

    data = Dataset(spark, sf_dir)
    lake = create_isolated_lake(data, *TABLES)
    files = create_landing_folder(data)
    try:
        _load_by_folder_names(lake, files, fail_before_items_merge)
    except StageError as error:
        if not isinstance(error.__cause__, InterruptedError):
            raise
    _load_by_folder_names(lake, files)
    combined_df = union_by_name(
        lake.published(spec).withColumns(
            {"table_name": lit(spec.name), "row_key": col(spec.keys[0])}
        )
        for spec in TABLES
    )
    return combined_df.select("table_name", "row_key", *_DRILL_COLUMNS)
