"""End-to-end tests for workflow state after a failure and recovery on rerun.

All input files are synthetic and all failures are simulated.
"""

import dataclasses
from datetime import timedelta
from functools import partial

import pytest

from tests.support.compare import assert_matches_sql, collect_sorted_tuples
from tests.support.datasets import (
    utc_datetime,
    feed,
    create_df,
    make_order,
    make_product,
)
from tests.support.faults import InjectedFailure, stop_in
from tests.support.landing import (
    read_files_under,
    write_landing_files,
    make_products_csv,
)
from tests.support.workbooks import build_workbook_from_rows
from tillhouse.plans import sales_table
from tillhouse.plans.backfill import SkippedBatchError, backfill
from tillhouse.plans.stages import StageError
from tillhouse.plans.workflow import run_workflow
from tillhouse.queries import merges_sql, upkeep_sql
from tillhouse.retail import ORDER_ITEMS, ORDERS, PRODUCTS, TABLES
from tillhouse.sinks.quarantine import Quarantine
from tillhouse.sinks.tables import ParquetTable
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landed import LandedFiles

NOW = utc_datetime("2025-05-02 03:04:05")
ARCHIVE = "archived/2025/05/02/030405"
TEA = make_products_csv("1,1,Pantry,Tea")


def run_on_folder(lake, root, files, now=NOW, specs=(PRODUCTS,), **options):
    write_landing_files(root, files)
    return run_workflow(
        lake, LandedFiles.in_folder(lake.spark, str(root)), now, specs, **options
    )


def match_table(name):
    return lambda table, *_: table.path.endswith(f"/{name}")


def test_stage_failure_is_reported_and_preserves_earlier_tables_and_raw_files(
    lake, tmp_path
):
    files = {
        "raw/products/a.csv": TEA,
        "raw/orders/a.xlsx": build_workbook_from_rows([make_order(1)]),
    }
    with stop_in(ParquetTable, "merge", when=match_table("orders")):
        report = run_on_folder(lake, tmp_path, files, specs=TABLES)
    assert (
        report.failure.stage == "orders"
        and not report.gate_passed
        and not report.gate_failed
    )
    assert [lake.table(spec).exists() for spec in TABLES] == [True, False, False]
    assert read_files_under(tmp_path, "raw") == files


def test_quarantine_write_failure_prevents_merge(lake, tmp_path):
    with stop_in(Quarantine, "append"):
        report = run_on_folder(
            lake,
            tmp_path,
            {
                "raw/products/a.csv": make_products_csv(
                    "1,1,Pantry,Tea", ",1,Pantry,No id"
                )
            },
        )
    assert report.failure.stage == "products" and not lake.table(PRODUCTS).exists()


def test_empty_load_does_not_reset_table_freshness(lake, tmp_path):
    assert run_on_folder(lake, tmp_path, {"raw/products/a.csv": TEA}).failure is None
    header_only = {"raw/products/b.csv": make_products_csv()}
    report = run_on_folder(lake, tmp_path, header_only, NOW + timedelta(hours=25))
    assert report.gate_failed and report.failure.stage == "quality_gate"
    assert collect_sorted_tuples(report.file_locations(), "final_path", "archived") == [
        ("raw/products/b.csv", False)
    ]


def test_empty_table_blocks_archiving_unless_row_check_is_disabled(lake, tmp_path):
    assert (
        run_on_folder(
            lake, tmp_path, {"raw/products/a.csv": make_products_csv()}
        ).failure.stage
        == "row_check"
    )
    assert (
        run_on_folder(
            lake, tmp_path, {}, check_rows=False, refresh_catalog=False
        ).failure
        is None
    )
    assert list(read_files_under(tmp_path, "archived")) == [
        f"{ARCHIVE}/raw/products/a.csv"
    ]


def test_only_rejected_and_unmovable_files_remain_in_raw_and_are_reported(
    lake, tmp_path
):
    unarchived_files = {
        "raw/blocked.txt": b"mine",
        "raw/products/short.csv": b"product_id,department\n2,Pantry",
    }
    report = run_on_folder(
        lake,
        tmp_path,
        {
            "raw/products/a.csv": TEA,
            f"{ARCHIVE}/raw/blocked.txt": b"ours",
            **unarchived_files,
        },
    )
    with pytest.raises(StageError, match="1 of 2 files did not move: raw/blocked.txt"):
        report.raise_on_failure()
    assert read_files_under(tmp_path, "raw") == unarchived_files
    expected_rejection = (
        "raw/products/short.csv",
        "missing_columns",
        "department_id,product_name",
        NOW,
    )
    assert collect_sorted_tuples(lake.quarantine.refused_files(PRODUCTS)) == [
        expected_rejection
    ]


def test_backfill_resumed_between_and_within_batches_matches_uninterrupted_run(
    lake, awkward_dir, tmp_path
):
    dataset = Dataset(lake.spark, awkward_dir)
    lake = dataclasses.replace(
        lake, baselines={spec: dataset.stored(spec) for spec in TABLES}
    )
    feeds = {spec: dataset.feed(spec) for spec in TABLES}

    def run_backfill(stop_after=None):
        sales_table.build(lake)
        refresh = partial(sales_table.refresh, lake, feeds)
        return backfill(
            lake, feeds, str(tmp_path / "progress"), NOW, stop_after, refresh
        )

    assert collect_sorted_tuples(run_backfill(stop_after=1), "batch_no") == [(1,)] * 3
    with stop_in(
        ParquetTable, "merge", after=True, when=match_table("orders")
    ), pytest.raises(StageError):
        run_backfill()
    with stop_in(sales_table, "refresh", after=True), pytest.raises(InjectedFailure):
        run_backfill()
    audit_df = run_backfill()

    assert_matches_sql(
        sales_table.table(lake).read(), awkward_dir, upkeep_sql.REFRESH_SALES_TABLE
    )
    assert_matches_sql(audit_df, awkward_dir, merges_sql.CURATE_BATCHES)
    assert_matches_sql(lake.table(ORDERS).read(), awkward_dir, merges_sql.CURATE_ORDERS)
    assert_matches_sql(
        lake.table(ORDER_ITEMS).read(), awkward_dir, merges_sql.CURATE_ORDER_ITEMS
    )
    rejected_counts = dict(
        collect_sorted_tuples(audit_df.groupBy("table_name").sum("rows_rejected"))
    )
    assert {
        spec.name: lake.quarantine.read(spec).count() for spec in TABLES
    } == rejected_counts
    with stop_in(ParquetTable, "merge"):
        assert collect_sorted_tuples(run_backfill()) == collect_sorted_tuples(audit_df)


def test_out_of_order_batch_raises_error_with_batch_number(lake, tmp_path):
    def run_backfill(*batch_numbers):
        feed_df = create_df(
            lake.spark,
            "feed_products",
            feed({n: [make_product(1, name=f"Batch {n}")] for n in batch_numbers}),
        )
        return backfill(lake, {PRODUCTS: feed_df}, str(tmp_path / "progress"), NOW)

    assert collect_sorted_tuples(
        run_backfill(1, 3), "batch_no", "rows_inserted", "rows_updated"
    ) == [(1, 1, 0), (3, 0, 1)]
    with pytest.raises(SkippedBatchError, match="batch 2$"):
        run_backfill(1, 2, 3)
    assert collect_sorted_tuples(lake.published(PRODUCTS), "product_name") == [
        ("Batch 3",)
    ]


def test_loads_department_exceeding_directory_name_limit(lake, tmp_path):
    long_department = "Département " * 25
    batches = [
        ["1,1,Pantry,Tea", "2,1,Pantry,Rice"],
        ["1,1,Pantry,Chai", f"3,1,{long_department},Odd"],
        ["4,1,Pantry,Salt"],
    ]
    for hour, records in enumerate(batches):
        now = NOW + timedelta(hours=hour)
        run_on_folder(
            lake, tmp_path, {"raw/products/a.csv": make_products_csv(*records)}, now
        ).raise_on_failure()
    published_rows = collect_sorted_tuples(
        lake.published(PRODUCTS), "product_id", "department"
    )
    assert published_rows == [
        (1, "Pantry"),
        (2, "Pantry"),
        (3, long_department),
        (4, "Pantry"),
    ]
