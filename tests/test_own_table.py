"""A user-defined table can be curated from its TableSpec alone."""

import dataclasses
from datetime import date

import pytest
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from tests.support.compare import collect_sorted_tuples
from tests.support.datasets import utc_datetime, create_df, make_product, stored
from tests.support.landing import write_landing_files
from tillhouse.functions.times import parse_day
from tillhouse.operators.integrity import ForeignKey
from tillhouse.operators.rules import not_null
from tillhouse.plans.workflow import run_workflow
from tillhouse.retail import PRODUCTS
from tillhouse.sources.landed import LandedFiles
from tillhouse.spec import DerivedColumn, TableSpec

STOCK_SPEC = TableSpec(
    name="stock",
    source_schema=StructType()
    .add("depot", StringType())
    .add("product_id", LongType())
    .add("units", IntegerType())
    .add("counted", StringType()),
    required=("depot", "product_id", "units"),
    keys=("depot", "product_id"),
    partition_by=("depot", "counted_on"),
    rules=lambda: {**not_null("depot", "product_id"), "below_zero": "units < 0"},
    reject_reason="Unusable stock count",
    file_suffix=".csv",
    derived=(DerivedColumn("counted_on", DateType(), "counted", parse_day),),
    foreign_keys={ForeignKey("product_id", cause="no_product"): PRODUCTS},
)


def test_custom_table_upserts_batches_and_quarantines_invalid_rows(
    spark, lake, tmp_path
):
    lake.copy_in(
        {PRODUCTS: create_df(spark, "stored_products", [stored(make_product(1))])}
    )
    batches = {
        "2025-05-01": b"north,1,5,2025-04-30\nsouth,1,7,\nsouth,2,1,\nwest,1,-1,",
        "2025-05-02": b"north,1,4,2025-05-01",
    }
    for batch_date, records in batches.items():
        write_landing_files(
            tmp_path,
            {"raw/stock/count.csv": b"depot,product_id,units,counted\n" + records},
            batch_date,
        )
        run_workflow(
            lake,
            LandedFiles.in_folder(spark, str(tmp_path)),
            utc_datetime(batch_date),
            [STOCK_SPEC],
        ).raise_on_failure()
    stock_levels = collect_sorted_tuples(
        lake.published(STOCK_SPEC), "depot", "units", "counted_on"
    )
    assert stock_levels == [("north", 4, date(2025, 5, 1)), ("south", 7, None)]
    assert collect_sorted_tuples(
        lake.quarantine.read(STOCK_SPEC), "depot", "cause"
    ) == [("south", "no_product"), ("west", "rule")]


def test_invalid_table_spec_raises_on_construction():
    with pytest.raises(ValueError, match="does not declare: shelf, size"):
        dataclasses.replace(STOCK_SPEC, keys=("shelf",), partition_by=("size",))
    with pytest.raises(ValueError, match="no reader: sealed"):
        dataclasses.replace(
            STOCK_SPEC, source_schema=StructType().add("sealed", BooleanType())
        )
