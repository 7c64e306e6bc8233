"""Tests for opt-in parsing of source-specific timestamp formats."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_matches_sql, collect_sorted_tuples
from tests.support.datasets import (
    utc_datetime,
    feed,
    make_item,
    make_order,
    make_product,
    stored,
    write_dataset,
)
from tests.support.landing import write_landing_files
from tests.support.workbooks import build_workbook_from_rows
from tillhouse.functions.times import parse_with_formats
from tillhouse.plans.load import load_tables
from tillhouse.queries import merges, merges_sql
from tillhouse.retail import ORDERS
from tillhouse.sources.landed import LandedFiles
from tillhouse.spec import with_time_formats

EXPECTED_TIMESTAMPS = {
    " 2025-04-01 10:30 ": utc_datetime("2025-04-01 10:30"),
    "4/1/2025": utc_datetime("2025-04-01"),
    "12/31/2025": utc_datetime("2025-12-31"),
    "01.04.2025 23:59": utc_datetime("2025-04-01 23:59"),
    **dict.fromkeys(
        [
            "1.4.2025",
            "01x04x2025",
            "30.02.2025",
            "01.04.2025 24:00",
            "4/1/25",
            "4/1/2025 noon",
            "",
            None,
        ]
    ),
}


def test_parsing_requires_full_match_and_valid_timestamp(spark, configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    raw_df = spark.createDataFrame(zip(EXPECTED_TIMESTAMPS), "text string")
    parsed_df = raw_df.withColumn(
        "moment", parse_with_formats(col("text"), merges.SENDERS_TIME_FORMATS["orders"])
    )
    assert dict(collect_sorted_tuples(parsed_df)) == EXPECTED_TIMESTAMPS


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "time_format", ["yy-MM-dd", "yyyy-MM", "d MMM yyyy", "yyyy-MM-dd dd"]
)
def test_unsupported_format_fails_fast(time_format):
    with pytest.raises(ValueError, match="Not a usable time format"):
        parse_with_formats(lit(""), [time_format])


def test_order_parsed_with_custom_format_satisfies_foreign_key(spark, tmp_path):
    orders = [
        make_order(n, order_timestamp=text, date=text)
        for n, text in enumerate(EXPECTED_TIMESTAMPS)
    ]
    items = [make_item(n, n) for n in range(len(EXPECTED_TIMESTAMPS))]
    data_dir = write_dataset(
        tmp_path,
        stored_products=[stored(make_product(1))],
        feed_orders=feed({1: orders}),
        feed_order_items=feed({1: items}),
    )
    result_df = merges.curate_with_time_formats(spark, data_dir)
    assert_matches_sql(result_df, data_dir, merges_sql.CURATE_WITH_TIME_FORMATS)
    assert collect_sorted_tuples(result_df, "row_key") == [
        (n,) for n in range(4) for _ in range(2)
    ]


def test_workbooks_are_parsed_with_table_time_formats(spark, lake, tmp_path):
    order = make_order(1, order_timestamp="2025-04-01 10:30", date="4/1/2025")
    write_landing_files(
        tmp_path, {"raw/orders/a.xlsx": build_workbook_from_rows([order])}
    )
    files = LandedFiles.in_folder(spark, str(tmp_path))
    for formats, expected_rejected in (
        ({}, 1),
        ({"orders": ["yyyy-MM-dd HH:mm", "M/d/yyyy"]}, 0),
    ):
        [load_result] = load_tables(
            lake,
            files,
            utc_datetime("2025-05-01"),
            with_time_formats([ORDERS], formats),
        )
        assert load_result.rows_rejected == expected_rejected
    assert collect_sorted_tuples(lake.published(ORDERS), "order_timestamp", "date") == [
        ("2025-04-01 10:30:00", "2025-04-01")
    ]
