"""Sketch estimates match the exact results within their documented error bounds."""

import math

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support.compare import collect_rows, query_duckdb_rows
from tests.support.marks import parametrize_jobs, on_empty_tables
from tillhouse.analytics import sketches
from tillhouse.queries import estimates, estimates_sql


def pair_rows_by_key(result, exact_rows, *keys):
    approx_by_key, exact_by_key = (
        {tuple(row[key] for key in keys): row for row in rows}
        for rows in (collect_rows(result), exact_rows)
    )
    assert approx_by_key.keys() == exact_by_key.keys()
    return [(approx_by_key[key], exact_by_key[key]) for key in approx_by_key]


@parametrize_jobs(estimates.approx_distinct_buyers)
def test_distinct_buyers(result, sf_dir):
    exact_rows = query_duckdb_rows(sf_dir, estimates_sql.EXACT_DISTINCT_BUYERS)
    for approx, exact in pair_rows_by_key(
        result, exact_rows, "grain", "period_start", "department"
    ):
        assert approx["item_count"] == exact["item_count"]
        assert abs(approx["approx_buyers"] - exact["buyers"]) <= max(
            2, 0.05 * exact["buyers"]
        )


@parametrize_jobs(estimates.approx_amount_quantiles)
def test_amount_percentiles(result, sf_dir):
    exact_rows = query_duckdb_rows(sf_dir, estimates_sql.SORTED_DAILY_AMOUNTS)
    for approx, exact in pair_rows_by_key(result, exact_rows, "order_date"):
        amounts = exact["amounts"]
        order_count = len(exact["amounts"])
        assert approx["order_count"] == order_count
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile / 100 - 0.005) * order_count), 1)
            max_rank = min(
                math.ceil((percentile / 100 + 0.005) * order_count) + 1, order_count
            )
            assert (
                amounts[min_rank - 1]
                <= approx[f"p{percentile}"]
                <= amounts[max_rank - 1]
            )


@parametrize_jobs(estimates.approx_hot_keys)
def test_hot_keys(result, sf_dir):
    hot_keys = {(r["key_column"], r["key_value"]): r for r in collect_rows(result)}
    for exact in query_duckdb_rows(sf_dir, estimates_sql.EXACT_KEY_FREQUENCIES):
        approx = hot_keys.pop((exact["key_column"], exact["key_value"]), None)
        non_null_count = exact["filled_rows"]
        if approx is None:
            assert exact["key_rows"] < 0.005 * non_null_count
        else:
            assert exact["key_rows"] >= 0.0025 * non_null_count
            assert approx["filled_rows"] == non_null_count
            assert (
                abs(approx["approx_rows"] - exact["key_rows"])
                <= 0.0025 * non_null_count
            )
    assert not hot_keys


@parametrize_jobs(estimates.approx_merge_overlap)
def test_merge_overlap(result, sf_dir):
    exact_rows = query_duckdb_rows(sf_dir, estimates_sql.EXACT_MERGE_OVERLAP)
    for approx, exact in pair_rows_by_key(result, exact_rows, "table_name", "batch_no"):
        assert approx["keyed_rows"] == exact["keyed_rows"]
        assert abs(approx["approx_keys"] - exact["sent_keys"]) <= max(
            2, 0.05 * exact["sent_keys"]
        )
        assert abs(approx["approx_stored_keys"] - exact["stored_keys"]) <= max(
            2, 0.01 * exact["all_keys"]
        )
        assert 0 <= approx["approx_stored_keys"] <= approx["approx_keys"]


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 150 == 1, -2)
        .when(row_id % 450 == 2, -3)
        .otherwise(row_id)
    )
    hot_keys = collect_rows(
        sketches.find_hot_keys(
            spark.range(900_000, numPartitions=12).select(key.alias("k")), ["k"]
        )
    )
    estimated_counts = {row["key_value"]: row["approx_rows"] for row in hot_keys}
    assert estimated_counts == pytest.approx({-1: 300_000, -2: 6_000}, abs=2_250)


def test_merge_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    def create_keys_df(start, end):
        return spark.range(start, end).select(
            lit("t").alias("table_name"), col("id").alias("key")
        )

    batch_df = create_keys_df(1_000_000, 4_000_000).withColumn("batch_no", lit(1))
    [row] = collect_rows(
        sketches.estimate_merge_overlap(batch_df, create_keys_df(0, 3_000_000))
    )
    assert row["approx_keys"] == pytest.approx(3_000_000, rel=0.05)
    assert row["approx_stored_keys"] == pytest.approx(2_000_000, abs=40_000)


@on_empty_tables
@parametrize_jobs(
    estimates.approx_distinct_buyers,
    estimates.approx_amount_quantiles,
    estimates.approx_hot_keys,
    estimates.approx_merge_overlap,
)
def test_returns_no_rows_for_empty_input(result):
    assert collect_rows(result) == []
