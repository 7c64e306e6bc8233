"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from tillhouse.operators import dedup, integrity, joins, rules
from tillhouse.queries import files, sales, storage, validation
from tillhouse.queries.index import discover_jobs
from tillhouse.retail import ORDERS

# These jobs are fully lazy, so a single physical plan shows all of their work.
REPORTS = """
    upsert_by_key merge_preview read_products_csv strict_csv_check coerce_sheet_numbers normalize_sheet_times
    coercion_loss derive_event_time valid_distinct_items custom_rule_split rule_failure_counts distinct_keys
    fk_chain_resolved missing_parents dedup_by_key duplicate_conflicts quarantine_summary reject_review_sample
    table_health quality_gate catalog_sync_plan archive_manifest archive_report archive_restore_plan column_profile
    late_arrivals order_item_reconciliation revenue_from_feed revenue_trend department_daily_revenue top_products
    reorder_rates cohort_retention approx_distinct_buyers approx_amount_quantiles approx_hot_keys
    approx_merge_overlap approx_orphan_screen
""".split()


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_forced_broadcasts_single_partitions_and_python_udfs(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, awkward_dir))
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition|Python|InArrow|InPandas", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        validation.custom_rule_split,
        validation.derive_event_time,
        files.read_products_csv,
        storage.archive_manifest,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, awkward_dir, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, awkward_dir))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir, plan_of):
    assert "StringStartsWith(object_key,raw/)" in plan_of(
        storage.archive_manifest(spark, awkward_dir)
    )
    assert "StringStartsWith(file_path,raw/products/)" in plan_of(
        files.read_products_csv(spark, awkward_dir)
    )
    assert "struct<total_amount:double,order_date:date>" in plan_of(
        sales.revenue_trend(spark, awkward_dir)
    )


def test_single_month_report_uses_partition_pruning(spark, awkward_dir, plan_of):
    plan = plan_of(sales.publish_catalog_tables(spark, awkward_dir))
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2025-03-01", plan)


def test_quality_gate_uses_one_shuffle_for_all_shops(spark, awkward_dir, plan_of):
    assert plan_of(storage.quality_gate(spark, awkward_dir)).count("Exchange") == 1


def create_skewed_df(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(90_000, numPartitions=8).withColumn("key", key)


def test_latest_per_key_partially_deduplicates_before_shuffle(spark, plan_of):
    plan = plan_of(dedup.latest_per_key(create_skewed_df(spark), ["key"], ["id"]))
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.fixture
def splits_a_hot_key(plan_of, configure):
    """Lower the AQE skew thresholds for small data; return a function that runs a join and detects a partition split."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )

    def uses_skew_join(joined_df):
        assert joined_df.toArrow().num_rows == 90_000
        return "skew=true" in plan_of(joined_df)

    return uses_skew_join


def test_join_with_aggregate_splits_skewed_partition(spark, splits_a_hot_key):
    assert splits_a_hot_key(
        joins.lookup_join(
            create_skewed_df(spark),
            create_skewed_df(spark).groupBy("key").count(),
            "key",
        )
    )


def test_foreign_key_check_splits_skewed_partition(spark, splits_a_hot_key):
    stored_df = spark.range(1000).toDF("key")
    known_keys_df = integrity.get_known_keys(
        "key", stored_df, stored_df.withColumn("batch_no", lit(1))
    )
    parent_keys = {integrity.ForeignKey("key", "orphan"): known_keys_df}
    assert splits_a_hot_key(
        integrity.tag_reject_causes(
            rules.tag_failures(create_skewed_df(spark), {}), parent_keys
        )
    )


def test_join_with_pruned_table_splits_skewed_partition(spark, splits_a_hot_key):
    pruned_df = joins.prune_to_batch_keys(
        spark.range(1000).toDF("key"), create_skewed_df(spark), ["key"]
    ).withColumn("found", lit(True))
    assert splits_a_hot_key(
        joins.lookup_join(create_skewed_df(spark), pruned_df, "key")
    )


def test_small_batch_prunes_large_table_with_broadcast_semi_join(
    spark, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    plan = plan_of(
        joins.prune_to_batch_keys(
            spark.range(10**12).toDF("key"), create_skewed_df(spark).limit(10), ["key"]
        )
    )
    assert (
        re.search("BroadcastHashJoin.*LeftSemi", plan) and "SortMergeJoin" not in plan
    )


def test_join_with_unwritten_table_is_optimized_away(spark, lake, plan_of):
    batch_df = spark.range(10).toDF("order_id")
    assert "Join" not in plan_of(
        joins.anti_join(batch_df, lake.table(ORDERS).read(), ORDERS.keys)
    )
