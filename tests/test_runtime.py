"""Tests for shared scratch storage, retry-safe metrics and concurrent actions."""

import time
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count

from tests.support.faults import InjectedFailure
from tillhouse.runtime import folders, scratch, tasks


def mock_cluster_session(checkpoint_dir):
    """Return a mock SparkSession on a cluster. The URLs in these tests are placeholders."""
    spark = Mock()
    spark.sparkContext.master = "spark://cluster.example:7077"
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf = {"spark.checkpoint.dir": checkpoint_dir}
    return spark


def test_checkpoint_root_uses_configured_directory():
    assert (
        scratch.get_checkpoint_root(mock_cluster_session("hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_cluster_does_not_fall_back_to_local_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(mock_cluster_session(None))


def test_task_retry_does_not_double_count_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    flaky_df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    checkpointed_df, metrics = scratch.checkpoint_and_measure(flaky_df, size=count("*"))
    assert metrics == {"size": 50_000} and checkpointed_df.count() == 50_000


def test_failure_propagates_only_after_other_actions_complete(spark):
    completed = []

    def fail():
        raise InjectedFailure

    def complete_after_delay():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(InjectedFailure):
        tasks.run_concurrently(spark, fail, complete_after_delay)
    assert completed


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        [scoped_dir] = tasks.run_concurrently(
            spark, lambda: scratch.create_scratch_folder(spark, "table")
        )
        assert folders.exists(spark, scoped_dir)
    assert not folders.exists(spark, scoped_dir) and unscoped_df.count() == 3
