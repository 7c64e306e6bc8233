"""Helpers for running concurrent actions, increasing parallelism and shipping code to executors."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_ACTIONS = 16


@contextmanager
def in_background(
    spark: SparkSession, *actions: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Submit independent Spark actions to a thread pool, yield their futures and wait for all on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently; wait for all, then return results or raise the first error."""
    with in_background(spark, *actions) as futures:
        return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for scans with a high per-row cost and too few splits."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
