"""Measure the shuffle write size of a Spark action."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total size of the new shuffle files left on disk (local mode only)."""
    local_dirs = [
        Path(local_dir)
        for local_dir in spark._jsc.env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes
