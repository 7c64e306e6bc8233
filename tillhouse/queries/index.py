"""Discover the built-in jobs and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    audits,
    estimates,
    files,
    loads,
    merges,
    predictions,
    rejects,
    sales,
    storage,
    streams,
    upkeep,
    validation,
)

Job = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    loads,
    merges,
    upkeep,
    files,
    validation,
    rejects,
    storage,
    audits,
    sales,
    streams,
    estimates,
    predictions,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the topic modules, keyed by name, in definition order."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
