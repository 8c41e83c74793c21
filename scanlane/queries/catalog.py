"""Registry of all predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scanlane.queries import (
    devices,
    drills,
    estimates,
    intake,
    logs,
    models,
    patients,
    store,
    streams,
    topic,
    worker,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    modules = (
        intake,
        topic,
        worker,
        streams,
        drills,
        logs,
        store,
        devices,
        patients,
        estimates,
        models,
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
