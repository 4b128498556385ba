"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallylake.jobs import (
    analytics,
    dashboards,
    ingestion,
    predictions,
    quality,
    serving,
    streams,
    warehouse,
)

JOB_MODULES = (
    ingestion,
    warehouse,
    serving,
    dashboards,
    quality,
    analytics,
    streams,
    predictions,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name, in module order."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
