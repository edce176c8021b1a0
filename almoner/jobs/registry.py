"""Registry of jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from almoner.jobs import (
    audits,
    builds,
    dashboards,
    monitoring,
    privacy,
    quality,
    streams,
)

AREAS = (streams, builds, quality, monitoring, privacy, audits, dashboards)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in AREAS
    for name, job in getmembers(module, isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
