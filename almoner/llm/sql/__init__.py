"""What some corpus jobs return, stated a second time as plain SQL for DuckDB. The tests compare the two."""

from __future__ import annotations

from importlib import resources

_FILES = resources.files(__package__)


def list_sql_jobs() -> list[str]:
    """The names of the jobs that have a statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _FILES.iterdir()
        if entry.name.endswith(".sql")
    )


def load_sql(job: str) -> str:
    """The statement for a job, over a view named ``documents``."""
    return _FILES.joinpath(f"{job}.sql").read_text("utf-8")
