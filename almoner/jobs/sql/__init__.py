"""Reference implementations of the jobs in plain DuckDB SQL.

The queries read the input tables as views of the same names. They are written to be easy to verify,
using correlated subqueries and self-joins that the Spark jobs avoid. The tests compare the results of both.
"""

from __future__ import annotations

from importlib import resources

_FILES = resources.files(__package__)
_SHARED_SQL_FILES = ("models", "rules", "feed", "exports")
_NO_CUTOFF = "cutoff AS (SELECT TIMESTAMP 'infinity' AS moment)"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _FILES.iterdir()
        if entry.name.endswith(".sql")
    )


def load_sql(job: str) -> str:
    """Return a job's complete query, replacing each ``/* job_name */`` placeholder with the named job's query."""
    query = _FILES.joinpath(f"{job}.sql").read_text("utf-8")
    for other_job in list_sql_jobs():
        if f"/* {other_job} */" in query:
            query = query.replace(
                f"/* {other_job} */",
                _FILES.joinpath(f"{other_job}.sql").read_text("utf-8"),
            )
    return with_shared_ctes(query)


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs defined under ``shared`` to a query.

    A ``/* models */`` placeholder redefines the model CTEs inline, so that the query can evaluate them
    with its own ``cutoff``.
    """
    ctes = {
        name: _FILES.joinpath("shared", f"{name}.sql").read_text("utf-8").strip()
        for name in _SHARED_SQL_FILES
    }
    body = query.replace("/* models */", ctes["models"])
    return (
        "WITH "
        + ",\n".join([_NO_CUTOFF, *ctes.values()])
        + f"\nSELECT * FROM (\n{body}\n)"
    )
