"""Data quality check definitions. Each check selects its failing rows and passes if there are none."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from almoner.functions.values import in_domain
from almoner.operators.dedup import find_duplicate_keys
from almoner.plans.models import Models
from almoner.runs import Mode


class Severity(Enum):
    """When a failed check blocks a run: never (WARN), in strict mode (STRICT) or always (ERROR)."""

    WARN = auto()
    STRICT = auto()
    ERROR = auto()

    def blocks(self, mode: Mode) -> bool:
        """Return whether a failure blocks a run in the given mode."""
        return self is Severity.ERROR or (
            self is Severity.STRICT and mode is Mode.STRICT
        )

    def in_mode(self, mode: Mode) -> str:
        """Return the effective severity for the given mode: ``error`` or ``warn``."""
        return "error" if self.blocks(mode) else "warn"


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check on a single table.

    ``finds`` is either a predicate that is true for failing rows, or a query that returns them.
    Predicates are preferred because all predicates on a table share a single scan. A query row can
    represent multiple failures by providing the count in ``n_failures``.
    """

    table: str
    test: str
    column: str | None
    finds: Column | Callable[[Models], DataFrame]
    severity: Severity = Severity.ERROR
    rule: str | None = None

    @property
    def name(self) -> str:
        """The unique check name, built from the table, test type and column."""
        return ".".join(part for part in (self.table, self.test, self.column) if part)

    @property
    def label(self) -> str:
        """The business rule code, falling back to the check name."""
        return self.rule or self.name

    def graded(self, severity: Severity, rule: str | None = None) -> Check:
        """Return a copy of this check with the given severity and business rule code."""
        return replace(self, severity=severity, rule=rule)

    def failing_rows(self, models: Models) -> DataFrame:
        """Return the rows that fail this check."""
        return (
            models[self.table].where(self.finds)
            if isinstance(self.finds, Column)
            else self.finds(models)
        )


def not_null(table: str, column: str) -> Check:
    """Build a check that fails for each row where the column is null."""
    return Check(table, "not_null", column, col(column).isNull())


def unique(table: str, column: str) -> Check:
    """Build a check that fails once per duplicated value. Nulls pass."""
    return Check(
        table,
        "unique",
        column,
        lambda models: _find_duplicates(models[table].dropna(subset=[column]), column),
    )


def unique_combination(table: str, *columns: str) -> Check:
    """Build a check that fails once per duplicated composite key. Nulls compare as equal."""
    return Check(
        table,
        "unique_combination",
        ",".join(columns),
        lambda models: _find_duplicates(models[table], *columns),
    )


def within_domain(table: str, column: str, domain: Iterable[str]) -> Check:
    """Build a check that fails for each row whose value is outside the domain. Nulls pass."""
    return Check(table, "within_domain", column, ~in_domain(col(column), domain))


def accepted_values(table: str, column: str, values: Iterable[str]) -> Check:
    """Build a check that fails once per distinct value not in ``values``. Nulls pass."""
    is_invalid = ~in_domain(col(column), values)
    return Check(
        table,
        "accepted_values",
        column,
        lambda models: _count_by(models[table].where(is_invalid), column),
    )


def between(
    table: str,
    column: str,
    low: object = None,
    high: object = None,
    strictly: bool = False,
) -> Check:
    """Build a check that fails for each out-of-range row. Bounds are exclusive if ``strictly``. Nulls pass."""
    value = col(column)
    lower_bound = lit(low)
    upper_bound = lit(high)
    out_of_range = (
        (value <= lower_bound) | (value >= upper_bound)
        if strictly
        else (value < lower_bound) | (value > upper_bound)
    )
    return Check(table, "between", column, out_of_range)


def flag_is(table: str, column: str, expected: bool) -> Check:
    """Build a check that fails for each row whose flag differs from ``expected``. Nulls pass."""
    return Check(
        table,
        "always_true" if expected else "never_true",
        column,
        col(column) != expected,
    )


def minimum_rows(table: str, min_rows: int) -> Check:
    """Build a check that fails once if the table has fewer than ``min_rows`` rows."""
    below_minimum = col("n_rows") < min_rows
    return Check(
        table,
        "minimum_rows",
        None,
        lambda models: _count_by(models[table]).where(below_minimum),
    )


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("n_rows"))


def _find_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    return find_duplicate_keys(df, columns)
