"""Run data quality checks, persist their failing rows and results, and enforce the quality gate."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from almoner.contract import Contract
from almoner.entities import HOUSEHOLD_NO, PERSON_NO
from almoner.functions.money import to_francs
from almoner.functions.values import any_of, lookup
from almoner.operators.frames import label_matches, create_small_df, union_all
from almoner.plans.gold import FACT_COLUMNS, is_over_monthly_cap
from almoner.plans.models import (
    FACTS,
    MONTHLY_PAYMENTS,
    PAYMENTS,
    REGISTERS,
    PAYEE_TALLIES,
    Models,
)
from almoner.quality.checks import Check
from almoner.runs import Mode, Run
from almoner.session import run_in_parallel
from almoner.storage.scratch import ScratchFolder
from almoner.storage.table import Table
from almoner.storage.warehouse import Warehouse

_RESULT_SCHEMA = (
    "invocation_id string, executed_at timestamp_ntz, run_mode string, table_name string, test_name string, "
    "column_name string, regle string, severity string, n_failures bigint, status string, run_blocked boolean"
)


class QualityGateError(RuntimeError):
    """Raised when a blocking check fails."""


@dataclass(frozen=True)
class CheckResult:
    """A check and its failure count, which is ``None`` if the check was skipped."""

    check: Check
    n_failures: int | None

    def status(self, mode: Mode) -> str:
        """Return ``skipped``, ``pass`` or, on failure, the check's severity in the given mode."""
        if self.n_failures is None:
            return "skipped"
        return self.check.severity.in_mode(mode) if self.n_failures else "pass"

    def blocks(self, mode: Mode) -> bool:
        """Return whether this result blocks a run in the given mode."""
        return self.status(mode) == "error"


def materialize_payment_flags(models: Models, scratch: ScratchFolder) -> Models:
    """Compute and materialize the payment flags once, so business rules can run on unbuilt models.

    Only the columns the rules read are kept. The result replaces both the silver payments and the fact table.
    All payee-level rules then share a single aggregate by payee and month.
    """
    flag_columns = [
        name for name, data_type in FACT_COLUMNS.items() if data_type == "boolean"
    ]
    payments_with_flags = (
        models.using({}, scratch)
        .judge(models[PAYMENTS], *REGISTERS)
        .select(
            "id",
            PERSON_NO,
            HOUSEHOLD_NO,
            "type_prestation",
            "montant_prestation",
            "date_prestation",
            *flag_columns,
        )
    )
    models = models.using(
        dict.fromkeys([PAYMENTS, FACTS], scratch.materialise(payments_with_flags))
    )
    count_aggs = [F.sum(name).alias(name) for name in ("nb_versements", "nb_forfaits")]
    total = to_francs(F.sum("cents")).alias("total_mensuel")
    monthly_totals = scratch.materialise(
        models.payee_tallies().groupBy(PERSON_NO, "mois").agg(*count_aggs, total)
    )
    return models.using(
        {
            PAYEE_TALLIES: monthly_totals,
            MONTHLY_PAYMENTS: monthly_totals.select(
                "*", is_over_monthly_cap(models.contract)
            ),
        }
    )


def failures(checks: Iterable[Check], models: Models) -> DataFrame:
    """Return the failing rows of all checks in a common schema. Predicates on the same table share one scan.

    The columns are the ``test`` name, the person number (so that erasure requests can locate the row), the
    number of failures the row represents, and ``details``, the row as JSON with PII columns removed.
    """
    failure_dfs = []
    for table, table_checks in _group_by_table(checks).items():
        predicates = {
            check.name: check.finds
            for check in table_checks
            if isinstance(check.finds, Column)
        }
        if predicates:
            failing_rows = models[table].where(any_of(predicates.values()))
            failure_dfs.append(label_matches(failing_rows, predicates, "test"))
        failure_dfs += [
            c.finds(models).withColumn("test", lit(c.name))
            for c in table_checks
            if c.name not in predicates
        ]
    return union_all(_select_failure_details(df, models.contract) for df in failure_dfs)


def _select_failure_details(df: DataFrame, contract: Contract) -> DataFrame:
    detail_columns = [
        name for name in df.columns if name not in ("test", *contract.personal_columns)
    ]
    return df.select(
        "test",
        (col(PERSON_NO) if PERSON_NO in detail_columns else lit(None))
        .cast("string")
        .alias(PERSON_NO),
        (col("n_failures") if "n_failures" in detail_columns else lit(1))
        .cast("bigint")
        .alias("n_failures"),
        to_json(struct(*detail_columns)).alias("details"),
    )


def _group_by_table(checks: Iterable[Check]) -> dict[str, list[Check]]:
    grouped = defaultdict(list)
    for check in checks:
        grouped[check.table].append(check)
    return grouped


def count_failures(checks: Sequence[Check], models: Models) -> DataFrame:
    """Return ``regle`` and ``n_failures`` for each check, including zero counts. Nothing is persisted."""
    zero_counts = create_small_df(
        models.spark,
        [(check.name, 0) for check in checks],
        "test string, n_failures bigint",
    )
    counts = (
        union_all([zero_counts, failures(checks, models)])
        .groupBy("test")
        .agg(F.sum("n_failures").alias("n_failures"))
    )
    rule_code = lookup(col("test"), {check.name: check.rule for check in checks}).cast(
        "string"
    )
    return counts.select(rule_code.alias("regle"), "n_failures")


def failure_table(warehouse: Warehouse, suite: str, table: str) -> Table:
    """Return the table that stores the failing rows of ``table`` from the suite's latest run."""
    return warehouse.table("failures", f"{suite}_{table}")


def run_checks(
    checks: Sequence[Check], models: Models, warehouse: Warehouse, suite: str
) -> list[CheckResult]:
    """Check all tables in parallel, overwrite their failure tables, and count the stored failures."""
    if not checks:
        return []

    def run_table_checks(table: str, table_checks: list[Check]) -> DataFrame:
        output_table = failure_table(warehouse, suite, table)
        output_table.replace(failures(table_checks, models))
        return output_table.read()

    failure_dfs = run_in_parallel(
        models.spark,
        [
            partial(run_table_checks, *entry)
            for entry in _group_by_table(checks).items()
        ],
    )
    counts = dict(union_all(failure_dfs).groupBy("test").sum("n_failures").collect())
    return [CheckResult(check, counts.get(check.name, 0)) for check in checks]


def results_table(warehouse: Warehouse) -> Table:
    """Return the audit table that stores the check results of all runs."""
    return warehouse.table("audit", "test_results")


def record_results(
    warehouse: Warehouse, results: Sequence[CheckResult], *runs: Run
) -> DataFrame:
    """Append the results to the audit table, with severity resolved by each run's mode, and read them back."""
    rows = []
    for run in runs:
        is_blocked = any(result.blocks(run.mode) for result in results)
        for result in results:
            check = result.check
            check_fields = (
                check.table,
                check.test,
                check.column,
                check.rule,
                check.severity.in_mode(run.mode),
            )
            rows.append(
                (
                    run.id,
                    run.at,
                    run.mode.value,
                    *check_fields,
                    result.n_failures,
                    result.status(run.mode),
                    is_blocked,
                )
            )
    audit_table = results_table(warehouse)
    audit_table.append(create_small_df(warehouse.spark, rows, _RESULT_SCHEMA))
    return audit_table.read().where(col("invocation_id").isin([run.id for run in runs]))


def enforce_quality_gate(results: Iterable[CheckResult], mode: Mode) -> None:
    """Raise ``QualityGateError`` on any blocking result. Call after ``record_results`` so the cause is persisted."""
    if blocking := [
        f"{result.check.label} ({result.n_failures})"
        for result in results
        if result.blocks(mode)
    ]:
        raise QualityGateError(f"blocking tests failed: {', '.join(blocking)}")
