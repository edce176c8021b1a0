"""Release gold using write-audit-publish, and preview what a release would change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from almoner.operators.joins import diff_tables
from almoner.plans.gold import FACT_COLUMNS
from almoner.plans.lineage import record_run
from almoner.plans.models import FACTS, Models
from almoner.plans.publish import model_table, stage_gold
from almoner.quality.checks import Check
from almoner.quality.gate import run_checks
from almoner.quality.suites import release_checks
from almoner.runs import Run
from almoner.storage.scratch import ScratchFolder
from almoner.storage.table import commit
from almoner.storage.warehouse import Warehouse


@dataclass(frozen=True)
class ReleaseAudit:
    """The audit result for a release candidate."""

    candidate_rows: int
    blocking_failures: int

    @property
    def published(self) -> bool:
        """True if the candidate was promoted to production."""
        return self.blocking_failures == 0


def write_audit_publish(
    models: Models,
    warehouse: Warehouse,
    run: Run,
    checks: Sequence[Check] | None = None,
) -> ReleaseAudit:
    """Stage all gold tables, audit the staged data, and publish them atomically if the audit passes.

    The audit runs ``checks`` (every business rule by default) and stores their results and failing rows.
    """
    with ScratchFolder(models.spark) as scratch:
        staged_writes = stage_gold(models.using({}, scratch), warehouse)
    staged_models = models.using(
        {name: staged.rows for name, staged in staged_writes.items()}
    )
    results = run_checks(
        release_checks(models.contract) if checks is None else checks,
        staged_models,
        warehouse,
        "release",
    )
    record_run(models, warehouse, run, results)
    blocking_failures = sum(
        result.n_failures for result in results if result.blocks(run.mode)
    )
    audit = ReleaseAudit(staged_writes[FACTS].rows.count(), blocking_failures)
    if audit.published:
        commit(
            [
                model_table(warehouse, name).replacement(staged)
                for name, staged in staged_writes.items()
            ]
        )
    else:
        for staged in staged_writes.values():
            staged.discard()
    return audit


def diff_release(published: DataFrame, candidate: DataFrame) -> DataFrame:
    """Return the facts a release would add, remove or change. A payee change appears as a removal and an addition."""
    key, *compare_columns = FACT_COLUMNS
    return diff_tables(published, candidate, key, compare_columns).select(
        key, "change_kind", "changed_columns"
    )
