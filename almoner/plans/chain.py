"""The pipeline scheduled every four hours: freshness checks, build, permit snapshot and cross-table checks."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from almoner.entities import PERMIT
from almoner.functions.dates import timestamp_ntz_lit
from almoner.governance.access import log_run
from almoner.operators.dedup import latest_by_key
from almoner.operators.frames import create_small_df
from almoner.plans import permit_history
from almoner.plans.build import build
from almoner.plans.lineage import record_run
from almoner.plans.models import FACTS, Models
from almoner.quality import suites
from almoner.quality.checks import Check
from almoner.quality.gate import CheckResult, record_results, results_table, run_checks
from almoner.runs import Mode, Run
from almoner.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_STATE_SCHEMA = "run_at timestamp_ntz, task string, status string, measure bigint, attempts int, invocation_id string"


class TaskResult(NamedTuple):
    """A task's success flag, which determines whether downstream tasks run, and its summary metric."""

    succeeded: bool
    measure: int | None


def get_latest_task_states(warehouse: Warehouse) -> DataFrame:
    """Return the latest state of each task in each scheduled run."""
    return latest_by_key(
        warehouse.table("audit", "task_states").read(), ["run_at", "task"], ["entry"]
    ).drop("entry")


class PipelineRun:
    """A scheduled run, identified by its timestamp. Task states are persisted so that it resumes after a restart.

    Every declared check belongs to a task. Stale or nearly empty sources stop the run before any model is written.
    In warning mode no other check blocks the build; errors are recorded and can be listed with ``errors``.
    ``catalog_df`` holds the catalog snapshots used to detect schema drift.
    """

    def __init__(
        self,
        models: Models,
        warehouse: Warehouse,
        run: Run,
        catalog_df: DataFrame,
        retries: int = 1,
        retry_delay: float = 0,
    ) -> None:
        self._models = models
        self._warehouse = warehouse
        self._run = run
        self._retries = retries
        self._retry_delay = retry_delay
        self._states = warehouse.table("audit", "task_states")
        contract = models.contract
        cross_table_checks = suites.cross_table_rules()
        self._tasks = {
            "freshness": (
                self._check_sources,
                [*suites.freshness(run.at), *suites.minimum_volume_checks(contract)],
            ),
            "build": (
                self._build,
                [
                    *suites.model_tests(contract),
                    *(cross_table_checks if run.mode is Mode.STRICT else []),
                ],
            ),
            "snapshot": (self._snapshot, []),
            "tests": (
                self._test,
                [
                    *cross_table_checks,
                    *suites.source_alarms(catalog_df, run.at),
                    suites.no_pii_in_gold_check(),
                ],
            ),
        }

    def states(self) -> DataFrame:
        """Return the latest recorded state of each task in this run."""
        return get_latest_task_states(self._warehouse).where(
            col("run_at") == timestamp_ntz_lit(self._run.at)
        )

    def results(self) -> DataFrame:
        """Return the logged check results from the last attempt of each task."""
        return (
            results_table(self._warehouse)
            .read()
            .join(self.states().select("task", "invocation_id"), "invocation_id")
        )

    def errors(self) -> list[str]:
        """Return the rule ids of the checks with status ``error``, falling back to the check name."""
        label = coalesce(
            "regle", concat_ws(".", "table_name", "test_name", "column_name")
        )
        return sorted(
            {
                name
                for (name,) in self.results()
                .where("status = 'error'")
                .select(label)
                .collect()
            }
        )

    def execute(self) -> bool:
        """Run the tasks that have not yet succeeded, and return whether they all succeed.

        A failed task is retried; if it still fails, the remaining tasks are skipped. An exception on the
        final attempt is recorded as a failure and re-raised.
        """
        succeeded_tasks = self._succeeded()
        pending_tasks = [name for name in self._tasks if name not in succeeded_tasks]
        n_started = 0
        try:
            for n_started, name in enumerate(pending_tasks, start=1):
                if not self._attempt(name):
                    return False
            return True
        finally:
            self._skip(pending_tasks[n_started:])
            log_run(
                self._warehouse,
                self._run,
                self._models.contract,
                self._models.role,
                n_started,
            )

    def _check_sources(self, checks: Sequence[Check], run: Run) -> TaskResult:
        results = run_checks(checks, self._models, self._warehouse, "sources")
        record_results(self._warehouse, results, run)
        n_stale = sum(
            result.n_failures for result in results if result.check.rule == "RG_02"
        )
        return TaskResult(not any(result.n_failures for result in results), n_stale)

    def _build(self, checks: Sequence[Check], run: Run) -> TaskResult:
        build_result = build(self._models, self._warehouse, run, checks)
        if run.mode is Mode.STRICT and any(
            result.blocks(run.mode) for result in build_result.results
        ):
            return TaskResult(False, None)
        return TaskResult(True, self._warehouse.table("gold", FACTS).read().count())

    def _snapshot(self, _checks: Sequence[Check], run: Run) -> TaskResult:
        history = permit_history.history_table(self._warehouse)
        bronze = self._warehouse.table("bronze", PERMIT.name)
        if bronze.exists():
            permit_history.snapshot_new_commits(bronze, history, run.at)
        else:
            permit_history.take_snapshot(self._models[PERMIT.name], history, run.at)
        return TaskResult(True, history.read().where(col("valid_to").isNull()).count())

    def _test(self, checks: Sequence[Check], run: Run) -> TaskResult:
        results = run_checks(
            checks,
            self._models.published_in(self._warehouse),
            self._warehouse,
            "cross_table",
        )
        record_run(self._models, self._warehouse, run, results)
        n_violations = sum(
            result.n_failures
            for result in results
            if result.check.severity is suites.STRICT
        )
        return TaskResult(
            not any(result.blocks(run.mode) for result in results), n_violations
        )

    def _succeeded(self) -> set[str]:
        if not self._states.exists():
            return set()
        return {
            state.task
            for state in self.states().where(col("status") == "success").collect()
        }

    def _attempt(self, name: str) -> bool:
        task, checks = self._tasks[name]
        for attempt in range(1, self._retries + 2):
            if attempt > 1:
                time.sleep(self._retry_delay)
            run = Run(name, self._run.at, self._run.mode)
            try:
                task_result = task(checks, run)
            except Exception:
                self._record([(name, "failed", None, attempt, run.id)])
                if attempt > self._retries:
                    raise
                logger.exception("task %s failed and will be retried", name)
                continue
            self._record(
                [
                    (
                        name,
                        "success" if task_result.succeeded else "failed",
                        task_result.measure,
                        attempt,
                        run.id,
                    )
                ]
            )
            if task_result.succeeded:
                return True
        return False

    def _skip(self, names: Sequence[str]) -> None:
        runs = {name: Run(name, self._run.at, self._run.mode) for name in names}
        for name, run in runs.items():
            if checks := self._tasks[name][1]:
                record_results(
                    self._warehouse, [CheckResult(check, None) for check in checks], run
                )
        if runs:
            self._record(
                (name, "skipped", None, 0, run.id) for name, run in runs.items()
            )

    def _record(self, states: Iterable[tuple]) -> None:
        states_df = create_small_df(
            self._warehouse.spark,
            [(self._run.at, *state) for state in states],
            _STATE_SCHEMA,
        )
        self._states.append(states_df.withColumn("entry", lit(self._states.version())))
