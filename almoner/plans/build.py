"""Build the models from bronze, run their quality checks and log the run."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from almoner.entities import ENTITIES
from almoner.plans.lineage import build_model_nodes, record_run
from almoner.plans.models import (
    CALENDAR,
    COVERAGE,
    FACTS,
    MODELS,
    MONTHLY_PAYMENTS,
    MONTHLY_RENT,
    PAYMENTS,
    REGISTERS,
    Models,
)
from almoner.plans.publish import model_table, stage_model
from almoner.quality.checks import Check
from almoner.quality.gate import CheckResult, run_checks
from almoner.runs import Mode, Run
from almoner.session import background, run_in_parallel
from almoner.storage.scratch import ScratchFolder
from almoner.storage.warehouse import Warehouse

# Models in a stage depend only on earlier stages and are built in parallel.
STAGES = (
    (*REGISTERS, PAYMENTS, CALENDAR),
    (COVERAGE,),
    (FACTS,),
    (MONTHLY_PAYMENTS, MONTHLY_RENT),
)


@dataclass
class Build:
    """The result of a build: which of the ``selected`` models were published, and their check results."""

    mode: Mode
    selected: Collection[str]
    built: list[str] = field(default_factory=list)
    results: list[CheckResult] = field(default_factory=list)
    measured: object = None

    def broken_rules(self, table: str) -> list[str]:
        """Return the sorted labels of the blocking checks that failed for a model or bronze table."""
        return sorted(
            {
                r.check.label
                for r in self.results
                if r.check.table == table and r.blocks(self.mode)
            }
        )

    def status(self, table: str) -> str:
        """Return ``skipped`` if a selected model was not built, ``failed`` if a blocking check failed, else ``ok``."""
        if table in self.selected and table not in self.built:
            return "skipped"
        return "failed" if self.broken_rules(table) else "ok"

    def may_build(self, model: str) -> bool:
        """Return whether a model is selected and all of its inputs are ``ok`` so far."""
        return model in self.selected and all(
            self.status(table) == "ok" for table in MODELS[model].inputs
        )


def build(
    models: Models,
    warehouse: Warehouse,
    run: Run,
    checks: Sequence[Check] = (),
    only: Collection[str] = tuple(MODELS),
    measure: Callable[[Models], object] = lambda _published: None,
) -> Build:
    """Publish the models in ``only``, run the ``checks`` on them and their sources, and log the run.

    In warning mode checks never block, so they run while later stages are built. In strict mode each stage is
    validated before the next begins, and a model with a failed or skipped input is skipped and keeps its old table.
    ``measure`` is called with the built models before the materialised copies of the views are cleaned up.
    """
    build_result = Build(run.mode, only)
    check_futures = []
    models = models.published_in(
        warehouse, [name for name in MODELS if name not in only]
    )
    with ScratchFolder(models.spark) as scratch, background(models.spark) as submit:
        models = models.using({}, scratch)

        def submit_checks(tables: Collection[str]) -> None:
            table_checks = [check for check in checks if check.table in tables]
            check_futures.append(
                submit(partial(run_checks, table_checks, models, warehouse, "build"))
            )
            if run.mode is Mode.STRICT:
                build_result.results += check_futures.pop().result()

        submit_checks(
            {
                table
                for name in only
                for table in MODELS[name].inputs
                if table in ENTITIES
            }
        )
        checked_tables = {check.table for check in checks}
        for stage in STAGES:
            ready_models = list(filter(build_result.may_build, stage))
            publish_tasks = [
                partial(
                    _publish_model,
                    models,
                    name,
                    warehouse,
                    scratch if name in checked_tables else None,
                )
                for name in ready_models
            ]
            models = models.using(
                dict(
                    zip(
                        ready_models,
                        run_in_parallel(models.spark, publish_tasks),
                        strict=True,
                    )
                )
            )
            build_result.built += ready_models
            submit_checks(ready_models)
        build_result.measured = measure(models)
        build_result.results += [
            result for future in check_futures for result in future.result()
        ]

    record_run(
        models,
        warehouse,
        run,
        build_result.results,
        build_model_nodes(only, build_result.built),
    )
    return build_result


def _publish_model(
    models: Models, name: str, warehouse: Warehouse, scratch: ScratchFolder | None
) -> DataFrame:
    """Publish a model and return its DataFrame. If ``scratch`` is given, a view is materialised there for reuse."""
    if not MODELS[name].view:
        staged = stage_model(models, name, warehouse)
        model_table(warehouse, name).replace(staged)
        return staged.rows
    models[name].createOrReplaceTempView(name)
    df = models[name].drop(*models.contract.personal_columns)
    if not scratch:
        return df
    # Recompute the key on read: it is a hash that would take more space than all other columns combined.
    (key,) = MODELS[name].key
    materialised_df = scratch.materialise(df.drop(key))
    return materialised_df.withColumn(
        key, MODELS[name].view(models).columns[key]
    ).select(*df.columns)
