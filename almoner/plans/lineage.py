"""Record each run's models, tests and their dependencies for the test history and lineage reports."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from almoner.governance.access import log_run
from almoner.operators.frames import create_small_df
from almoner.plans.models import (
    CALENDAR,
    FACTS,
    MODELS,
    MONTHLY_PAYMENTS,
    MONTHLY_RENT,
    PERMITS,
    PERSONS,
    Models,
)
from almoner.quality.gate import CheckResult, record_results
from almoner.runs import Mode, Run
from almoner.session import run_in_parallel
from almoner.sources.dataset import SCHEMAS
from almoner.storage.table import Table
from almoner.storage.warehouse import Warehouse

# The models each dashboard reads, declared for downstream impact analysis.
DASHBOARDS = {
    "spending": (FACTS, MONTHLY_PAYMENTS, MONTHLY_RENT, CALENDAR),
    "anomalies": (FACTS, PERSONS, PERMITS),
}


class LineageNode(NamedTuple):
    """The status and dependencies of a model, test or dashboard in one run."""

    node: str
    status: str
    depends_on: list[str]


def build_model_nodes(
    selected: Iterable[str], built: Collection[str]
) -> list[LineageNode]:
    """Build lineage nodes for the selected models and for each dashboard that reads a built model."""
    nodes = [
        _build_node(
            _name(name), "success" if name in built else "skipped", MODELS[name].inputs
        )
        for name in selected
    ]
    affected_dashboards = {
        name: inputs for name, inputs in DASHBOARDS.items() if set(inputs) & set(built)
    }
    return nodes + [
        _build_node(f"exposure.{name}", "success", inputs)
        for name, inputs in affected_dashboards.items()
    ]


def run_events(warehouse: Warehouse) -> Table:
    """Return the audit table that holds one row per run, with its lineage nodes."""
    return warehouse.table("audit", "run_events")


def record_run(
    models: Models,
    warehouse: Warehouse,
    run: Run,
    results: Sequence[CheckResult],
    model_nodes: Iterable[LineageNode] = (),
) -> None:
    """Append a finished run to the access log and ``run_events``, and record any test results."""
    nodes = [*model_nodes, *[_build_test_node(result, run.mode) for result in results]]
    event = (
        run.id,
        run.at,
        run.command,
        models.role,
        [node._asdict() for node in nodes],
    )
    writes = [
        partial(log_run, warehouse, run, models.contract, models.role, len(nodes)),
        partial(
            run_events(warehouse).append,
            create_small_df(warehouse.spark, [event], SCHEMAS["run_events"]),
        ),
    ]
    if results:
        writes.append(partial(record_results, warehouse, results, run))
    run_in_parallel(warehouse.spark, writes)


def _build_test_node(result: CheckResult, mode: Mode) -> LineageNode:
    status = "fail" if result.blocks(mode) else result.status(mode)
    return _build_node(f"test.{result.check.name}", status, [result.check.table])


def _build_node(name: str, status: str, upstream_tables: Iterable[str]) -> LineageNode:
    return LineageNode(name, status, [_name(table) for table in upstream_tables])


def _name(table: str) -> str:
    return f"model.{table}" if table in MODELS else f"source.{table}"
