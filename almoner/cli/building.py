"""Commands for checking sources and for building, testing and releasing models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from almoner.cli.context import OUTPUT_ARG, CommandGroup, Context, argument, show
from almoner.entities import PAYMENT, PERMIT
from almoner.governance.access import log_run
from almoner.plans import gold_refresh
from almoner.plans.build import build as build_models
from almoner.plans.chain import PipelineRun
from almoner.plans.lineage import record_run
from almoner.plans.models import FACTS, GOLD, MODELS, select_models
from almoner.plans.monthly_totals import MonthlyTotals
from almoner.plans.permit_history import history_table, snapshot_new_commits
from almoner.plans.release import write_audit_publish, diff_release
from almoner.quality import catalog, gate, monitors, suites
from almoner.runs import Mode

commands = CommandGroup()

RETRY_DELAY_SECONDS = 300


@commands.taking()
def freshness(context: Context) -> None:
    """Check the source freshness of every bronze table."""
    _show_and_enforce(
        monitors.check_source_health(context.models(), context.run.at), "stale sources"
    )


@commands.taking()
def monitor(context: Context) -> None:
    """Run the nightly monitors on bronze and record the results."""
    schema_snapshot = catalog.snapshot_schemas(context.warehouse, context.run.at)
    results_df = monitors.run_nightly_monitors(
        context.models(), schema_snapshot, context.warehouse, context.run
    )
    _show_and_enforce(results_df, "a source alarm is in error")


@commands.taking(
    argument(
        "--select",
        nargs="+",
        choices=["silver", "gold", *MODELS],
        default=list(MODELS),
        help="zones or models",
    ),
    argument(
        "--downstream",
        action="store_true",
        help="also build what depends on the selection",
    ),
)
def build(context: Context, select: Sequence[str], downstream: bool) -> None:
    """Build silver and gold and run the data tests."""
    checks = suites.data_tests(context.contract)
    selected_models = select_models(select, downstream)
    build_result = build_models(
        context.models(), context.warehouse, context.run, checks, selected_models
    )
    context.update_catalog()
    _report_and_enforce(build_result.results, context.run.mode)


@commands.taking(
    argument(
        "--rules",
        nargs="+",
        metavar="CODE",
        help="test only these rules, such as RG_14",
    )
)
def test(context: Context, rules: Sequence[str] | None) -> None:
    """Run the tests against the published tables without rebuilding them."""
    schema_snapshot = catalog.snapshot_schemas(context.warehouse, context.run.at)
    checks = [
        *suites.data_tests(context.contract),
        *suites.catalog_tests(schema_snapshot, context.contract),
    ]
    selected_checks = suites.filter_by_rule_codes(checks, rules) if rules else checks
    results = gate.run_checks(
        selected_checks, context.published(), context.warehouse, "test"
    )
    record_run(context.models(), context.warehouse, context.run, results)
    _report_and_enforce(results, context.run.mode)


@commands.taking(OUTPUT_ARG)
def diff(context: Context, output: str | None) -> None:
    """List the fact rows that a new build would add, remove or change."""
    show(
        diff_release(
            context.warehouse.table("gold", FACTS).read(), context.models()[FACTS]
        ),
        output,
    )


@commands.taking()
def release(context: Context) -> None:
    """Stage all gold tables and publish them only if the audit passes (write-audit-publish)."""
    release_result = write_audit_publish(
        context.models(), context.warehouse, context.run
    )
    if not release_result.published:
        raise gate.QualityGateError(
            f"candidate refused for {release_result.blocking_failures} blocking failures"
        )
    context.update_catalog()


@commands.taking()
def snapshot(context: Context) -> None:
    """Merge permit changes since the last snapshot into the history table."""
    permits_table = context.warehouse.table("bronze", PERMIT.name)
    snapshot_new_commits(
        permits_table, history_table(context.warehouse), context.run.at
    )
    log_run(context.warehouse, context.run, context.contract, context.role, n_nodes=1)


@commands.taking(
    argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, metavar="SECONDS"
    )
)
def run(context: Context, retry_delay: float) -> None:
    """Run freshness, build, snapshot and all data tests. Pass the same --at to resume a failed run."""
    schema_snapshot = catalog.snapshot_schemas(context.warehouse, context.run.at)
    pipeline = PipelineRun(
        context.models(),
        context.warehouse,
        context.run,
        schema_snapshot,
        retry_delay=retry_delay,
    )
    succeeded = pipeline.execute()
    context.update_catalog()
    show(pipeline.states())
    if errors := pipeline.errors():
        raise gate.QualityGateError(f"blocking tests failed: {', '.join(errors)}")
    if not succeeded:
        raise gate.QualityGateError("a task failed")


@commands.taking()
def refresh_totals(context: Context) -> None:
    """Merge bronze payment changes since the last refresh into the monthly totals."""
    MonthlyTotals(context.warehouse).catch_up(
        context.warehouse.table("bronze", PAYMENT.name)
    )


@commands.taking()
def refresh_gold(context: Context) -> None:
    """Incrementally refresh gold from bronze changes, without re-evaluating every payment."""
    gold_refresh.refresh_gold(
        context.warehouse, context.contract, context.run.at.date()
    )
    log_run(context.warehouse, context.run, context.contract, context.role, len(GOLD))
    context.update_catalog()


def _report_and_enforce(results: Sequence[gate.CheckResult], mode: Mode) -> None:
    for result in results:
        print(
            f"{result.status(mode):5} {result.n_failures:>12} {result.check.rule or '':5} {result.check.name}"
        )
    gate.enforce_quality_gate(results, mode)


def _show_and_enforce(results_df: DataFrame, error_message: str) -> None:
    show(results_df)
    if not results_df.where(col("status") == "error").isEmpty():
        raise gate.QualityGateError(error_message)
