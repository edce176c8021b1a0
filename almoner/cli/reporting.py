"""Commands for running reports and queries against the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from almoner.cli.context import OUTPUT_ARG, CommandGroup, Context, argument, show
from almoner.contract import Contract
from almoner.entities import MEMBERSHIP, PAYMENT
from almoner.governance import access
from almoner.learning import volume
from almoner.learning.amounts import train_and_score
from almoner.plans import batches
from almoner.plans.lineage import run_events
from almoner.plans.models import Models
from almoner.plans.monthly_totals import MonthlyTotals
from almoner.quality import findings, monitors
from almoner.reports import (
    anomalies,
    audit,
    estimates,
    population,
    proposals,
    runs,
    spending,
)
from almoner.streaming import alerts, ingest, mirrors
from almoner.streaming import monitors as feed_monitors

commands = CommandGroup()

MODEL_REPORTS: dict[str, Callable[[Models], DataFrame]] = {
    "anomalies": anomalies.anomaly_counts,
    "anomaly-trend": anomalies.monthly_trend,
    "alert-families": anomalies.alert_families,
    "flagged-payments": audit.flagged_payments,
    "duplicate-rents": audit.duplicate_rents,
    "ghost-rents": audit.ghost_rents,
    "paid-after-death": audit.paid_after_death,
    "senior-allowances": audit.senior_allowances,
    "lone-advances": audit.lone_advances,
    "retention": audit.retention,
    "membership-overlaps": findings.overlapping_memberships,
    "permit-overlaps": findings.overlapping_permits,
    "orphan-payees": findings.orphan_payees,
    "identity-faults": findings.identity_faults,
    "shared-national-ids": findings.shared_national_ids,
    "deliveries": findings.delivery_breakdown,
    "volumes-by-type": monitors.volumes_by_type,
    "totals-by-type": spending.totals_by_type,
    "coverage-rate": spending.coverage_rate,
    "heat-map": spending.heat_map,
    "rollup": spending.rollup,
    "accrued-cost": spending.accrued_cost,
    "payment-calendar": spending.payment_calendar,
    "amount-quantiles": estimates.amount_quantiles,
    "caseload": population.caseload,
    "spells": population.spells_of_cover,
    "permit-transitions": population.status_transitions,
    "largest-household": population.largest_households,
    "household-networks": population.household_networks,
}

# Reports on the logs and live tables maintained by other commands.
WAREHOUSE_REPORTS: dict[str, Callable[[Context], DataFrame]] = {
    "persons": lambda ctx: access.read_persons(ctx.models(), ctx.warehouse, ctx.run),
    "access": lambda ctx: access.monthly_summary(
        access.access_log_table(ctx.warehouse).read()
    ),
    "test-history": lambda ctx: runs.summarize_test_outcomes(
        run_events(ctx.warehouse).read()
    ),
    "lineage": lambda ctx: runs.find_dashboard_upstreams(
        run_events(ctx.warehouse).read()
    ),
    "batches": lambda ctx: batches.summarize_batches(
        ctx.warehouse.bronze(PAYMENT.name)
    ),
    "monthly-totals": lambda ctx: MonthlyTotals(ctx.warehouse).read(),
    "current-payments": lambda ctx: mirrors.read_current_payments(ctx.warehouse),
    "membership-mirror": lambda ctx: mirrors.read_mirrored_rows(
        ctx.warehouse, MEMBERSHIP
    ),
    "permit-versions": lambda ctx: mirrors.read_permit_history(ctx.warehouse),
    "payment-alerts": lambda ctx: alerts.read_payment_alerts(ctx.warehouse),
    "feed-messages": lambda ctx: ingest.get_message_counts(ctx.warehouse),
    "feed-silences": lambda ctx: feed_monitors.find_activity_gaps(
        ctx.warehouse, ctx.contract
    ),
    "feed-fields": lambda ctx: feed_monitors.get_schema_drift(ctx.warehouse),
    "feed-lag": lambda ctx: feed_monitors.get_daily_lag(ctx.warehouse),
}

_SINCE_ARG = argument(
    "since",
    type=date.fromisoformat,
    help="first day that is judged; the days before are learned from",
)


@commands.taking(
    argument("name", choices=[*MODEL_REPORTS, *WAREHOUSE_REPORTS]), OUTPUT_ARG
)
def report(context: Context, name: str, output: str | None) -> None:
    """Run a report on the published tables, logs or live tables."""
    df = (
        MODEL_REPORTS[name](context.published())
        if name in MODEL_REPORTS
        else WAREHOUSE_REPORTS[name](context)
    )
    show(df if output else df.orderBy(df.columns[:2]), output)


@commands.taking(argument("query"), OUTPUT_ARG)
def sql(context: Context, query: str, output: str | None) -> None:
    """Run Spark SQL against views of the bronze tables, models, history tables, logs and stored test failures."""
    access.create_views(context.published(), context.warehouse, context.run)
    show(context.spark.sql(query), output)


@commands.taking(
    argument("proposed", nargs="+", help="TOML files, which become versions 2, 3, ...")
)
def impact(context: Context, proposed: Sequence[str]) -> None:
    """Count the payments whose rule results differ between the current and proposed contracts."""
    contracts = [context.contract, *map(Contract.load, proposed)]
    versions = dict(enumerate(contracts, start=proposals.CURRENT_CONTRACT_VERSION))
    show(
        proposals.assess_contract_impact(
            context.models(), proposals.build_contract_types(context.spark, versions)
        )
    )


@commands.taking(_SINCE_ARG, OUTPUT_ARG)
def unusual_amounts(context: Context, since: date, output: str | None) -> None:
    """Train on historical amounts and list later payments that are high outliers."""
    show(
        train_and_score(context.models(), context.warehouse, since).where("is_unusual"),
        output,
    )


@commands.taking(
    _SINCE_ARG, argument("--history", type=int, default=730, metavar="DAYS"), OUTPUT_ARG
)
def volume_band(
    context: Context, since: date, history: int, output: str | None
) -> None:
    """Train on historical daily payment volume and compare later days with the expected range."""
    bronze_df = context.warehouse.bronze(PAYMENT.name)
    yesterday = context.run.at.date() - timedelta(days=1)
    show(
        volume.train_and_score_band(
            bronze_df,
            context.warehouse,
            since - timedelta(days=history),
            since,
            yesterday,
        ),
        output,
    )
