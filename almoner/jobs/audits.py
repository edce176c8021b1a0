"""Audit jobs: anomaly counts, suspicious payments and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from almoner.entities import INGESTION_ORDER, PERMIT, PERSON_NO
from almoner.functions.dates import timestamp_ntz_lit
from almoner.jobs.context import SNAPSHOTS, open_models
from almoner.learning.amounts import train_and_score
from almoner.operators.history import get_snapshot_versions
from almoner.plans.models import PAYMENTS
from almoner.plans.permit_history import (
    backfill,
    history_table,
    get_permit_versions,
    join_permit_history,
)
from almoner.reports import anomalies, audit
from almoner.sources.dataset import Dataset
from almoner.storage.warehouse import Warehouse


def audit_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly count for each of fifteen business rules."""
    return anomalies.anomaly_counts(open_models(spark, data_dir))


def alerts_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case count, person count and total amount for each of the six alert families."""
    return anomalies.alert_families(open_models(spark, data_dir))


def anomaly_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case count and total amount per payment rule and month, to track anomaly trends."""
    return anomalies.monthly_trend(open_models(spark, data_dir))


def auditor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that lack coverage or trigger the senior, premium-age, death or migrant alert."""
    return audit.flagged_payments(open_models(spark, data_dir))


def duplicate_rent_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual payments for each household and month with more than one rent payment."""
    return audit.duplicate_rents(open_models(spark, data_dir))


def ghost_household_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rent payments to households whose memberships have all ended."""
    return audit.ghost_rents(open_models(spark, data_dir))


def payments_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount paid after each person's death and how long the payments continued."""
    return audit.paid_after_death(open_models(spark, data_dir))


def senior_alert_at_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the senior rule using both the age on the payment date and the current age."""
    return audit.senior_allowances(open_models(spark, data_dir))


def pension_advance_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pension advances with no further payment to the person in the next six months."""
    return audit.lone_advances(open_models(spark, data_dir))


def permit_history_snapshot(
    spark: SparkSession, data_dir: str, snapshots: Sequence[datetime] = SNAPSHOTS
) -> DataFrame:
    """Backfill the permit history table with a snapshot at each given timestamp and return the history."""
    permits = Dataset(spark, data_dir).read(PERMIT.name)
    history = history_table(Warehouse.temporary(spark))
    backfill(permits, history, snapshots)
    return get_permit_versions(history)


def permit_status_at_payment(
    spark: SparkSession, data_dir: str, snapshots: Sequence[datetime] = SNAPSHOTS
) -> DataFrame:
    """Join each payment to the payee's permit as of the latest snapshot preceding the payment."""
    models = open_models(spark, data_dir)
    payment_ts = col("date_prestation").cast("timestamp_ntz")
    newest_first = sorted(snapshots, reverse=True)
    snapshot_at = coalesce(
        *[
            when(timestamp_ntz_lit(ts) <= payment_ts, timestamp_ntz_lit(ts))
            for ts in newest_first
        ]
    )
    payments = models[PAYMENTS].select(
        "id", PERSON_NO, "date_prestation", snapshot_at.alias("snapshot_at")
    )
    permit_versions = get_snapshot_versions(
        models[PERMIT.name], "id", INGESTION_ORDER, snapshots
    )
    return join_permit_history(payments, permit_versions, models.payee_spread)


def learned_expected_amount(
    spark: SparkSession, data_dir: str, score_from: date = date(2026, 1, 1)
) -> DataFrame:
    """Train and save an expected-amount model on payments before ``score_from``, then flag later high outliers."""
    scored = train_and_score(
        open_models(spark, data_dir), Warehouse.temporary(spark), score_from
    )
    return scored.drop(PERSON_NO, "date_prestation")
