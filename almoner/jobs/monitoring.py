"""Warehouse monitoring jobs: freshness, volumes, schemas, test history and lineage."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from almoner.contract import Contract
from almoner.entities import PAYMENT
from almoner.jobs.context import AS_OF, LAST_RELEASE_AT, RUN_AT, open_models
from almoner.learning import volume
from almoner.plans.gold import FACT_COLUMNS
from almoner.plans.models import FACTS
from almoner.quality import catalog, monitors
from almoner.reports import runs
from almoner.runs import Run
from almoner.sources.dataset import Dataset
from almoner.storage.warehouse import Warehouse

# Start the day after the initial full load, since that load is not representative of normal volumes.
FIRST_ORDINARY_DAY = date(2024, 1, 2)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time since each bronze table's last ingestion and whether it triggers a warning or an error."""
    return monitors.check_source_health(open_models(spark, data_dir), RUN_AT).drop(
        "n_rows"
    )


def nightly_source_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and record all bronze monitors: freshness, row count, previous-day volume and schema drift."""
    catalog_columns = Dataset(spark, data_dir).read("catalog_columns")
    return monitors.run_nightly_monitors(
        open_models(spark, data_dir),
        catalog_columns,
        Warehouse.temporary(spark),
        Run("monitor", RUN_AT),
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ingested payment counts, flagging anomalies against the previous two weeks."""
    return monitors.volume_anomalies(Dataset(spark, data_dir).read(PAYMENT.name))


def volume_anomalies_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ingested payment counts per type, flagging anomalies against the previous two weeks."""
    return monitors.volumes_by_type(open_models(spark, data_dir))


def learned_volume_band(
    spark: SparkSession, data_dir: str, score_from: date = LAST_RELEASE_AT.date()
) -> DataFrame:
    """Train and save a daily volume model on data before ``score_from``, then score each day from that date on."""
    bronze = Dataset(spark, data_dir).read(PAYMENT.name)
    yesterday = AS_OF - timedelta(days=1)
    return volume.train_and_score_band(
        bronze, Warehouse.temporary(spark), FIRST_ORDINARY_DAY, score_from, yesterday
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze columns that were added, were removed or changed type between catalog snapshots."""
    return catalog.detect_schema_drift(
        Dataset(spark, data_dir).read("catalog_columns"), "bronze"
    )


def gold_pii_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold columns, on any branch, whose names the contract forbids as PII."""
    catalog_columns = Dataset(spark, data_dir).read("catalog_columns")
    return catalog.personal_columns(
        catalog_columns, "gold", Contract.load().personal_columns
    )


def fact_column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the fact table's column contract on each branch."""
    return catalog.find_contract_violations(
        Dataset(spark, data_dir).read("catalog_columns"), "gold", FACTS, FACT_COLUMNS
    )


def data_test_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each data test across all runs: its outcomes, latest status and how long it has been failing."""
    return runs.summarize_test_outcomes(Dataset(spark, data_dir).read("run_events"))


def lineage_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive upstream dependencies of each dashboard."""
    return runs.find_dashboard_upstreams(Dataset(spark, data_dir).read("run_events"))


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downstream dashboards that a change to each source or model could break."""
    return runs.assess_change_impact(lineage_upstream(spark, data_dir))
