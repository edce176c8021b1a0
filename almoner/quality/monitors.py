"""Freshness, volume and schema drift monitors for the bronze zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, floor, lit, struct, when

from almoner.entities import ENTITIES, PAYMENT
from almoner.functions.dates import hours_between, timestamp_ntz_lit
from almoner.functions.values import freshness_status, lookup
from almoner.operators.daily import count_rows_by_day, score_volume_anomalies
from almoner.operators.frames import union_all
from almoner.plans.gold import OTHER_TYPES, type_group
from almoner.plans.models import PAYMENTS, Models
from almoner.quality.catalog import detect_latest_drift
from almoner.runs import Run
from almoner.storage.warehouse import Warehouse

VOLUME_HISTORY_DAYS = 14


def check_source_health(
    models: Models, at: datetime, table_names: Iterable[str] = tuple(ENTITIES)
) -> DataFrame:
    """Return each bronze table's row count, last ingestion time, age in hours as of ``at``, and freshness status."""
    last_ingested_at = F.max("_ingested_at").alias("last_ingested_at")
    row_count = count("*").alias("n_rows")
    stats = union_all(
        models.bronze(name).agg(
            lit(name).alias("table_name"), last_ingested_at, row_count
        )
        for name in table_names
    )
    thresholds = models.contract.warn_after_hours, models.contract.error_after_hours
    stats_with_age = stats.withColumn(
        "age_hours", hours_between(col("last_ingested_at"), timestamp_ntz_lit(at))
    )
    return stats_with_age.withColumn(
        "status", freshness_status(col("age_hours"), *thresholds)
    )


def get_latest_arrivals(bronze_payments: DataFrame) -> DataFrame:
    """Return the latest ingestion time of each payment, using a hash aggregate to avoid a sort."""
    return bronze_payments.groupBy("id").agg(
        F.max("_ingested_at").alias("_ingested_at")
    )


def volume_anomalies(bronze_payments: DataFrame) -> DataFrame:
    """Score the daily count of current payments against the preceding two weeks."""
    daily_counts = count_rows_by_day(
        get_latest_arrivals(bronze_payments), "_ingested_at"
    )
    return score_volume_anomalies(daily_counts, VOLUME_HISTORY_DAYS).withColumnRenamed(
        "day", "jour"
    )


def volumes_by_type(models: Models) -> DataFrame:
    """Score daily volume per payment type, since the total can hide a drop or spike in a rare type."""
    payments = models[PAYMENTS].select("_ingested_at", type_group(models.contract))
    daily_counts = count_rows_by_day(
        payments,
        "_ingested_at",
        by={"type_group": [*models.contract.payment_types, OTHER_TYPES]},
    )
    return score_volume_anomalies(daily_counts, VOLUME_HISTORY_DAYS).withColumnRenamed(
        "day", "jour"
    )


def run_nightly_monitors(
    models: Models, catalog: DataFrame, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Check freshness, row counts, yesterday's volume and schema drift; append all results to the audit zone."""
    table = col("table_name")
    below_minimum = col("n_rows") < lookup(
        col("table_name"), models.contract.minimum_rows
    )
    table_results = array(
        _monitor_result("RG_02", table, floor("age_hours"), col("status")),
        _monitor_result(
            "RG_30", table, col("n_rows"), _status_if(below_minimum, "error")
        ),
    )
    volume_result = _monitor_result(
        "RG_31", lit(PAYMENT.name), col("n_rows"), _status_if(col("is_anomaly"), "warn")
    )
    drift_result = _monitor_result(
        "RG_32", lit(PAYMENT.name), count("*"), _status_if(count("*") > 0, "warn")
    )
    results = union_all(
        [
            check_source_health(models, run.at).select(
                explode(table_results).alias("alarm")
            ),
            score_previous_day_volume(models[PAYMENT.name], run.at).select(
                volume_result.alias("alarm")
            ),
            detect_latest_drift(catalog, "bronze", PAYMENT.name).agg(
                drift_result.alias("alarm")
            ),
        ]
    )
    audit_table = warehouse.table("audit", "source_alarms")
    audit_table.append(
        results.select(
            lit(run.id).alias("invocation_id"),
            timestamp_ntz_lit(run.at).alias("executed_at"),
            "alarm.*",
        )
    )
    return (
        audit_table.read()
        .where(col("invocation_id") == run.id)
        .drop("invocation_id", "executed_at")
    )


def score_previous_day_volume(bronze_payments: DataFrame, at: datetime) -> DataFrame:
    """Score the previous day's volume. Only the lookback window is read, as older rows cannot supersede newer ones."""
    previous_day = at.date() - timedelta(days=1)
    start_date = previous_day - timedelta(days=VOLUME_HISTORY_DAYS)
    recent_payments = bronze_payments.where(
        col("_ingested_at") >= timestamp_ntz_lit(datetime.combine(start_date, time.min))
    )
    daily_counts = count_rows_by_day(
        get_latest_arrivals(recent_payments), "_ingested_at", (start_date, previous_day)
    )
    return score_volume_anomalies(daily_counts, VOLUME_HISTORY_DAYS).where(
        col("day") == lit(previous_day)
    )


def _monitor_result(
    rule: str, table: Column, observed: Column, status: Column
) -> Column:
    return struct(
        lit(rule).alias("regle"),
        table.alias("table_name"),
        observed.alias("observed"),
        status.alias("status"),
    )


def _status_if(condition: Column, status: str) -> Column:
    return when(condition, status).otherwise("pass")
