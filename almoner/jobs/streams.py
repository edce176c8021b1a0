"""Streaming jobs that process all available data and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from almoner.contract import Contract
from almoner.entities import MEMBERSHIP, PAYMENT, PERSON, PERSON_NO, Entity
from almoner.governance.erasure import requested_persons
from almoner.jobs.context import open_models
from almoner.operators.joins import join_aggregate
from almoner.plans.models import PAYMENTS
from almoner.sources.dataset import Dataset
from almoner.storage.warehouse import Warehouse
from almoner.streaming import alerts, ingest, mirrors, monitors
from almoner.streaming.sink import run_available_now


def _create_feed_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Warehouse]:
    return Dataset(spark, data_dir).messages(streaming=True), Warehouse.temporary(spark)


def cdc_ingest_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four CDC topics into bronze and reconcile the message counts per topic."""
    messages, warehouse = _create_feed_and_warehouse(spark, data_dir)
    run_available_now(ingest.ingest_feed(messages, warehouse))
    appended_counts = (
        ingest.read_ingested_rows(warehouse)
        .groupBy("topic")
        .agg(count("*").alias("n_appended"), count_distinct("id").alias("n_ids"))
    )
    topic_counts = (
        ingest.get_message_counts(warehouse)
        .join(appended_counts, "topic", "left")
        .fillna(0)
    )
    return topic_counts.select(
        "topic", "n_messages", "n_appended", "n_skipped", "n_bad", "n_ids"
    )


def cdc_ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payment CDC events into bronze and return the table."""
    return _ingest_one_topic(spark, data_dir, PAYMENT)


def cdc_ingest_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest person CDC events into bronze and return the table."""
    return _ingest_one_topic(spark, data_dir, PERSON)


def _ingest_one_topic(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    messages, warehouse = _create_feed_and_warehouse(spark, data_dir)
    run_available_now(ingest.ingest_feed(messages, warehouse, [entity]))
    return warehouse.table("bronze", entity.name).read()


def stream_erasure_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CDC feed, excluding persons who requested erasure, and count suppressed and leaked rows per topic."""
    messages, warehouse = _create_feed_and_warehouse(spark, data_dir)

    def read_erased_persons() -> DataFrame:
        return requested_persons(Dataset(spark, data_dir).read("forget_requests"))

    run_available_now(
        ingest.ingest_feed(messages, warehouse, erased=read_erased_persons)
    )
    appended_counts = (
        join_aggregate(
            ingest.read_ingested_rows(warehouse),
            read_erased_persons(),
            [PERSON_NO],
            "left",
        )
        .groupBy("topic")
        .agg(count("*").alias("n_appended"), count("request_id").alias("n_leaked"))
    )
    return (
        ingest.get_message_counts(warehouse)
        .join(appended_counts, "topic", "left")
        .fillna(0)
        .where(col("n_appended") + col("n_suppressed") > 0)
        .select(
            "topic", "n_appended", "n_suppressed", "n_suppressed_persons", "n_leaked"
        )
    )


def stream_upsert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert payments from the CDC feed and return the current payments without duplicates."""
    messages, warehouse = _create_feed_and_warehouse(spark, data_dir)
    run_available_now(
        mirrors.upsert_payments(
            messages, warehouse, open_models(spark, data_dir)[PAYMENTS]
        )
    )
    return mirrors.read_current_payments(warehouse)


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the CDC feed, keeping the first delivery of each event."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        mirrors.deduplicate_events(
            Dataset(spark, data_dir).stream("cdc_messages"), warehouse
        )
    )
    return mirrors.read_distinct_events(warehouse)


def stream_mirror_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the source membership table from the CDC feed, applying deletes."""
    messages, warehouse = _create_feed_and_warehouse(spark, data_dir)
    run_available_now(mirrors.mirror_source_table(messages, warehouse, MEMBERSHIP))
    return mirrors.read_mirrored_rows(warehouse, MEMBERSHIP)


def stream_permit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full version history of each permit from the CDC feed, in source change order."""
    messages, warehouse = _create_feed_and_warehouse(spark, data_dir)
    run_available_now(mirrors.track_permit_history(messages, warehouse))
    return mirrors.read_permit_history(warehouse)


def stream_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per payment CDC event and violated rule."""
    messages, warehouse = _create_feed_and_warehouse(spark, data_dir)
    run_available_now(
        alerts.watch_payments(messages, warehouse, open_models(spark, data_dir))
    )
    return alerts.read_payment_alerts(warehouse)


def stream_monthly_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze payments and return the payees and months whose final total exceeds the monthly cap."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        alerts.watch_monthly_cap(
            Dataset(spark, data_dir).stream(PAYMENT.name), warehouse, Contract.load()
        )
    )
    return alerts.read_active_cap_alerts(warehouse)


def stream_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each topic's activity that exceed the freshness thresholds."""
    warehouse = Warehouse.temporary(spark)
    run_available_now(
        monitors.monitor_activity(
            Dataset(spark, data_dir).stream("cdc_messages"), warehouse
        )
    )
    return monitors.find_activity_gaps(warehouse, Contract.load())


def stream_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source-to-feed lag and late event count per topic and day."""
    messages, warehouse = _create_feed_and_warehouse(spark, data_dir)
    run_available_now(monitors.monitor_lag(messages, warehouse, Contract.load()))
    return monitors.get_daily_lag(warehouse)


def stream_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's fields, when they were first and last seen, and whether they are in the bronze schema."""
    messages, warehouse = _create_feed_and_warehouse(spark, data_dir)
    run_available_now(monitors.monitor_fields(messages, warehouse))
    return monitors.get_schema_drift(warehouse)
