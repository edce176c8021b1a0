"""Monitor the CDC feed for activity gaps, lag and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    explode,
    hour,
    lit,
    map_keys,
)
from pyspark.sql.streaming import DataStreamWriter

from almoner.contract import Contract, ContractError
from almoner.entities import ENTITIES
from almoner.functions.dates import hours_between
from almoner.functions.values import freshness_status, lookup
from almoner.sources.change_feed import change_time, parse_envelopes
from almoner.storage.warehouse import Warehouse
from almoner.streaming.sink import get_stream_table, upsert_aggregate

_ACTIVITY = "feed_activity"
_LAG = "feed_lag"
_FIELDS = "feed_fields"


def monitor_activity(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track the first and last message timestamp per topic and hour.

    Any gap longer than an hour crosses an hourly boundary, so this small state is enough to detect them all,
    even when messages arrive arbitrarily late.
    """
    hourly = messages.groupBy(
        "topic", col("msg_ts").cast("date").alias("day"), hour("msg_ts").alias("hour")
    )
    activity = hourly.agg(
        F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts")
    )
    return upsert_aggregate(activity, warehouse, _ACTIVITY, ["topic", "day", "hour"])


def find_activity_gaps(warehouse: Warehouse, contract: Contract) -> DataFrame:
    """Return the per-topic gaps in the ``monitor_activity`` table that exceed the freshness thresholds."""
    if contract.warn_after_hours < 1:
        raise ContractError("silences shorter than an hour are not tracked")
    window = Window.partitionBy("topic").orderBy("first_ts")
    status = freshness_status(
        col("silent_hours"), contract.warn_after_hours, contract.error_after_hours
    )
    return (
        get_stream_table(warehouse, _ACTIVITY)
        .read()
        .select(
            "topic",
            F.lag("last_ts").over(window).alias("silent_from"),
            col("first_ts").alias("silent_until"),
        )
        .withColumn(
            "silent_hours", hours_between(col("silent_from"), col("silent_until"))
        )
        .where(col("silent_hours") > contract.warn_after_hours)
        .withColumn("status", status)
    )


def monitor_lag(
    messages: DataFrame, warehouse: Warehouse, contract: Contract
) -> DataStreamWriter:
    """Measure the lag between the source and the feed. An active feed can still be days behind."""
    lag = col("lag_hours")
    daily_lag = (
        parse_envelopes(messages)
        .withColumn(
            "lag_hours", hours_between(change_time(col("envelope")), col("msg_ts"))
        )
        .where(lag.isNotNull())
        .groupBy("topic", col("msg_ts").cast("date").alias("jour"))
        .agg(
            count("*").alias("n_changes"),
            count_if(lag > contract.warn_after_hours).alias("n_late"),
            F.min(lag).alias("min_lag_hours"),
            F.max(lag).alias("max_lag_hours"),
        )
    )
    return upsert_aggregate(daily_lag, warehouse, _LAG, ["topic", "jour"])


def get_daily_lag(warehouse: Warehouse) -> DataFrame:
    """Return the ``monitor_lag`` metrics per topic and arrival date: total and late change counts, min and max lag."""
    return get_stream_table(warehouse, _LAG).read()


def monitor_fields(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count the row images containing each field, per topic. The row with a null field name holds the total."""
    field_names = array_append(map_keys("image"), lit(None).cast("string"))
    field_stats = (
        parse_envelopes(messages)
        .select("topic", "msg_ts", explode(field_names).alias("field_name"))
        .groupBy("topic", "field_name")
        .agg(
            count("*").alias("n_present"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
    return upsert_aggregate(field_stats, warehouse, _FIELDS, ["topic", "field_name"])


def get_schema_drift(warehouse: Warehouse) -> DataFrame:
    """Return presence statistics for each field seen by ``monitor_fields``, and whether it is in the bronze schema."""
    field_stats = get_stream_table(warehouse, _FIELDS).read()
    field_name = col("field_name")
    image_counts = field_stats.where(field_name.isNull()).select(
        "topic", col("n_present").alias("n_images")
    )
    is_declared_by_topic = {
        entity.topic: field_name.isin(*entity.columns) for entity in ENTITIES.values()
    }
    return (
        field_stats.where(field_name.isNotNull())
        .join(image_counts, "topic")
        .select(
            "topic",
            field_name,
            "n_present",
            (col("n_images") - col("n_present")).alias("n_absent"),
            "first_seen",
            "last_seen",
            lookup(col("topic"), is_declared_by_topic, default=False).alias(
                "is_declared"
            ),
        )
    )
