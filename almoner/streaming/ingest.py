"""Ingest the change feed into bronze, counting every message by outcome."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when
from pyspark.sql.streaming import DataStreamWriter

from almoner.entities import ENTITIES, PERSON_NO, Entity
from almoner.operators.frames import cached, union_all
from almoner.operators.joins import join_aggregate
from almoner.session import run_in_parallel
from almoner.sources.change_feed import (
    BAD,
    SKIPPED,
    USABLE,
    decode_topics,
    extract_person_from_malformed_json,
)
from almoner.sources.provenance import FEED_CHANNEL, add_provenance, deterministic_uuid
from almoner.storage.manifests import Marks
from almoner.storage.table import Table
from almoner.storage.warehouse import Warehouse
from almoner.streaming.sink import create_batch_writer

SUPPRESSED = "suppressed"

_POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset")
_RAW_MESSAGE_COLUMNS = ("msg_key", "msg_value")


def feed_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of messages that failed to decode, with their topic, partition, offset and error."""
    return warehouse.table("quarantine", "feed")


def feed_metrics_table(warehouse: Warehouse) -> Table:
    """Return the table of message counts per micro-batch, topic and outcome."""
    return warehouse.table("audit", "feed_ledger")


def ingest_feed(
    messages_df: DataFrame,
    warehouse: Warehouse,
    entities: Collection[Entity] = ENTITIES.values(),
    erased: Callable[[], DataFrame | None] = lambda: None,
) -> DataStreamWriter:
    """Append valid messages from the entities' topics to bronze and quarantine malformed ones.

    Bronze is append-only: updates and replays each add a row, and deletes add none.

    ``erased`` is called for every micro-batch and may return a suppression list with one row, including a
    ``request_id``, per erased person. Their messages are counted under that ID but not stored. If a malformed
    message belongs to an erased person, or might because it identifies nobody, only its metadata is quarantined.
    """

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        erased_df = erased()
        with cached(_suppress_erased(batch_df, erased_df)) as classified_df:
            outputs = [
                (
                    warehouse.table("bronze", entity.name),
                    _to_bronze_rows(classified_df, entity),
                )
                for entity in entities
            ]
            outputs.append(
                (
                    feed_quarantine_table(warehouse),
                    _build_rejected_messages(
                        classified_df, anyone_erased=erased_df is not None
                    ),
                )
            )
            outputs.append(
                (feed_metrics_table(warehouse), _count_outcomes(classified_df))
            )
            run_in_parallel(
                batch_df.sparkSession,
                [partial(table.append, df, marks) for table, df in outputs],
            )

    stream_name = "_".join(["ingest", *sorted(entity.name for entity in entities)])
    return create_batch_writer(
        _decode_messages(messages_df, entities), warehouse, stream_name, process_batch
    )


def _decode_messages(messages_df: DataFrame, entities: Collection[Entity]) -> DataFrame:
    """Decode messages into the columns needed downstream, keeping the raw key and value only for malformed ones."""
    person_no_cols = [f"{entity.name}.{PERSON_NO}" for entity in entities]
    person_no = coalesce(*person_no_cols, extract_person_from_malformed_json()).alias(
        PERSON_NO
    )
    raw_cols = [
        when(col("outcome") == BAD, col(name)).alias(name)
        for name in _RAW_MESSAGE_COLUMNS
    ]
    entity_cols = [entity.name for entity in entities]
    return decode_topics(messages_df, entities).select(
        *_POSITION_COLUMNS,
        "msg_ts",
        *entity_cols,
        "outcome",
        "fault",
        *raw_cols,
        person_no,
    )


def _suppress_erased(decoded_df: DataFrame, erased: DataFrame | None) -> DataFrame:
    """Flag valid messages of erased persons as suppressed and attach the erasure ``request_id``."""
    if erased is None:
        return decoded_df.withColumn("request_id", lit(None).cast("bigint"))
    outcome = col("outcome")
    is_suppressed = (outcome == USABLE) & col("request_id").isNotNull()
    joined_df = join_aggregate(
        decoded_df, erased.select(PERSON_NO, "request_id").dropna(), [PERSON_NO], "left"
    )
    return joined_df.withColumn(
        "outcome", when(is_suppressed, SUPPRESSED).otherwise(outcome)
    )


def _to_bronze_rows(classified_df: DataFrame, entity: Entity) -> DataFrame:
    valid_df = classified_df.where(
        (col("topic") == entity.topic) & (col("outcome") == USABLE)
    )
    entity_df = valid_df.select(*_POSITION_COLUMNS, "msg_ts", f"{entity.name}.*")
    return add_provenance(
        entity_df, col("msg_ts"), FEED_CHANNEL, deterministic_uuid(*_POSITION_COLUMNS)
    ).drop("topic", "msg_ts")


def get_rejected_messages(messages_df: DataFrame) -> DataFrame:
    """Return the rows that ``ingest_feed`` would quarantine, assuming no erasure requests."""
    return _build_rejected_messages(
        _suppress_erased(_decode_messages(messages_df, ENTITIES.values()), None),
        anyone_erased=False,
    )


def _build_rejected_messages(
    classified_df: DataFrame, anyone_erased: bool
) -> DataFrame:
    can_retain_payload = lit(not anyone_erased) | (
        col(PERSON_NO).isNotNull() & col("request_id").isNull()
    )
    payload_cols = [
        when(can_retain_payload, col(name)).alias(name)
        for name in (*_RAW_MESSAGE_COLUMNS, PERSON_NO)
    ]
    return classified_df.where(col("outcome") == BAD).select(
        *_POSITION_COLUMNS, "msg_ts", "fault", *payload_cols
    )


def _count_outcomes(classified_df: DataFrame) -> DataFrame:
    erasure_request_id = when(col("outcome") == SUPPRESSED, col("request_id")).alias(
        "request_id"
    )
    return classified_df.groupBy("topic", "outcome", erasure_request_id).agg(
        count("*").alias("n_messages")
    )


def read_ingested_rows(
    warehouse: Warehouse, entities: Collection[Entity] = ENTITIES.values()
) -> DataFrame:
    """Read the ``topic``, ``id`` and person number of the bronze rows written by ``ingest_feed``."""
    return union_all(
        warehouse.table("bronze", entity.name)
        .read()
        .where(col("msg_offset").isNotNull())
        .select(lit(entity.topic).alias("topic"), col("id").cast("string"), PERSON_NO)
        for entity in entities
    )


def get_message_counts(warehouse: Warehouse) -> DataFrame:
    """Aggregate feed metrics per topic: total messages and, by reason, those that did not reach bronze."""
    outcome_counts = [
        F.sum(when(col("outcome") == outcome, col("n_messages")).otherwise(0)).alias(
            f"n_{outcome}"
        )
        for outcome in (SKIPPED, BAD, SUPPRESSED)
    ]
    suppressed_person_count = count_distinct("request_id").alias("n_suppressed_persons")
    metrics_df = feed_metrics_table(warehouse).read()
    return metrics_df.groupBy("topic").agg(
        F.sum("n_messages").alias("n_messages"),
        *outcome_counts,
        suppressed_person_count,
    )
