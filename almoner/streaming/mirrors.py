"""Tables maintained from the CDC feed: current payments, deduplicated events, source mirrors and permit history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from almoner.entities import PAYMENT, PERMIT, PERSON_NO, Entity
from almoner.operators.dedup import earliest_by_key
from almoner.operators.frames import cached
from almoner.operators.history import mark_version_boundaries
from almoner.operators.joins import semi_join
from almoner.operators.ordering import OrderedGroups
from almoner.operators.upserts import MergeRule
from almoner.plans.permit_history import TRACKED_COLUMNS
from almoner.sources.change_feed import (
    MESSAGE_ORDER,
    USABLE,
    decode_changes,
    extract_valid_rows,
    with_person_number,
)
from almoner.storage.manifests import Marks
from almoner.storage.partitions import by_key_range
from almoner.storage.scratch import ScratchFolder
from almoner.storage.table import Table
from almoner.storage.warehouse import Warehouse
from almoner.streaming.sink import create_batch_writer, get_stream_table, upsert_stream

_PAYMENTS = "current_payments"
_EVENTS = "distinct_events"
_PERMIT_CHANGES = "permit_changes"


def upsert_payments(
    messages: DataFrame, warehouse: Warehouse, initial_df: DataFrame
) -> DataStreamWriter:
    """Upsert the latest valid message for each payment, seeding the table from ``initial_df`` on the first run."""
    table = get_stream_table(warehouse, _PAYMENTS, by_key_range("id"))
    if not table.exists():
        table.replace(
            initial_df.select(
                *PAYMENT.columns, "_ingested_at", lit(False).alias("from_stream")
            )
        )
    changes = extract_valid_rows(messages, PAYMENT).select(
        *PAYMENT.columns,
        col("msg_ts").alias("_ingested_at"),
        lit(True).alias("from_stream"),
        "msg_partition",
        "msg_offset",
    )
    merge_rule = MergeRule(
        ["id"], ["from_stream", "_ingested_at", "msg_partition", "msg_offset"]
    )
    return upsert_stream(changes, warehouse, _PAYMENTS, merge_rule, "id")


def read_current_payments(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by ``upsert_payments``."""
    return (
        get_stream_table(warehouse, _PAYMENTS)
        .read()
        .drop("msg_partition", "msg_offset")
    )


def deduplicate_events(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate events, keeping the first delivery no matter how late a duplicate arrives.

    Each event is stored with its person number so that erasure requests can locate it.
    """
    merge_rule = MergeRule(
        ["topic", "msg_key", "msg_value"], MESSAGE_ORDER, keep_earliest=True
    )
    events = with_person_number(messages.dropna(subset=["msg_value"]))
    return upsert_stream(events, warehouse, _EVENTS, merge_rule, "msg_key")


def get_event_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``deduplicate_events``."""
    return get_stream_table(warehouse, _EVENTS)


def read_distinct_events(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated messages, without the person number column."""
    return get_event_table(warehouse).read().drop(PERSON_NO)


def mirror_source_table(
    messages: DataFrame, warehouse: Warehouse, entity: Entity
) -> DataStreamWriter:
    """Mirror a source table, including deletes, in log sequence number (LSN) order.

    Deletes are stored as tombstones so that a late or replayed older change cannot restore a deleted row.
    """
    is_delete = col("deleted_id").isNotNull()
    changes = (
        decode_changes(messages, entity)
        .where(col("lsn").isNotNull() & (is_delete | (col("outcome") == USABLE)))
        .withColumn("row", col("row").withField("id", coalesce("row.id", "deleted_id")))
        .select("row.*", "lsn", *MESSAGE_ORDER, is_delete.alias("is_deleted"))
    )
    merge_rule = MergeRule(["id"], ["lsn", *MESSAGE_ORDER])
    return upsert_stream(changes, warehouse, f"mirror_{entity.name}", merge_rule, "id")


def read_mirrored_rows(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read the non-deleted rows written by ``mirror_source_table``, each with the LSN of its latest change."""
    changes = get_stream_table(warehouse, f"mirror_{entity.name}").read()
    return changes.where(~col("is_deleted")).select(*entity.columns, "lsn")


def track_permit_history(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain SCD Type 2 permit history from every change, including those between snapshots.

    Changes that do not start a version are also stored, because a late-arriving earlier change can turn them into
    version boundaries. Each micro-batch recomputes versions only for the permits it contains.
    """
    table = get_stream_table(warehouse, _PERMIT_CHANGES, by_key_range("id"))
    change_key = ["id", "lsn"]

    def merge_batch(batch: DataFrame, marks: Marks) -> None:
        with cached(batch), ScratchFolder(warehouse.spark) as scratch:
            ids = batch.select("id")
            combined = (
                batch.union(semi_join(table.read(ids), ids).select(*batch.columns))
                if table.exists()
                else batch
            )
            ordered = OrderedGroups.of(
                earliest_by_key(combined, change_key, MESSAGE_ORDER),
                ["id"],
                ["lsn"],
                scratch,
            )
            table.upsert(
                mark_version_boundaries(ordered, TRACKED_COLUMNS),
                MergeRule(change_key),
                marks,
            )

    changes = extract_valid_rows(messages, PERMIT).dropna(subset=["lsn", "changed_at"])
    return create_batch_writer(
        changes.withColumnRenamed("changed_at", "valid_from"),
        warehouse,
        _PERMIT_CHANGES,
        merge_batch,
    )


def read_permit_history(warehouse: Warehouse) -> DataFrame:
    """Read the permit versions maintained by ``track_permit_history``."""
    key_column, *value_columns = PERMIT.columns
    changes = get_stream_table(warehouse, _PERMIT_CHANGES).read()
    return changes.where("opens_version").select(
        key_column, "lsn", *value_columns, "valid_from", "valid_to"
    )
