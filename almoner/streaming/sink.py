"""Write a stream to warehouse tables exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from almoner.operators.upserts import MergeRule
from almoner.storage.manifests import Marks
from almoner.storage.partitions import by_key_range
from almoner.storage.table import Table
from almoner.storage.warehouse import Warehouse


def create_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame, Marks], None],
) -> DataStreamWriter:
    """Create a checkpointed writer that passes each micro-batch and its idempotency marks to ``batch_handler``.

    On restart, Spark replays the unfinished batch. Tables that have already committed its marks skip the write.
    The marks include the query ID, so a new checkpoint starts a new sequence.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch, {f"stream/{name}": f"{query_id}/{batch_id}"})

    return stream.writeStream.option(
        "checkpointLocation", warehouse.checkpoint(name)
    ).foreachBatch(process_batch)


def get_stream_table(
    warehouse: Warehouse, name: str, partition_by: str | None = None
) -> Table:
    """Return the target table of the named stream."""
    return warehouse.table("live", name, partition_by)


def upsert_stream(
    stream: DataFrame, warehouse: Warehouse, name: str, rule: MergeRule, key: str
) -> DataStreamWriter:
    """Upsert a stream, keeping the row selected by ``rule`` for each key regardless of arrival order.

    The table is range-partitioned on the ``key`` column, and each batch reads and rewrites only the affected
    partitions. No watermark is needed, so late rows are always processed.
    """
    table = get_stream_table(warehouse, name, by_key_range(key))
    return create_batch_writer(
        stream,
        warehouse,
        name,
        lambda batch, marks: table.upsert(rule.survivors(batch), rule, marks),
    )


def upsert_aggregate(
    aggregate: DataFrame, warehouse: Warehouse, name: str, keys: list[str]
) -> DataStreamWriter:
    """Materialize a streaming aggregation by upserting the groups updated in each batch.

    A replayed batch is rewritten with the same values, because Spark only saves its state if the batch is evaluated.
    """
    table = get_stream_table(warehouse, name)
    rule = MergeRule(keys)
    writer = create_batch_writer(
        aggregate, warehouse, name, lambda updates, _marks: table.upsert(updates, rule)
    )
    return writer.outputMode("update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all new data since the last checkpoint, then stop. Use ``writer.start()`` to run continuously."""
    writer.trigger(availableNow=True).start().awaitTermination()
