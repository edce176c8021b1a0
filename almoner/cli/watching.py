"""Commands for running streaming queries on the change feed, either until caught up or indefinitely."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from almoner.cli.context import TABLES_ARG, CommandGroup, Context, argument
from almoner.entities import ENTITIES, MEMBERSHIP
from almoner.governance.erasure import erased_persons, messages_without_erased
from almoner.plans.models import PAYMENTS
from almoner.sources.change_feed import read_kafka, read_message_files
from almoner.streaming import alerts, mirrors, monitors
from almoner.streaming.ingest import ingest_feed
from almoner.streaming.sink import run_available_now

commands = CommandGroup()

STREAMS: dict[str, Callable[[DataFrame, Context], DataStreamWriter]] = {
    "current-payments": lambda feed_df, ctx: mirrors.upsert_payments(
        feed_df, ctx.warehouse, ctx.models()[PAYMENTS]
    ),
    "membership-mirror": lambda feed_df, ctx: mirrors.mirror_source_table(
        feed_df, ctx.warehouse, MEMBERSHIP
    ),
    "permit-versions": lambda feed_df, ctx: mirrors.track_permit_history(
        feed_df, ctx.warehouse
    ),
    "payment-alerts": lambda feed_df, ctx: alerts.watch_payments(
        feed_df, ctx.warehouse, ctx.models()
    ),
    "feed-silences": lambda feed_df, ctx: monitors.monitor_activity(
        feed_df, ctx.warehouse
    ),
    "feed-fields": lambda feed_df, ctx: monitors.monitor_fields(feed_df, ctx.warehouse),
    "feed-lag": lambda feed_df, ctx: monitors.monitor_lag(
        feed_df, ctx.warehouse, ctx.contract
    ),
}

_FEED_ARGS = (
    argument(
        "source",
        help="folder of messages as Parquet files, or the bootstrap servers with --kafka",
    ),
    argument(
        "--kafka",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="read Kafka topics, which may have a prefix",
    ),
    argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running at this pace (default: stop once caught up)",
    ),
)


@commands.taking(*_FEED_ARGS, TABLES_ARG)
def consume(
    context: Context,
    source: str,
    kafka: str | None,
    every: int | None,
    tables: Sequence[str],
) -> None:
    """Append the change feed to bronze, filtering out erased persons."""
    warehouse = context.warehouse
    entities = [ENTITIES[name] for name in tables]
    feed_df = _read_messages(context.spark, source, kafka)
    _start(
        ingest_feed(feed_df, warehouse, entities, partial(erased_persons, warehouse)),
        every,
    )


@commands.taking(argument("name", choices=list(STREAMS)), *_FEED_ARGS)
def watch(
    context: Context, name: str, source: str, kafka: str | None, every: int | None
) -> None:
    """Keep a live table up to date from the change feed. Query it with the report of the same name."""
    feed_df = messages_without_erased(
        _read_messages(context.spark, source, kafka), context.warehouse
    )
    _start(STREAMS[name](feed_df, context), every)


def _read_messages(
    spark: SparkSession, source: str, topic_prefix: str | None
) -> DataFrame:
    if topic_prefix is None:
        return read_message_files(spark, source)
    return read_kafka(spark, source, ENTITIES.values(), topic_prefix)


def _start(writer: DataStreamWriter, every: int | None) -> None:
    if every:
        writer.trigger(processingTime=f"{every} seconds").start().awaitTermination()
    else:
        run_available_now(writer)
