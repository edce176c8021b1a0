"""Commands for personal data erasure and table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from almoner.cli.context import OUTPUT_ARG, CommandGroup, Context, argument, show
from almoner.governance import erasure
from almoner.operators.frames import create_small_df
from almoner.plans.forgetting import erase_persons
from almoner.sources.dataset import SCHEMAS

commands = CommandGroup()

_REQUESTS_ARG = argument(
    "requests", help="Parquet table with request_id, numero_individu and requested_at"
)


@commands.taking(_REQUESTS_ARG, OUTPUT_ARG)
def backlog(context: Context, requests: str, output: str | None) -> None:
    """List the persons who requested erasure and still have data in bronze."""
    show(erasure.backlog(context.models(), _read_requests(context, requests)), output)


@commands.taking(_REQUESTS_ARG)
def forget(context: Context, requests: str) -> None:
    """Apply erasure requests across the warehouse, then rebuild."""
    _erase_and_rebuild(context, _read_requests(context, requests))


@commands.taking(
    argument("person", help="number of the person"), argument("request_id", type=int)
)
def forget_one(context: Context, person: str, request_id: int) -> None:
    """Erase one person's data across the warehouse, then rebuild."""
    request = (request_id, person, context.run.at)
    _erase_and_rebuild(
        context, create_small_df(context.spark, [request], SCHEMAS["forget_requests"])
    )


@commands.taking(
    argument("zone"),
    argument("name", nargs="?", help="a table (default: all of the zone)"),
)
def compact(context: Context, zone: str, name: str | None) -> None:
    """Compact the small files created by appends."""
    for (table_zone, table_name), table in context.warehouse.tables().items():
        if table_zone == zone and name in (None, table_name):
            table.compact()


@commands.taking()
def retired(context: Context) -> None:
    """List directories no longer referenced by any table. Delete them to complete an erasure."""
    for part in context.warehouse.retired_parts():
        print(part)


def _erase_and_rebuild(context: Context, requests: DataFrame) -> None:
    result = erase_persons(
        context.warehouse, requests, context.contract, context.run, context.role
    )
    context.update_catalog()
    show(result.entries)
    if result.unexpired:
        print(
            f"{len(result.unexpired)} folders of earlier runs may still hold erased rows; 'retired' lists them"
        )


def _read_requests(context: Context, path: str) -> DataFrame:
    return context.spark.read.schema(SCHEMAS["forget_requests"]).parquet(path)
