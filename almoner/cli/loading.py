"""Commands for batch ingestion into bronze and for rolling back bad batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from almoner.cli.context import (
    OUTPUT_ARG,
    TABLE_ARG,
    TABLES_ARG,
    CommandGroup,
    Context,
    argument,
    show,
)
from almoner.entities import ENTITIES
from almoner.governance.erasure import without_erased
from almoner.plans import batches
from almoner.quality.gate import QualityGateError
from almoner.sources.batch_load import (
    load_increment,
    read_source,
    find_unloaded_changes,
)
from almoner.sources.csv_exports import load_exports, read_export_files

commands = CommandGroup()

_SOURCE_ARGS = (
    argument(
        "source",
        help="Parquet path, or JDBC URL of a database that has the table in its schema src",
    ),
    argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="for Spark's reader",
    ),
)
_RECENT_ONLY_ARG = argument(
    "--recent-only", action="store_true", help="the source drops its old rows"
)


@commands.taking(argument("folder"), TABLES_ARG)
def load_csv(context: Context, folder: str, tables: Sequence[str]) -> None:
    """Overwrite bronze tables with the CSV exports in a directory."""
    exports = [
        read_export_files(context.spark, folder, ENTITIES[name]) for name in tables
    ]
    if missing := [export.entity.name for export in exports if export.files.isEmpty()]:
        raise QualityGateError(
            f"{folder} has no export of {', '.join(missing)}; choose what to replace with --tables"
        )
    show(load_exports(exports, context.warehouse))


@commands.taking(
    TABLE_ARG,
    *_SOURCE_ARGS,
    argument("--cursor", default="id", help="column that grows with every new row"),
)
def ingest(
    context: Context, table: str, source: str, option: list, cursor: str
) -> None:
    """Append new rows from a source table to bronze."""
    source_df = _read_source_without_erased(context, table, source, dict(option))
    load_increment(
        source_df, context.warehouse.table("bronze", table), cursor, context.run.at
    )


@commands.taking(TABLE_ARG, *_SOURCE_ARGS, _RECENT_ONLY_ARG, OUTPUT_ARG)
def compare_source(
    context: Context,
    table: str,
    source: str,
    option: list,
    recent_only: bool,
    output: str | None,
) -> None:
    """List source rows that are missing or stale in bronze."""
    source_df = _read_source_without_erased(context, table, source, dict(option))
    show(
        find_unloaded_changes(
            source_df, context.warehouse.bronze(table), ENTITIES[table], not recent_only
        ),
        output,
    )


@commands.taking(TABLE_ARG, argument("day", type=date.fromisoformat))
def roll_back(context: Context, table: str, day: date) -> None:
    """Roll back the batches loaded into a bronze table on a given day, retaining them for replay."""
    rollback_table = batches.rollback_table(context.warehouse, ENTITIES[table])
    batches.roll_back(
        context.warehouse.table("bronze", table), rollback_table, batches.loaded_on(day)
    )


@commands.taking(TABLE_ARG)
def replay(context: Context, table: str) -> None:
    """Replay rolled-back batches into a bronze table."""
    batches.replay(
        context.warehouse.table("bronze", table),
        batches.rollback_table(context.warehouse, ENTITIES[table]),
    )


def _read_source_without_erased(
    context: Context, table: str, source: str, options: Mapping[str, str]
) -> DataFrame:
    return without_erased(
        read_source(context.spark, source, ENTITIES[table], options), context.warehouse
    )
