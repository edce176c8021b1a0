"""Shared CLI context and helpers for registering commands."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from almoner.contract import Contract
from almoner.entities import ENTITIES
from almoner.plans.documentation import register_gold, register_silver
from almoner.plans.models import Models
from almoner.runs import Run
from almoner.storage.warehouse import Warehouse

MAX_DISPLAY_ROWS = 60

Argument = tuple[str, dict]


@dataclass(frozen=True)
class Context:
    """Options shared by all commands."""

    warehouse: Warehouse
    contract: Contract
    role: str
    run: Run
    database: str | None

    @property
    def spark(self) -> SparkSession:
        """The warehouse's Spark session."""
        return self.warehouse.spark

    def models(self) -> Models:
        """Return the models derived from the current bronze tables."""
        return Models(
            self.spark,
            self.warehouse.bronze,
            self.contract,
            self.run.at.date(),
            self.role,
        )

    def published(self) -> Models:
        """Return the models, reading from published tables where they exist."""
        return self.models().published_in(self.warehouse)

    def update_catalog(self) -> None:
        """Register the current gold tables and silver views in the catalog, if a database is configured."""
        if self.database:
            register_gold(self.warehouse, self.contract, self.database)
            masked_models = replace(self, role=self.contract.default_role).models()
            register_silver(
                masked_models,
                self.warehouse,
                f"{self.database}_silver",
                f"{self.database}_bronze",
            )


class CommandGroup:
    """A group of commands. Each is a function that takes a ``Context``; its docstring is used as help text."""

    def __init__(self) -> None:
        self._declared: dict[Callable, Sequence[Argument]] = {}

    def taking(self, *arguments: Argument) -> Callable[[Callable], Callable]:
        """Register the decorated function as a command with the given arguments."""

        def register(handler: Callable) -> Callable:
            self._declared[handler] = arguments
            return handler

        return register

    def add_to(self, subparsers) -> None:
        """Add a subparser for each command."""
        for handler, arguments in self._declared.items():
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(action=handler)
            for flag, kwargs in arguments:
                parser.add_argument(flag, **kwargs)


def argument(flag: str, **kwargs: object) -> Argument:
    """Define a command argument using the parameters of ``ArgumentParser.add_argument``."""
    return flag, kwargs


def show(df: DataFrame, output: str | None = None) -> None:
    """Print the first rows, or write all rows as Parquet if ``output`` is set. That directory must not exist."""
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


TABLE_ARG = argument("table", choices=list(ENTITIES))
TABLES_ARG = argument(
    "--tables", nargs="+", choices=list(ENTITIES), default=list(ENTITIES)
)
OUTPUT_ARG = argument(
    "--output",
    help="new folder for the whole result as Parquet (default: print its first rows)",
)
