"""Manage a persistent warehouse from the command line. Quality gate and contract errors exit with status 1."""

from __future__ import annotations

import sys
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from almoner.cli import building, loading, reporting, upkeep, watching
from almoner.cli.context import Context
from almoner.contract import Contract, ContractError
from almoner.quality.gate import QualityGateError
from almoner.runs import Mode, Run, utc_now
from almoner.session import get_session
from almoner.storage.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    run = Run(
        options.pop("command"), options.pop("at") or utc_now(), options.pop("mode")
    )
    try:
        contract = Contract.load(options.pop("contract"))
        warehouse = Warehouse(spark or get_session(), options.pop("warehouse"))
        role = options.pop("role") or contract.default_role
        context = Context(warehouse, contract, role, run, options.pop("database"))
        options.pop("action")(context, **options)
    except (QualityGateError, ContractError) as error:
        print(f"almoner: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="almoner", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument(
        "--contract",
        help="TOML file that overrides entries of the default data contract",
    )
    parser.add_argument(
        "--role", help="role of the caller; decides whether personal data is masked"
    )
    parser.add_argument(
        "--at", type=datetime.fromisoformat, help="UTC time of the run (default: now)"
    )
    parser.add_argument(
        "--mode",
        type=Mode,
        choices=list(Mode),
        default=Mode.WARN,
        help="what a broken rule does",
    )
    parser.add_argument(
        "--database",
        help="catalog database for gold; NAME_silver and NAME_bronze get those zones",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (loading, building, watching, reporting, upkeep):
        module.commands.add_to(subparsers)
    return parser
