"""Process right-to-erasure requests, from logging them to deleting the data files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from almoner.contract import Contract
from almoner.governance.erasure import forget
from almoner.plans.build import build
from almoner.plans.models import Models
from almoner.runs import Run
from almoner.storage.warehouse import Warehouse


@dataclass(frozen=True)
class ErasureResult:
    """The run's ``entries`` in the erasure log, and the superseded directories of earlier runs that are still on disk."""

    entries: DataFrame
    unexpired: list[str]


def erase_persons(
    warehouse: Warehouse,
    requests_df: DataFrame,
    contract: Contract,
    run: Run,
    role: str | None = None,
) -> ErasureResult:
    """Purge the persons from every table, rebuild the models, and expire the old versions that this run wrote.

    Every step is idempotent, so a rerun completes an interrupted erasure.
    """
    log_entries_df = forget(warehouse, requests_df, run)
    build(
        Models(warehouse.spark, warehouse.bronze, contract, run.at.date(), role),
        warehouse,
        run,
    )
    return ErasureResult(log_entries_df, warehouse.expire())
