"""End-to-end pipeline: ingest the batch load and the change feed into bronze, then build all models."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from almoner.contract import Contract
from almoner.entities import ENTITIES, TIE_BREAK
from almoner.governance.erasure import erased_persons, without_erased
from almoner.plans.build import build
from almoner.plans.models import Models
from almoner.runs import Run
from almoner.session import run_in_parallel
from almoner.sources.batch_load import load_increment
from almoner.storage.warehouse import Warehouse
from almoner.streaming.ingest import ingest_feed
from almoner.streaming.sink import run_available_now

_FROM_SOURCE = "_from_source"


def load_and_build(
    sources: Mapping[str, DataFrame],
    messages_df: DataFrame,
    warehouse: Warehouse,
    contract: Contract,
    as_of: date,
    run: Run,
) -> Models:
    """Append new rows from ``sources`` and ``messages_df`` to bronze, then rebuild and return the models.

    Each channel resumes from its own checkpoint, so neither their order nor a restart changes the result.
    """

    def load_source(name: str) -> None:
        source_df = without_erased(sources[name], warehouse).withColumn(
            _FROM_SOURCE, lit(True)
        )
        load_increment(source_df, warehouse.table("bronze", name), "id", run.at)

    run_in_parallel(warehouse.spark, [partial(load_source, name) for name in sources])
    run_available_now(
        ingest_feed(messages_df, warehouse, erased=partial(erased_persons, warehouse))
    )
    models = Models(
        warehouse.spark,
        partial(_read_with_channel_precedence, warehouse),
        contract,
        as_of,
    )
    build(models, warehouse, run)
    return models.published_in(warehouse)


def _read_with_channel_precedence(warehouse: Warehouse, name: str) -> DataFrame:
    """Read bronze with a tie-breaker for equal ingestion times: latest message, then batch-loaded row, then pre-existing row."""
    bronze_df = warehouse.table("bronze", name).read()
    precedence_cols = [
        column
        for column in ("msg_partition", "msg_offset", _FROM_SOURCE)
        if column in bronze_df.columns
    ]
    return bronze_df.select(
        *ENTITIES[name].bronze_columns,
        struct(lit(0), *precedence_cols).alias(TIE_BREAK),
    )
