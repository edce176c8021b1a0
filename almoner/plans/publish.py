"""Validate and publish individual models, rejecting any that violate their data contract."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from almoner.contract import Contract, ContractError
from almoner.operators.dedup import find_duplicate_keys
from almoner.plans.gold import FACT_COLUMNS
from almoner.plans.models import FACTS, GOLD, MODELS, Models
from almoner.session import run_in_parallel
from almoner.storage.table import StagedWrite, Table
from almoner.storage.warehouse import Warehouse


def require_columns(name: str, df: DataFrame, expected: Mapping[str, str]) -> None:
    """Raise unless ``df`` has exactly the expected column names and types. Does not trigger a Spark job."""
    actual = dict(df.dtypes)
    mismatches = [
        f"{column} is {actual.get(column, 'absent')} but should be {expected.get(column, 'absent')}"
        for column in {**expected, **actual}
        if actual.get(column) != expected.get(column)
    ]
    if mismatches:
        raise ContractError(
            f"{name} breaks its column contract: {'; '.join(mismatches)}"
        )


def require_no_personal_columns(name: str, df: DataFrame, contract: Contract) -> None:
    """Raise if any column name matches a PII column, ignoring case. Values are not inspected."""
    if pii_columns := [
        column for column in df.columns if column.lower() in contract.personal_columns
    ]:
        raise ContractError(
            f"{name} would publish personal columns: {', '.join(pii_columns)}"
        )


def require_key(name: str, df: DataFrame) -> None:
    """Raise if the model's key has duplicates, or if a single-column key contains nulls."""
    if not (key_columns := MODELS[name].key):
        return
    keys = df.select(*key_columns)
    if len(key_columns) == 1:
        # Add the null keys a second time so that the duplicate check catches even a single null.
        keys = keys.union(keys.where(isnull(key_columns[0])))
    if violation_count := find_duplicate_keys(keys, key_columns).count():
        raise ContractError(
            f"{name} has {violation_count} repeated or null values of {', '.join(key_columns)}"
        )


def model_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table that a model is published to."""
    return warehouse.table(MODELS[name].zone, name, MODELS[name].partition_by)


def stage_model(models: Models, name: str, warehouse: Warehouse) -> StagedWrite:
    """Validate a model's columns, then stage its data without publishing it."""
    df, zone = models[name], MODELS[name].zone
    if name == FACTS:
        require_columns(name, df, FACT_COLUMNS)
    if zone == "gold":
        require_no_personal_columns(name, df, models.contract)
    return model_table(warehouse, name).stage(df)


def stage_gold(models: Models, warehouse: Warehouse) -> dict[str, StagedWrite]:
    """Stage all gold tables, computing the aggregates from the staged facts."""
    staged_facts = stage_model(models, FACTS, warehouse)
    other_models = [name for name in GOLD if name != FACTS]
    writes = [
        partial(stage_model, models.using({FACTS: staged_facts.rows}), name, warehouse)
        for name in other_models
    ]
    return {
        FACTS: staged_facts,
        **dict(zip(other_models, run_in_parallel(models.spark, writes), strict=True)),
    }


def publish_table(models: Models, name: str, warehouse: Warehouse) -> DataFrame:
    """Replace a model's table if the staged rows pass key validation, and return those rows."""
    staged = stage_model(models, name, warehouse)
    try:
        require_key(name, staged.rows)
    except ContractError:
        staged.discard()
        raise
    model_table(warehouse, name).replace(staged)
    return staged.rows


def publish_view(models: Models, name: str) -> DataFrame:
    """Validate a model's key and register the model as a temporary view, without materialising it."""
    require_key(name, models[name])
    models[name].createOrReplaceTempView(name)
    return models.spark.table(name)
