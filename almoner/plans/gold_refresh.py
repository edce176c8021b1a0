"""Incrementally refresh gold, recomputing only rows affected by new bronze commits. The result matches a full build."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from almoner.contract import Contract
from almoner.entities import ENTITIES, PAYMENT, PERSON, PERSON_NO
from almoner.functions.dates import date_at_age
from almoner.operators.frames import union_all
from almoner.operators.joins import net_moves, semi_join, anti_join
from almoner.operators.sieve import prefilter_by_keys
from almoner.plans import gold
from almoner.plans.models import (
    CALENDAR,
    FACTS,
    GOLD,
    MODELS,
    MONTHLY_PAYMENTS,
    MONTHLY_RENT,
    PAYMENTS,
    REGISTERS,
    Models,
)
from almoner.plans.publish import model_table, stage_gold
from almoner.session import run_in_parallel
from almoner.storage.changes import get_changes_since
from almoner.storage.scratch import ScratchFolder
from almoner.storage.table import PendingVersion, commit
from almoner.storage.warehouse import Warehouse

_KEY = "pk_prestation"
_REGISTER_SOURCES = [name for name in ENTITIES if name != PAYMENT.name]


def refresh_gold(warehouse: Warehouse, contract: Contract, as_of: date) -> bool:
    """Refresh all gold tables in one commit and return whether the refresh was incremental.

    The tables record which bronze versions they reflect. A full build is required on the first run, when the
    contract changes, after another job has written to the tables, or when those bronze versions have expired.
    """
    stored_marks = model_table(warehouse, FACTS).marks()
    gold_versions = [model_table(warehouse, name).version() for name in GOLD]
    expected_marks = {
        "contract": sha256(repr(contract).encode()).hexdigest(),
        "gold": str(gold_versions),
    }
    applied_marks = (
        stored_marks if expected_marks.items() <= stored_marks.items() else {}
    )
    with ScratchFolder(warehouse.spark) as scratch:
        bronze_tables = {name: warehouse.table("bronze", name) for name in ENTITIES}
        changes = {
            name: get_changes_since(table, int(applied_marks.get(name, 0)), scratch)
            for name, table in bronze_tables.items()
        }
        target_marks = {
            name: str(change.version) for name, change in changes.items()
        } | {"as_of": as_of.isoformat()}
        if target_marks.items() <= applied_marks.items():
            return True
        models = Models(
            warehouse.spark, lambda name: changes[name].rows, contract, as_of
        ).using({}, scratch)
        changed_dfs = {name: change.touched for name, change in changes.items()}
        if is_incremental := all(df is not None for df in changed_dfs.values()):
            edits = _stage_incremental_edits(
                models,
                changed_dfs,
                date.fromisoformat(applied_marks["as_of"]),
                warehouse,
                scratch,
            )
        else:
            staged_writes = stage_gold(models, warehouse)
            edits = [
                model_table(warehouse, name).replacement(staged)
                for name, staged in staged_writes.items()
            ]
        commit(
            edits,
            expected_marks
            | target_marks
            | {"gold": str([version + 1 for version in gold_versions])},
        )
    return is_incremental


def _stage_incremental_edits(
    models: Models,
    changed_dfs: Mapping[str, DataFrame],
    last_as_of: date,
    warehouse: Warehouse,
    scratch: ScratchFolder,
) -> list[PendingVersion]:
    facts_table = model_table(warehouse, FACTS)
    affected_persons = union_all(
        [
            *(changed_dfs[name] for name in _REGISTER_SOURCES),
            _find_new_seniors(models, last_as_of),
        ]
    )
    affected_persons = scratch.materialise(
        affected_persons.select(PERSON_NO).dropna().distinct()
    )
    fact_changes = scratch.materialise(
        _compute_fact_changes(
            models,
            facts_table.read(),
            changed_dfs[PAYMENT.name],
            affected_persons,
            scratch,
        )
    )
    pending_facts = facts_table.rewrite(
        fact_changes,
        lambda df: anti_join(df, fact_changes.select(_KEY)).union(
            fact_changes.where("_sign > 0").drop("_sign")
        ),
    )

    def refresh_aggregate(
        name: str,
        changes: DataFrame,
        aggregate: Callable[[DataFrame, Contract], DataFrame],
    ) -> PendingVersion:
        group_keys = changes.select("*", gold.payment_month()).select(*MODELS[name].key)
        group_facts = semi_join(
            pending_facts.read(changes).select("*", gold.payment_month()), group_keys
        ).drop("mois")
        recomputed = aggregate(group_facts, models.contract)
        return model_table(warehouse, name).rewrite(
            group_keys, lambda df: anti_join(df, group_keys).union(recomputed)
        )

    writes = [
        partial(
            refresh_aggregate, MONTHLY_PAYMENTS, fact_changes, gold.monthly_payments
        ),
        partial(
            refresh_aggregate,
            MONTHLY_RENT,
            fact_changes.where(gold.is_household_rent(models.contract)),
            gold.monthly_rent,
        ),
        partial(model_table(warehouse, CALENDAR).replacement, models[CALENDAR]),
    ]
    return [pending_facts, *run_in_parallel(models.spark, writes)]


def _find_new_seniors(models: Models, last_as_of: date) -> DataFrame:
    """Return persons who reached the senior age between the two as-of dates. No other flag changes with time alone."""
    start_date, end_date = sorted([last_as_of, models.as_of])
    senior_date = date_at_age(col("date_naissance"), models.contract.senior_age)
    return models[PERSON.name].where(
        lit(start_date < end_date) & senior_date.between(lit(start_date), lit(end_date))
    )


def _compute_fact_changes(
    models: Models,
    facts: DataFrame,
    changed_payments: DataFrame,
    affected_persons: DataFrame,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the fact rows to delete and insert for ``changed_payments`` and all payments to ``affected_persons``.

    Bronze and the facts are filtered by these keys at scan time, so only matching rows are sorted and evaluated.
    """
    payment_versions = scratch.materialise(
        semi_join(models[PAYMENT.name], changed_payments.select("id"))
    )
    # The source version of every stored fact is either still in bronze or among the removed rows.
    fact_keys = payment_versions.union(changed_payments).select(gold.fact_key())
    facts_to_recompute = scratch.materialise(
        anti_join(semi_join(facts, affected_persons), fact_keys)
    )
    latest_payments = models.using({PAYMENT.name: payment_versions})[
        PAYMENTS
    ].withColumn(_KEY, gold.fact_key())
    common_columns = [
        name for name in gold.FACT_COLUMNS if name in latest_payments.columns
    ]
    payments = (
        latest_payments.select(*common_columns)
        .union(facts_to_recompute.select(*common_columns))
        .withColumn("id", col(_KEY))
    )

    payees = payment_versions.select(PERSON_NO).union(
        facts_to_recompute.select(PERSON_NO)
    )
    registers = {
        name: prefilter_by_keys(models[name], payees.dropna())
        for name in _REGISTER_SOURCES
    }
    evaluated = models.using({**registers, PAYMENT.name: payees}).judge(
        payments, *REGISTERS
    )
    return net_moves(
        semi_join(facts, fact_keys).union(facts_to_recompute),
        gold.build_facts(evaluated, col(_KEY)),
    )
