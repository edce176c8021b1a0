"""Raise alerts as payments arrive, hours ahead of the next batch build."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from almoner.contract import Contract
from almoner.entities import MEMBERSHIP, PAYMENT, PERMIT, PERSON, PERSON_NO
from almoner.operators.frames import cached, label_matches
from almoner.operators.upserts import MergeRule
from almoner.plans.gold import RegisterLookups
from almoner.plans.models import REGISTERS, Models
from almoner.plans.monthly_totals import GROUP_KEYS, MonthlyTotals
from almoner.plans.silver import payment_flags
from almoner.quality.suites import rules
from almoner.sources.change_feed import extract_valid_rows
from almoner.storage.manifests import Marks
from almoner.storage.scratch import ScratchFolder
from almoner.storage.table import PendingVersion
from almoner.storage.warehouse import Warehouse
from almoner.streaming.sink import create_batch_writer, get_stream_table

_PAYMENT_ALERTS = "payment_alerts"
_CAP_ALERTS = "monthly_cap"
_ALERT_COLUMNS = (
    "msg_partition",
    "msg_offset",
    "regle",
    "id",
    PERSON_NO,
    "montant_prestation",
)


def watch_payments(
    messages_df: DataFrame, warehouse: Warehouse, models: Models
) -> DataStreamWriter:
    """Validate each payment change against the batch build's rules and write one alert per violation.

    The registers are merged into one materialised timeline, which is rebuilt only after a commit to their
    bronze tables. Otherwise each micro-batch needs only a single join.
    """
    checks = rules(
        models.contract, ["RG_10", "RG_14", "RG_15", "RG_18", "RG_26", "RG_27"]
    )
    violation_conditions = {check.rule: check.finds for check in checks} | {
        "RG_23": ~col("is_payee_known")
    }
    alerts_table = get_stream_table(warehouse, _PAYMENT_ALERTS)
    register_cache = _RegisterCache(models, warehouse)

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        with cached(batch_df):
            enriched_df = register_cache.standing().judge(
                batch_df, models.using({PAYMENT.name: batch_df}).payee_spread
            )
            alerts_table.append(
                label_matches(enriched_df, violation_conditions, "regle").select(
                    *_ALERT_COLUMNS
                ),
                marks,
            )

    changes_df = (
        extract_valid_rows(messages_df, PAYMENT)
        .drop("lsn", "changed_at")
        .withColumns(payment_flags(models.contract))
    )
    return create_batch_writer(changes_df, warehouse, _PAYMENT_ALERTS, process_batch)


class _RegisterCache:
    """Caches the person, membership and permit lookups, refreshing them when any of those tables changes."""

    def __init__(self, models: Models, warehouse: Warehouse) -> None:
        self._models = models
        self._tables = [
            warehouse.table("bronze", entity.name)
            for entity in (PERSON, MEMBERSHIP, PERMIT)
        ]
        self._scratch = ScratchFolder(models.spark)
        self._versions = None

    def standing(self) -> RegisterLookups:
        versions = [table.version() for table in self._tables]
        if versions != self._versions:
            self._scratch.close()
            self._scratch, self._versions = ScratchFolder(self._models.spark), versions
            register_dfs = {
                table.name: self._models.bronze(table.name) for table in self._tables
            }
            self._models = self._models.using(register_dfs, self._scratch)
        return self._models.standing(*REGISTERS)


def read_payment_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the alerts raised by ``watch_payments``."""
    return get_stream_table(warehouse, _PAYMENT_ALERTS).read()


def watch_monthly_cap(
    payments_df: DataFrame, warehouse: Warehouse, contract: Contract
) -> DataStreamWriter:
    """Monitor a bronze payment stream, alerting on totals above the monthly cap and clearing alerts once within it."""
    totals = MonthlyTotals(warehouse, _CAP_ALERTS)
    alerts_table = get_stream_table(warehouse, _CAP_ALERTS, "mois")

    def update_alerts(changed_df: DataFrame) -> PendingVersion:
        totals_df = changed_df.select(*GROUP_KEYS, "total_mensuel", "nb_versements")
        exceeds_cap = col("total_mensuel") > contract.monthly_cap
        if not alerts_table.exists():
            return alerts_table.replacement(totals_df.where(exceeds_cap))
        return alerts_table.rewrite(
            totals_df,
            lambda existing_df: MergeRule(GROUP_KEYS)
            .merge(existing_df, totals_df)
            .where(exceeds_cap),
        )

    return create_batch_writer(
        payments_df,
        warehouse,
        _CAP_ALERTS,
        partial(totals.apply, follower=update_alerts),
    )


def read_active_cap_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the active alerts raised by ``watch_monthly_cap``."""
    return get_stream_table(warehouse, _CAP_ALERTS).read()
