"""Monthly totals per payee, maintained incrementally from bronze."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from almoner.entities import INGESTION_ORDER, PERSON_NO
from almoner.functions.money import to_cents, to_francs
from almoner.functions.values import lookup
from almoner.operators.joins import diff_tables, semi_join, anti_join
from almoner.operators.upserts import MergeRule
from almoner.plans.gold import payment_month
from almoner.session import run_in_parallel
from almoner.storage.changes import get_changes_since
from almoner.storage.manifests import Marks
from almoner.storage.partitions import by_key_range
from almoner.storage.scratch import ScratchFolder
from almoner.storage.table import PendingVersion, Table, commit
from almoner.storage.warehouse import Warehouse

GROUP_KEYS = (PERSON_NO, "mois")

# Receives the new totals of the affected groups, including now-empty ones, and returns an edit to commit with them.
DownstreamHook = Callable[[DataFrame], PendingVersion]

_LATEST_DELIVERY = MergeRule(["id"], INGESTION_ORDER)
_SUM_COLUMNS = ("nb_versements", "n_amounts", "cents")


class MonthlyTotals:
    """Maintains two tables that are committed together: the current version of each payment, and their totals.

    A newer version retracts the one it supersedes, even if the payee or month changed. An incremental update
    reads and rewrites only the affected payment id ranges and months.
    """

    def __init__(self, warehouse: Warehouse, name: str = "monthly") -> None:
        self._spark = warehouse.spark
        self._payments = warehouse.table(
            "live", f"{name}_payments", by_key_range("id"), log=name
        )
        self._totals = warehouse.table("live", f"{name}_totals", "mois", log=name)

    def read(self) -> DataFrame:
        """Return ``nb_versements`` and ``total_mensuel`` for every group that has payments."""
        return _select_totals(self._totals.read())

    def catch_up(self, bronze: Table) -> None:
        """Apply all unprocessed commits of the bronze payments table, including inserts and deletes."""
        with ScratchFolder(self._spark) as scratch:
            changes = get_changes_since(
                bronze, int(self._totals.marks().get("bronze", 0)), scratch
            )
            marks = {"bronze": str(changes.version)}
            if changes.touched is None:
                self._start_from(changes.rows, marks, None)
            else:
                updates, retracted_ids = changes.to_merge("id")
                self.apply(updates, marks, retracted_ids)

    def apply(
        self,
        updates: DataFrame,
        marks: Marks,
        retracted_ids: DataFrame | None = None,
        follower: DownstreamHook | None = None,
    ) -> None:
        """Upsert bronze rows once per ``marks``. Rows may arrive in any order; duplicates and stale versions are ignored.

        The stored versions of ``retracted_ids`` are retracted even if no update supersedes them.
        """
        if not self._totals.exists():
            self._start_from(updates, marks, follower)
        elif not self._totals.has(marks):
            self._merge(updates, marks, retracted_ids, follower)

    def _merge(
        self,
        updates: DataFrame,
        marks: Marks,
        retracted_ids: DataFrame | None,
        follower: DownstreamHook | None,
    ) -> None:
        with ScratchFolder(self._spark) as scratch:
            changes = scratch.materialise(
                self._moves(
                    scratch.materialise(_get_latest_payments(updates)), retracted_ids
                )
            )
            deltas = _to_signed_deltas(changes)
            groups = changes.select(*GROUP_KEYS)
            sums = scratch.materialise(
                _sum_deltas(
                    deltas.unionByName(semi_join(self._totals.read(groups), groups))
                )
            )

            def upsert_payments(existing: DataFrame) -> DataFrame:
                return anti_join(existing, changes.select("id")).union(
                    changes.where("sign > 0").drop("sign")
                )

            def upsert_totals(existing: DataFrame) -> DataFrame:
                return (
                    MergeRule(GROUP_KEYS)
                    .merge(existing, sums)
                    .where("nb_versements > 0")
                )

            writes = [
                lambda: self._payments.rewrite(changes, upsert_payments),
                lambda: self._totals.rewrite(sums, upsert_totals),
            ]
            _commit_totals(run_in_parallel(self._spark, writes), sums, marks, follower)

    def _start_from(
        self, bronze_payments: DataFrame, marks: Marks, follower: DownstreamHook | None
    ) -> None:
        payments = self._payments.replacement(_get_latest_payments(bronze_payments))
        totals = self._totals.replacement(
            _sum_deltas(_to_signed_deltas(payments.read().withColumn("sign", lit(1))))
        )
        _commit_totals([payments, totals], totals.read(), marks, follower)

    def _moves(
        self, latest_updates: DataFrame, retracted_ids: DataFrame | None
    ) -> DataFrame:
        """Return the changelog of the affected payments: current versions with ``sign`` 1 and stored ones with -1."""
        ids = (
            latest_updates.select("id")
            if retracted_ids is None
            else latest_updates.select("id").union(retracted_ids)
        )
        existing = semi_join(self._payments.read(ids), ids)
        candidates = (
            existing if retracted_ids is None else anti_join(existing, retracted_ids)
        )
        current = _LATEST_DELIVERY.survivors(candidates.union(latest_updates))
        return current.withColumn("sign", lit(1)).union(
            existing.withColumn("sign", lit(-1))
        )


def _commit_totals(
    edits: list[PendingVersion],
    sums: DataFrame,
    marks: Marks,
    follower: DownstreamHook | None,
) -> None:
    commit([*edits, follower(_select_totals(sums))] if follower else edits, marks)


def _get_latest_payments(bronze_payments: DataFrame) -> DataFrame:
    projected = bronze_payments.select(
        "id", *INGESTION_ORDER, PERSON_NO, payment_month(), "montant_prestation"
    )
    return _LATEST_DELIVERY.survivors(projected)


def _to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Return each payment's delta for its group. Non-null amounts are counted so that an all-null total is null, not 0."""
    sign = col("sign")
    amount = col("montant_prestation")
    measures = lit(1), amount.isNotNull().cast("int"), zeroifnull(to_cents(amount))
    return changes.select(
        *GROUP_KEYS,
        *[
            (measure * sign).alias(name)
            for name, measure in zip(_SUM_COLUMNS, measures, strict=True)
        ],
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*GROUP_KEYS).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def _select_totals(sums: DataFrame) -> DataFrame:
    amount = when(col("n_amounts") > 0, to_francs(col("cents")))
    return sums.select(*GROUP_KEYS, "nb_versements", amount.alias("total_mensuel"))


def find_changed_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the groups that differ between two snapshots of the totals, with their values from ``after``."""
    old, new = (
        totals.withColumn("group", struct(*GROUP_KEYS)) for totals in (before, after)
    )
    change_labels = {"added": "inserted", "changed": "updated", "removed": "deleted"}
    return diff_tables(old, new, "group", ["nb_versements", "total_mensuel"]).select(
        "group.*",
        lookup(col("change_kind"), change_labels).alias("change_kind"),
        zeroifnull("new.nb_versements").alias("nb_versements"),
        "new.total_mensuel",
    )
