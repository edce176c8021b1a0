"""Definitions of the nine warehouse models and the registry that jobs use to access them."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner.contract import Contract
from almoner.entities import (
    ENTITIES,
    HOUSEHOLD_NO,
    MEMBERSHIP,
    PAYMENT,
    PERMIT,
    PERSON,
    PERSON_NO,
    Entity,
)
from almoner.operators.salting import KeySalter
from almoner.operators.timeline import SkewConfig
from almoner.plans import gold, silver
from almoner.session import run_in_parallel
from almoner.storage.partitions import by_month
from almoner.storage.scratch import ScratchFolder
from almoner.storage.warehouse import Warehouse

PERSONS = "stg_individu"
MEMBERSHIPS = "stg_dossier"
PERMITS = "stg_permis"
PAYMENTS = "stg_prestation"
COVERAGE = "stg_couverture_unifiee"
FACTS = "fct_prestations"
MONTHLY_PAYMENTS = "agg_prestations_mensuelles"
MONTHLY_RENT = "agg_loyers_dossier_mensuel"
CALENDAR = "dim_calendrier"

REGISTERS = (PERSONS, MEMBERSHIPS, PERMITS)
GOLD = (FACTS, MONTHLY_PAYMENTS, MONTHLY_RENT, CALENDAR)

# Not a model: the key for supplying precomputed payee aggregates that several rules share.
PAYEE_TALLIES = "payee_tallies"

_PAYEE_SKEW_CONFIG = "payee spread"


class Models:
    """Registry of bronze tables and models by name, for one contract, as-of date and role.

    ``models[name]`` is a DataFrame computed from bronze, unless a materialised copy was supplied
    through ``using`` or ``published_in``. The same reports and tests work in both cases.
    """

    def __init__(
        self,
        spark: SparkSession,
        bronze: Callable[[str], DataFrame],
        contract: Contract,
        as_of: date,
        role: str | None = None,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.bronze = bronze
        self.contract = contract
        self.as_of = as_of
        self.role = role or contract.default_role
        self._stored = dict(overrides or {})
        self._frames = dict(self._stored)
        self._scratch: ScratchFolder | None = None
        self._prepared: dict = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = (
                MODELS[name].define(self) if name in MODELS else self.bronze(name)
            )
        return self._frames[name]

    @property
    def calendar_span(self) -> tuple[date, date]:
        """The first and last day of the calendar."""
        return self.contract.activity_start, self.as_of

    @property
    def payee_spread(self) -> SkewConfig:
        """Skew settings for joining payments by payee. Hot keys (collective accounts) are detected in bronze."""
        if _PAYEE_SKEW_CONFIG not in self._prepared:
            salter = KeySalter.of_hot_keys(
                self[PAYMENT.name], PERSON_NO, spread_by="id"
            )
            self._prepared[_PAYEE_SKEW_CONFIG] = SkewConfig(self.calendar_span, salter)
        return self._prepared[_PAYEE_SKEW_CONFIG]

    def standing(self, *registers: str) -> gold.RegisterLookups:
        """Return lookups for the given subset of ``REGISTERS``, merged and materialised on first use."""
        if (cache_key := frozenset(registers)) not in self._prepared:
            register_dfs = [
                self[name] if name in cache_key else None for name in REGISTERS
            ]
            self._prepared[cache_key] = gold.standing(
                self.contract,
                self.as_of,
                self._scratch or ScratchFolder(self.spark),
                *register_dfs,
            )
        return self._prepared[cache_key]

    def using(
        self, overrides: Mapping[str, DataFrame], scratch: ScratchFolder | None = None
    ) -> Models:
        """Return a copy that reads some tables from ``overrides``. Bronze stays pinned to the version first read.

        The copy shares the cached hot payees and merged registers, unless their inputs are overridden or it is
        given its own ``scratch`` folder to store them in.
        """
        bronze_dfs = {
            name: df for name, df in self._frames.copy().items() if name not in MODELS
        }
        copy = Models(
            self.spark,
            self.bronze,
            self.contract,
            self.as_of,
            self.role,
            bronze_dfs | self._stored | overrides,
        )
        copy._scratch = scratch or self._scratch
        if not scratch and not overrides.keys() & {*ENTITIES, *REGISTERS}:
            copy._prepared = self._prepared
        return copy

    def published_in(
        self, warehouse: Warehouse, names: Iterable[str] | None = None
    ) -> Models:
        """Return a copy that reads the named models (all by default) from their published tables, where these exist."""
        coverage = warehouse.table("silver", COVERAGE)
        tables = warehouse.gold() | (
            {COVERAGE: coverage.read()} if coverage.exists() else {}
        )
        return self.using(
            {
                name: tables[name]
                for name in (MODELS if names is None else names)
                if name in tables
            }
        )

    def judge(self, payments: DataFrame, *registers: str) -> DataFrame:
        """Evaluate payments against the given subset of ``REGISTERS``."""
        if not registers:
            return payments
        lookups, skew_config = run_in_parallel(
            self.spark, [lambda: self.standing(*registers), lambda: self.payee_spread]
        )
        return lookups.judge(payments, skew_config)

    def facts_from(self, *registers: str) -> DataFrame:
        """Return the cheapest source of the fact columns that depend only on the given registers."""
        return (
            self[FACTS]
            if FACTS in self._stored
            else self.judge(self[PAYMENTS], *registers)
        )

    def payee_tallies(self) -> DataFrame:
        """Return ``gold.payee_tallies`` for the payments, using the precomputed aggregates if supplied."""
        return (
            self[PAYEE_TALLIES]
            if PAYEE_TALLIES in self._stored
            else gold.payee_tallies(self.facts_from(), self.contract)
        )


@dataclass(frozen=True)
class Model:
    """A model's target zone, the inputs that must be valid before it is built, and its transformation."""

    zone: str
    inputs: tuple[str, ...]
    key: tuple[str, ...]
    define: Callable[[Models], DataFrame]
    view: Callable[[Models], silver.View] | None = None
    partition_by: str | None = None


def _create_view_model(
    source: Entity, build_view: Callable[[Models], silver.View]
) -> Model:
    return Model(
        "silver",
        (source.name,),
        ("sk_id",),
        lambda models: build_view(models).over(models[source.name]),
        build_view,
    )


# In topological order: every model comes after its inputs.
MODELS = {
    PERSONS: _create_view_model(
        PERSON, lambda m: silver.persons_view(m.contract, m.as_of, m.role)
    ),
    MEMBERSHIPS: _create_view_model(
        MEMBERSHIP, lambda m: silver.memberships_view(m.as_of)
    ),
    PERMITS: _create_view_model(
        PERMIT, lambda m: silver.permits_view(m.contract, m.as_of)
    ),
    PAYMENTS: _create_view_model(PAYMENT, lambda m: silver.payments_view(m.contract)),
    COVERAGE: Model(
        zone="silver",
        inputs=(MEMBERSHIPS, PERMITS),
        key=(),
        define=lambda m: silver.build_coverage(m[MEMBERSHIPS], m[PERMITS]),
    ),
    FACTS: Model(
        zone="gold",
        inputs=(*REGISTERS, PAYMENTS, COVERAGE),
        key=("pk_prestation",),
        define=lambda m: gold.build_facts(
            m.judge(m[PAYMENTS], *REGISTERS), gold.fact_key()
        ),
        partition_by=by_month("date_prestation"),
    ),
    MONTHLY_PAYMENTS: Model(
        zone="gold",
        inputs=(FACTS,),
        key=(PERSON_NO, "mois"),
        define=lambda m: gold.monthly_payments(m.facts_from(), m.contract),
        partition_by="mois",
    ),
    MONTHLY_RENT: Model(
        zone="gold",
        inputs=(FACTS,),
        key=(HOUSEHOLD_NO, "mois"),
        define=lambda m: gold.monthly_rent(m.facts_from(MEMBERSHIPS), m.contract),
        partition_by="mois",
    ),
    CALENDAR: Model(
        zone="gold",
        inputs=(),
        key=("date_jour",),
        define=lambda m: gold.build_calendar(
            m.spark, *m.calendar_span, m.contract.month_names
        ),
    ),
}


def select_models(
    names: Collection[str], include_downstream: bool = False
) -> list[str]:
    """Select models by name or zone. With ``include_downstream``, also select all models that depend on them."""
    selected = []
    for name, model in MODELS.items():
        if (
            name in names
            or model.zone in names
            or (include_downstream and set(model.inputs) & set(selected))
        ):
            selected.append(name)
    return selected
