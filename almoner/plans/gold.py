"""Gold layer: the payment fact table, its two monthly aggregates and the calendar dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    element_at,
    lit,
    month,
    quarter,
    struct,
    weekday,
    when,
    year,
)

from almoner.contract import Contract
from almoner.entities import AMOUNT_TYPE, HOUSEHOLD_NO, PERSON_NO
from almoner.functions.dates import date_at_age, is_weekend, month_start
from almoner.functions.keys import surrogate_key
from almoner.functions.money import daily_cost, to_cents, to_francs, total
from almoner.functions.values import in_domain, null_to_false
from almoner.operators.daily import build_date_range
from almoner.operators.timeline import (
    StaticLookup,
    AnyPeriodLookup,
    RankedPeriodLookup,
    SkewConfig,
    Timeline,
    latest_first,
)
from almoner.plans.silver import END, START
from almoner.storage.scratch import ScratchFolder

# The fact table schema that consumers rely on. A build that would change it is rejected.
FACT_COLUMNS = {
    "pk_prestation": "string",
    PERSON_NO: "string",
    "type_prestation": "string",
    "montant_prestation": AMOUNT_TYPE,
    "date_debut_prestation": "date",
    "date_fin_prestation": "date",
    "date_prestation": "date",
    HOUSEHOLD_NO: "string",
    "montant_par_jour": AMOUNT_TYPE,
    "is_conforme_couverture": "boolean",
    "is_alerte_senior": "boolean",
    "is_alerte_lamal_age": "boolean",
    "is_verse_apres_deces": "boolean",
    "is_migrant_sans_permis": "boolean",
    "is_type_valide": "boolean",
    "is_montant_suspect": "boolean",
}

OTHER_TYPES = "OTHER"


def payment_month() -> Column:
    """Return ``mois``, the month of the payment date, regardless of the period that the payment covers."""
    return month_start("date_prestation").alias("mois")


def type_group(contract: Contract) -> Column:
    """Return ``type_group``: the payment type if the contract allows it, else one catch-all group to bound cardinality."""
    payment_type = col("type_prestation")
    return (
        when(in_domain(payment_type, contract.payment_types), payment_type)
        .otherwise(OTHER_TYPES)
        .alias("type_group")
    )


def latest_membership_lookup(
    memberships_df: DataFrame, until: Column
) -> RankedPeriodLookup:
    """Build a membership lookup that resolves overlaps by latest start, then lowest household number, nulls last."""
    precedence = [latest_first(col(START)), col(HOUSEHOLD_NO).isNull()]
    return RankedPeriodLookup(
        memberships_df, struct(HOUSEHOLD_NO), col(START), until, precedence
    )


@dataclass(frozen=True)
class RegisterLookups:
    """A per-person timeline of register data, and the payment columns derived from it (``verdicts``)."""

    timeline: Timeline
    verdicts: Mapping[str, Column]

    def judge(self, payments: DataFrame, skew_config: SkewConfig) -> DataFrame:
        """Enrich payments with the derived columns, using one join for all registers and preserving the row count."""
        joined_df = self.timeline.at(
            payments, PERSON_NO, "date_prestation", skew_config
        )
        return joined_df.withColumns(dict(self.verdicts)).drop(*self.timeline.names)


def standing(
    contract: Contract,
    as_of: date,
    scratch: ScratchFolder,
    persons_df: DataFrame | None = None,
    memberships_df: DataFrame | None = None,
    permits_df: DataFrame | None = None,
) -> RegisterLookups:
    """Merge one or more silver registers into lookups, including only the columns derivable from those registers."""
    lookups, derived_cols = {}, {}
    if persons_df is not None:
        lookups["person"] = StaticLookup(
            persons_df, _person_date_thresholds(contract, as_of)
        )
        derived_cols |= _person_flags(contract)
    if memberships_df is not None:
        lookups["membership"] = latest_membership_lookup(memberships_df, until=col(END))
        derived_cols[HOUSEHOLD_NO] = col(f"membership.{HOUSEHOLD_NO}")
    if permits_df is not None:
        # A person has at most one current permit per start date and valid code.
        lookups["permit"] = AnyPeriodLookup(
            permits_df.where("is_permis_valide"), col(START), col(END)
        )
        derived_cols["has_permit"] = col("permit").isNotNull()
        derived_cols["is_migrant_sans_permis"] = lacks_permit(
            contract, derived_cols["has_permit"]
        )
    if memberships_df is not None and permits_df is not None:
        derived_cols["is_conforme_couverture"] = (
            col("membership").isNotNull() | derived_cols["has_permit"]
        )
    return RegisterLookups(Timeline.of(PERSON_NO, lookups, scratch), derived_cols)


def _person_date_thresholds(contract: Contract, as_of: date) -> Column:
    """Precompute the inputs of the age and death rules once per person, so that payments only need date comparisons."""
    birth_date, (min_age, max_age) = col("date_naissance"), contract.premium_ages
    return struct(
        (date_at_age(birth_date, contract.senior_age) <= lit(as_of)).alias(
            "is_senior_today"
        ),
        date_at_age(birth_date, min_age).alias("premium_from"),
        date_sub(date_at_age(birth_date, max_age + 1), 1).alias("premium_until"),
        "date_deces",
    )


def _person_flags(contract: Contract) -> dict[str, Column]:
    payment_type = col("type_prestation")
    payment_date = col("date_prestation")
    is_premium_age = payment_date.between(
        col("person.premium_from"), col("person.premium_until")
    )
    return {
        "is_payee_known": col("person").isNotNull(),
        "is_alerte_senior": null_to_false(
            (payment_type == contract.allowance_type) & col("person.is_senior_today")
        ),
        "is_alerte_lamal_age": null_to_false(
            (payment_type == contract.premium_type) & ~is_premium_age
        ),
        "is_verse_apres_deces": null_to_false(payment_date > col("person.date_deces")),
    }


def lacks_permit(contract: Contract, has_permit: Column) -> Column:
    """Flag migrant-only payment types paid without a permit. Null if the type is null and there is no permit."""
    return in_domain(col("type_prestation"), contract.migrant_types) & ~has_permit


def cost_per_day() -> Column:
    """Return the payment amount per day of the period that it covers."""
    return daily_cost(
        col("montant_prestation"),
        col("date_debut_prestation"),
        col("date_fin_prestation"),
    )


def fact_key() -> Column:
    """Return ``pk_prestation``, the surrogate key of a payment fact. It changes if the payee changes."""
    return surrogate_key("id", PERSON_NO).alias("pk_prestation")


def build_facts(judged: DataFrame, key: Column) -> DataFrame:
    """Build the fact table from payments enriched with all three registers."""
    return judged.withColumns(
        {"pk_prestation": key, "montant_par_jour": cost_per_day()}
    ).select(*FACT_COLUMNS)


def pivot_payee_months(
    payments: DataFrame, type_by_column: Mapping[str, str]
) -> DataFrame:
    """Compute the total, count and one amount per ``type_by_column`` entry for each payee and month, in one aggregation."""
    payment_type = col("type_prestation")
    cents = col("cents")
    type_totals = [
        to_francs(F.sum(when(payment_type == pivot_value, cents).otherwise(0))).alias(
            name
        )
        for name, pivot_value in type_by_column.items()
    ]
    return (
        payments.withColumn("cents", to_cents(col("montant_prestation")))
        .groupBy(PERSON_NO, payment_month())
        .agg(
            to_francs(F.sum(cents)).alias("total_mensuel"),
            count("*").alias("nb_versements"),
            *type_totals,
        )
    )


def payee_tallies(payments: DataFrame, contract: Contract) -> DataFrame:
    """Map each payment to additive measures keyed by payee and month, which can be aggregated incrementally."""
    return payments.select(
        PERSON_NO,
        payment_month(),
        lit(1).alias("nb_versements"),
        (col("type_prestation") == contract.allowance_type)
        .cast("int")
        .alias("nb_forfaits"),
        to_cents(col("montant_prestation")).alias("cents"),
    )


def type_columns(contract: Contract) -> dict[str, str]:
    """Map each per-type amount column of the monthly table to its payment type in the contract."""
    return {
        f"mnt_{payment_type.lower()}": payment_type
        for payment_type in contract.payment_types
    }


def is_over_monthly_cap(contract: Contract) -> Column:
    """Flag payee-months whose ``total_mensuel`` exceeds the monthly cap."""
    return (col("total_mensuel") > contract.monthly_cap).alias(
        "is_plafond_mensuel_depasse"
    )


def monthly_payments(payments: DataFrame, contract: Contract) -> DataFrame:
    """Aggregate payments by payee and month, with an over-cap flag and a column for each type in the contract.

    Unknown types count toward the total only. Groups with a null payee or month get null per-type amounts.
    """
    type_by_column = type_columns(contract)
    has_payee_and_month = col(PERSON_NO).isNotNull() & col("mois").isNotNull()
    return pivot_payee_months(payments, type_by_column).select(
        PERSON_NO,
        "mois",
        "total_mensuel",
        "nb_versements",
        is_over_monthly_cap(contract),
        *[when(has_payee_and_month, col(name)).alias(name) for name in type_by_column],
    )


def is_household_rent(contract: Contract) -> Column:
    """Return a predicate matching rent payments whose payee belonged to a household."""
    return (col("type_prestation") == contract.rent_type) & col(
        HOUSEHOLD_NO
    ).isNotNull()


def get_household_rents(judged: DataFrame, contract: Contract) -> DataFrame:
    """Return the rent payments that belong to a household, with their payment month."""
    return judged.where(is_household_rent(contract)).select("*", payment_month())


def monthly_rent(judged: DataFrame, contract: Contract) -> DataFrame:
    """Aggregate rent by household and month, flagging duplicates. Rent is owed once per household, whoever receives it."""
    return (
        get_household_rents(judged, contract)
        .groupBy(HOUSEHOLD_NO, "mois")
        .agg(
            count("*").alias("nb_loyers_du_mois"),
            total("montant_prestation").alias("total_loyer"),
        )
        .withColumn("is_doublon_loyer", col("nb_loyers_du_mois") > 1)
    )


def build_calendar(
    spark: SparkSession, start_date: date, end_date: date, month_names: Sequence[str]
) -> DataFrame:
    """Build the calendar dimension with one row per day, so that charts include days with no activity."""
    return build_date_range(spark, start_date, end_date).select(
        col("day").alias("date_jour"),
        year("day").alias("annee"),
        quarter("day").alias("trimestre"),
        month("day").alias("mois"),
        element_at(lit(list(month_names)), month("day")).alias("nom_mois"),
        (weekday("day") + 1).alias("jour_semaine_iso"),
        is_weekend("day").alias("is_weekend"),
        month_start("day").alias("premier_jour_mois"),
    )
