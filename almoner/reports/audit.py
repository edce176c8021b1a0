"""Reports of payments that need review by an auditor or the data protection officer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    lead,
    lit,
    struct,
    when,
)

from almoner.entities import HOUSEHOLD_NO, PERSON_NO
from almoner.functions.dates import OPEN_END, completed_years, older_than_years
from almoner.functions.money import total
from almoner.functions.values import any_of
from almoner.operators.joins import join_aggregate
from almoner.operators.ordering import OrderedGroups
from almoner.operators.salting import salted_join
from almoner.operators.timeline import StaticLookup, point_in_time_join
from almoner.plans.gold import get_household_rents, latest_membership_lookup
from almoner.plans.models import MEMBERSHIPS, PAYMENTS, PERSONS, REGISTERS, Models
from almoner.plans.silver import END
from almoner.quality.suites import rules
from almoner.storage.scratch import ScratchFolder, materialise

AUDITOR_RULES = ("RG_18", "RG_20", "RG_25", "RG_26", "RG_27")


def flagged_payments(models: Models) -> DataFrame:
    """Return payments that trigger the coverage, senior, premium-age, death or migrant alert, with all five flags."""
    alert_checks = rules(models.contract, AUDITOR_RULES)
    return (
        models.judge(models[PAYMENTS], *REGISTERS)
        .where(any_of(check.finds for check in alert_checks))
        .select(
            "id",
            PERSON_NO,
            "type_prestation",
            "date_prestation",
            *[check.column for check in alert_checks],
        )
    )


def duplicate_rents(models: Models) -> DataFrame:
    """Return the rent payments of each household and month with more than one, ranked by payment date."""
    group_keys = [HOUSEHOLD_NO, "mois"]
    sort_keys = ["date_prestation", "id"]
    output_columns = [
        "id",
        *group_keys,
        PERSON_NO,
        "date_prestation",
        "montant_prestation",
    ]
    rents = get_household_rents(
        models.judge(models[PAYMENTS], MEMBERSHIPS), models.contract
    ).select(*output_columns)
    scratch = ScratchFolder(models.spark)
    rents = scratch.materialise(rents)
    duplicates = (
        rents.groupBy(*group_keys)
        .agg(
            count("*").alias("nb_loyers_du_mois"),
            F.min(struct(*sort_keys, PERSON_NO)).alias("first"),
        )
        .where(col("nb_loyers_du_mois") > 1)
    )
    ranked = OrderedGroups.of(
        join_aggregate(rents, duplicates, group_keys), group_keys, sort_keys, scratch
    ).with_rank("rent_rank")
    return ranked.rows.select(
        *output_columns,
        col("rent_rank").cast("int"),
        "nb_loyers_du_mois",
        col("first.id").alias("first_id"),
        (col(PERSON_NO) == col(f"first.{PERSON_NO}")).alias("same_payee"),
    )


def ghost_rents(models: Models) -> DataFrame:
    """Return rent payments made after all memberships of the payee's most recent household had ended."""
    memberships = models[MEMBERSHIPS]
    lookups = {"membership": latest_membership_lookup(memberships, until=lit(OPEN_END))}
    rents = models[PAYMENTS].where(col("type_prestation") == models.contract.rent_type)
    rents_with_household = point_in_time_join(
        rents, PERSON_NO, "date_prestation", lookups, models.payee_spread
    )
    end_dates = memberships.groupBy(HOUSEHOLD_NO).agg(F.max(END).alias("closed_on"))
    closed_households = end_dates.where(
        col(HOUSEHOLD_NO).isNotNull() & (col("closed_on") < lit(OPEN_END))
    )
    return (
        join_aggregate(
            rents_with_household.select("*", "membership.*"),
            closed_households,
            [HOUSEHOLD_NO],
        )
        .where(col("date_prestation") > col("closed_on"))
        .select(
            "id",
            PERSON_NO,
            HOUSEHOLD_NO,
            "montant_prestation",
            "date_prestation",
            "closed_on",
        )
        .withColumn("days_after", datediff("date_prestation", "closed_on"))
    )


def paid_after_death(models: Models) -> DataFrame:
    """Return the count, total amount and date range of payments made after each person's date of death."""
    deceased = models[PERSONS].select(PERSON_NO, "date_deces").dropna()
    return (
        salted_join(models[PAYMENTS], deceased, PERSON_NO, spread_by="id")
        .where(col("date_prestation") > col("date_deces"))
        .groupBy(PERSON_NO, "date_deces")
        .agg(
            count("*").alias("n_payments"),
            total("montant_prestation").alias("total_amount"),
            F.min("date_prestation").alias("first_paid"),
            F.max("date_prestation").alias("last_paid"),
        )
        .withColumn("days_paid_on", datediff("last_paid", "date_deces"))
    )


def senior_allowances(models: Models) -> DataFrame:
    """Return allowances paid to seniors, by age on the payment date or, as in the fact table, on the as-of date."""
    contract = models.contract
    birth_date = col("birth")
    allowances = models[PAYMENTS].where(
        col("type_prestation") == contract.allowance_type
    )
    lookups = {"birth": StaticLookup(models[PERSONS], col("date_naissance"))}
    return (
        point_in_time_join(
            allowances, PERSON_NO, "date_prestation", lookups, models.payee_spread
        )
        .dropna(subset=["date_prestation"])
        .select(
            "id",
            PERSON_NO,
            "date_prestation",
            completed_years(birth_date, col("date_prestation")).alias("age_at_payment"),
            completed_years(birth_date, lit(models.as_of)).alias("age_today"),
        )
        .withColumn("senior_at_payment", col("age_at_payment") >= contract.senior_age)
        .withColumn("senior_today", col("age_today") >= contract.senior_age)
        .where(col("senior_at_payment") | col("senior_today"))
    )


def lone_advances(models: Models) -> DataFrame:
    """Return pension advances with no later payment to the payee in the follow-up window, excluding open windows.

    The next payment is found with ``lead`` over each payee's distinct payment dates, which avoids pairing payments.
    """
    payee_date_keys = [PERSON_NO, "date_prestation"]
    is_advance = col("type_prestation") == models.contract.advance_type
    advance = when(is_advance, struct("id", "montant_prestation")).alias("advance")
    payments = materialise(
        models[PAYMENTS]
        .dropna(subset=payee_date_keys)
        .select(*payee_date_keys, advance)
    )
    window_end = col("window_end")
    next_payment_date = col("next_payment_date")
    dates_without_follow_up = (
        payments.groupBy(*payee_date_keys)
        .agg(count("advance").alias("n_advances"))
        .withColumn(
            "next_payment_date",
            lead(payee_date_keys[1]).over(
                Window.partitionBy(PERSON_NO).orderBy(payee_date_keys[1])
            ),
        )
        .withColumn(
            "window_end",
            add_months(payee_date_keys[1], models.contract.advance_follow_up_months),
        )
        .where((col("n_advances") > 0) & (window_end <= lit(models.as_of)))
        .where(next_payment_date.isNull() | (next_payment_date > window_end))
    )
    flagged_advances = join_aggregate(
        payments.where(col("advance").isNotNull()),
        dates_without_follow_up,
        payee_date_keys,
    )
    return flagged_advances.select(
        "advance.id",
        PERSON_NO,
        "advance.montant_prestation",
        "date_prestation",
        window_end,
        next_payment_date,
    )


def retention(models: Models) -> DataFrame:
    """Return all payments, flagging those past the retention period. Filtering them out would break reconciliation."""
    is_expired = older_than_years(
        col("date_prestation"), models.contract.retention_years, models.as_of
    )
    return models[PAYMENTS].select(
        "id",
        PERSON_NO,
        "montant_prestation",
        "date_prestation",
        is_expired.alias("is_hors_retention"),
    )
