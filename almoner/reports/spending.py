"""Spending metrics for the management dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from almoner.entities import PERSON_NO
from almoner.functions.dates import is_weekend
from almoner.functions.money import TOTAL_TYPE, total, sum_or_zero
from almoner.functions.values import lookup
from almoner.operators.daily import period_deltas, compute_running_totals
from almoner.plans.gold import cost_per_day, payment_month, type_group
from almoner.plans.models import CALENDAR, MEMBERSHIPS, PERMITS, Models


def totals_by_type(models: Models) -> DataFrame:
    """Return the payment count, distinct payee count and total amount per month and payment type."""
    return (
        models.facts_from()
        .groupBy(payment_month(), "type_prestation")
        .agg(
            count("*").alias("nb_versements"),
            count_distinct(PERSON_NO).alias("nb_individus"),
            total("montant_prestation").alias("total_verse"),
        )
    )


def coverage_rate(models: Models) -> DataFrame:
    """Return the monthly share of payments made to covered payees, and the total amount paid without coverage."""
    is_covered = col("is_conforme_couverture")
    return (
        models.facts_from(MEMBERSHIPS, PERMITS)
        .groupBy(payment_month())
        .agg(
            count("*").alias("nb_versements"),
            count_if(is_covered).alias("nb_conformes"),
            (count_if(is_covered) / count("*")).alias("taux_conformite"),
            sum_or_zero(when(~is_covered, col("montant_prestation"))).alias(
                "montant_non_couvert"
            ),
        )
    )


def heat_map(models: Models) -> DataFrame:
    """Return each payee's monthly totals from their first payment to their last, zero-filling missing months."""
    monthly_totals = (
        models.facts_from()
        .dropna(subset=[PERSON_NO, "date_prestation"])
        .groupBy(PERSON_NO, payment_month())
        .agg(count("*").alias("n"), sum_or_zero("montant_prestation").alias("amount"))
    )
    month_index = year("mois") * 12 + F.month("mois")
    months_to_next = (
        lead(month_index).over(Window.partitionBy(PERSON_NO).orderBy("mois"))
        - month_index
    )
    has_payments = col("offset") == 0
    return (
        monthly_totals.withColumn("unpaid_after", zeroifnull(months_to_next - 1))
        .withColumn("offset", explode(sequence(lit(0), "unpaid_after")))
        .select(
            PERSON_NO,
            add_months("mois", "offset").alias("mois"),
            when(has_payments, col("n")).otherwise(0).alias("nb_versements"),
            when(has_payments, col("amount"))
            .otherwise(0)
            .cast(TOTAL_TYPE)
            .alias("total_mensuel"),
        )
    )


def period_starts(month: Column) -> dict[str, Column]:
    """Map each grain to the start date of the period containing ``month``. The ``total`` grain maps to null."""
    starts_by_grain = {
        grain: trunc(month, grain) for grain in ("month", "quarter", "year")
    }
    return {**starts_by_grain, "total": lit(None).cast("date")}


def explode_by_grain(monthly_df: DataFrame) -> DataFrame:
    """Explode rows by ``grain``, adding the ``period_start`` of their ``mois``. Undated rows get only ``total``."""
    starts_by_grain = period_starts(col("mois"))
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts_by_grain.items()
    ]
    exploded = monthly_df.select("*", inline(array(*periods)))
    return exploded.where(col("mois").isNotNull() | (col("grain") == "total"))


def rollup(models: Models) -> DataFrame:
    """Roll up totals and exact distinct payee counts by month, quarter, year and overall, per type and for ``ALL``.

    Grouping sets with a distinct count would shuffle every payee-month eight times. Instead, each
    payee's first month in every period is flagged, which turns the distinct counts into sums, and only
    the few aggregated rows per month and type are exploded.
    """
    payee_months = (
        models.facts_from()
        .groupBy(PERSON_NO, payment_month(), type_group(models.contract))
        .agg(
            count("*").alias("nb_versements"),
            count_if(is_weekend("date_prestation")).alias("nb_weekend"),
            total("montant_prestation").alias("total_verse"),
        )
    )
    first_row_flags = {
        **_first_in_period("type", "type_group"),
        **_first_in_period("all"),
    }
    count_aggs = [F.sum(name).alias(name) for name in ("nb_versements", "nb_weekend")]
    amount_agg = total("total_verse").alias("total_verse")
    monthly_totals = (
        payee_months.withColumns(first_row_flags)
        .groupBy("mois", "type_group")
        .agg(
            *count_aggs,
            amount_agg,
            *[count_if(name).alias(name) for name in first_row_flags],
        )
    )
    n_new_payees = lookup(
        concat_ws("_", "scope", "grain"), {name: col(name) for name in first_row_flags}
    )
    return (
        explode_by_grain(monthly_totals)
        .withColumn("scope", explode(lit(["type", "all"])))
        .withColumn(
            "type_group",
            when(col("scope") == "all", "ALL").otherwise(col("type_group")),
        )
        .groupBy("grain", "period_start", "type_group")
        .agg(*count_aggs, F.sum(n_new_payees).alias("nb_individus"), amount_agg)
    )


def _first_in_period(scope: str, *partition_columns: str) -> dict[str, Column]:
    """Return one flag per grain that marks each non-null payee's first row in the period."""
    previous_row = lag(struct("mois")).over(
        Window.partitionBy(PERSON_NO, *partition_columns).orderBy("mois")
    )
    current_starts = period_starts(col("mois"))
    previous_starts = period_starts(previous_row["mois"])
    return {
        f"{scope}_{grain}": col(PERSON_NO).isNotNull()
        & (
            previous_row.isNull()
            | ~current_starts[grain].eqNullSafe(previous_starts[grain])
        )
        for grain in current_starts
    }


def accrued_cost(models: Models) -> DataFrame:
    """Count the payments whose period includes each calendar day, and sum their daily costs."""
    start = col("date_debut_prestation")
    measures = {"n_running": lit(1), "accrued_cost": cost_per_day()}
    deltas = period_deltas(start, greatest(start, "date_fin_prestation"), measures)
    running_totals = compute_running_totals(
        models.facts_from().where(start.isNotNull()).select(deltas),
        *models.calendar_span,
    )
    return running_totals.select(
        col("day").alias("date_jour"), "n_running", col("accrued_cost").cast(TOTAL_TYPE)
    )


def payment_calendar(models: Models) -> DataFrame:
    """Join daily payment counts and totals to the calendar, zero-filling days without payments."""
    daily_totals = (
        models.facts_from()
        .groupBy(col("date_prestation").alias("date_jour"))
        .agg(
            count("*").alias("nb_versements"),
            total("montant_prestation").alias("total_verse"),
        )
    )
    return (
        models[CALENDAR]
        .join(daily_totals, "date_jour", "left")
        .fillna(0, ["nb_versements", "total_verse"])
    )
