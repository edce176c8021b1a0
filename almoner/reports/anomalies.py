"""Business rule violation metrics tracked by the data protection officer.

The quality gate persists every failing row. These reports only aggregate, so they scan the payments once.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from almoner.contract import Contract
from almoner.entities import HOUSEHOLD_NO, PERSON_NO
from almoner.functions.money import to_cents, to_francs, sum_or_zero
from almoner.functions.values import any_of
from almoner.operators.frames import create_small_df, union_all
from almoner.plans.gold import is_household_rent, payment_month
from almoner.plans.models import PERMITS, PERSONS, REGISTERS, Models
from almoner.quality.gate import count_failures
from almoner.quality.suites import rules

REGISTER_RULES = ("RG_06", "RG_09", "RG_28", "RG_29")
ALERT_RULES = ("RG_15", "RG_19", "RG_20", "RG_25", "RG_26", "RG_27")
PAYMENT_RULES = ("RG_10", "RG_14", "RG_16", "RG_17", "RG_18", *ALERT_RULES)


@dataclass(frozen=True)
class _MonthlyRule:
    """A rule per holder and month: ``applies`` filters payments, and ``failures`` evaluates their count and total."""

    applies: Column
    failures: Callable[[Column, Column], Column]


def anomaly_counts(models: Models) -> DataFrame:
    """Count anomalies for each person, permit and payment rule, including zero counts."""
    register_counts = count_failures(rules(models.contract, REGISTER_RULES), models)
    payment_counts = _aggregate_failures(
        models.facts_from(*REGISTERS),
        models.contract,
        PAYMENT_RULES,
        with_amounts=False,
    )
    all_counts = union_all(
        [
            register_counts,
            payment_counts,
            _zero_failure_counts(models.spark, PAYMENT_RULES),
        ]
    )
    return all_counts.groupBy("regle").agg(F.sum("n_failures").alias("nb_anomalies"))


def alert_families(models: Models) -> DataFrame:
    """Return the alert count, distinct persons and total amount for five payment-level rules and the monthly cap."""
    alerts = _aggregate_failures(
        models.facts_from(PERSONS, PERMITS), models.contract, ALERT_RULES
    )
    return (
        union_all([alerts, _zero_failure_counts(models.spark, ALERT_RULES)])
        .groupBy("regle")
        .agg(
            F.sum("n_failures").alias("n_alerts"),
            count_distinct("holder").alias("n_persons"),
            sum_or_zero("amount").alias("total_amount"),
        )
    )


def monthly_trend(models: Models) -> DataFrame:
    """Return anomaly counts and amounts by payment rule and month, to distinguish historical issues from new ones."""
    return (
        _aggregate_failures(
            models.facts_from(*REGISTERS), models.contract, PAYMENT_RULES
        )
        .groupBy("regle", "mois")
        .agg(
            F.sum("n_failures").alias("nb_anomalies"),
            sum_or_zero("amount").alias("total_amount"),
        )
    )


def _aggregate_failures(
    facts: DataFrame,
    contract: Contract,
    rule_codes: Collection[str],
    with_amounts: bool = True,
) -> DataFrame:
    """Compute ``n_failures`` and ``amount`` by rule, ``holder`` and month in a single wide aggregation.

    The holder is the payee. Only rent rows are duplicated, so that they also count towards their household.
    """
    monthly_rules = _monthly_rules(contract)
    is_household = col("is_household")
    needs_household_row = (
        is_household_rent(contract) if "RG_17" in rule_codes else lit(False)
    )
    agg_exprs, rule_results = [], []
    for check in rules(contract, rule_codes):
        rule = monthly_rules.get(check.rule) or _MonthlyRule(
            ~is_household & check.finds, lambda n, _amount: n
        )
        agg_exprs.append(count_if(rule.applies).alias(f"n_{check.rule}"))
        agg_exprs.append(
            F.sum(when(rule.applies, col("cents"))).alias(f"cents_{check.rule}")
        )
        amount = to_francs(col(f"cents_{check.rule}"))
        n_failures = (
            rule.failures(col(f"n_{check.rule}"), amount)
            .cast("bigint")
            .alias("n_failures")
        )
        amount_columns = [amount.alias("amount")] if with_amounts else []
        rule_results.append(
            struct(lit(check.rule).alias("regle"), n_failures, *amount_columns)
        )
    household_key = (
        when(is_household, col(HOUSEHOLD_NO)) if "RG_17" in rule_codes else lit(None)
    )
    return (
        facts.withColumn(
            "is_household",
            explode(
                when(needs_household_row, lit([False, True])).otherwise(lit([False]))
            ),
        )
        .withColumn("cents", to_cents(col("montant_prestation")))
        .groupBy(
            is_household,
            coalesce(household_key, PERSON_NO).alias("holder"),
            payment_month(),
        )
        .agg(*agg_exprs)
        .select(
            "holder",
            "mois",
            inline(
                when(
                    any_of(result["n_failures"] > 0 for result in rule_results),
                    array(*rule_results),
                )
            ),
        )
        .where(col("n_failures") > 0)
    )


def _monthly_rules(contract: Contract) -> dict[str, _MonthlyRule]:
    is_household = col("is_household")
    is_allowance = col("type_prestation") == contract.allowance_type
    return {
        "RG_16": _MonthlyRule(~is_household & is_allowance, lambda n, _amount: n > 1),
        "RG_17": _MonthlyRule(is_household, lambda n, _amount: n > 1),
        "RG_19": _MonthlyRule(
            ~is_household, lambda _n, amount: amount > contract.monthly_cap
        ),
    }


def _zero_failure_counts(spark: SparkSession, rule_codes: Iterable[str]) -> DataFrame:
    return create_small_df(
        spark, [(code, 0) for code in rule_codes], "regle string, n_failures bigint"
    )
