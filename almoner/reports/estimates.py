"""Approximate metrics computed from sketches, whose size does not grow with the number of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
    year,
)

from almoner.contract import Contract
from almoner.entities import PERSON_NO
from almoner.functions.values import in_domain
from almoner.plans.gold import payment_month
from almoner.plans.models import Models
from almoner.reports.spending import explode_by_grain

# 2**14 HyperLogLog registers: 8 kB per month, with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_payee_sketches(models: Models) -> DataFrame:
    """Return each month's payment count and a HyperLogLog sketch of its payees, which stores no person numbers."""
    # Hash the person number first, because the sketch ignores empty strings.
    payee_sketch = hll_sketch_agg(xxhash64(PERSON_NO), SKETCH_BITS)
    payments = models.facts_from().dropna(subset=[PERSON_NO, "date_prestation"])
    return payments.groupBy(payment_month()).agg(
        count("*").alias("nb_versements"), payee_sketch.alias("payees")
    )


def estimate_distinct_payees(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payees per month, quarter and year, and overall, by merging monthly sketches."""
    return (
        explode_by_grain(sketches)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("nb_versements").alias("nb_versements"),
            hll_sketch_estimate(hll_union_agg("payees")).alias("approx_individus"),
        )
    )


def filter_valid_payments(payments: DataFrame, contract: Contract) -> DataFrame:
    """Keep payments with a valid type, a non-null date and a positive amount."""
    is_valid_type = in_domain(col("type_prestation"), contract.payment_types)
    return payments.where(
        is_valid_type
        & col("date_prestation").isNotNull()
        & (col("montant_prestation") > 0)
    )


def amount_quantiles(models: Models) -> DataFrame:
    """Estimate the median and upper quantiles of payment amounts by type and year, to help set caps."""
    quantiles = percentile_approx(
        "montant_prestation", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_valid_payments(models.facts_from(), models.contract)
        .groupBy("type_prestation", year("date_prestation").alias("annee"))
        .agg(
            count("*").alias("n_payments"),
            F.max("montant_prestation").alias("max_amount"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
