"""Model of expected payment amounts, used to flag outliers.

Most aid recurs at a stable amount, so the prediction is the median of the payee's recent monthly averages
for that payment type. Payees with no history fall back to the median for the payment type.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    floor,
    inline,
    lit,
    log10,
    median,
    percentile,
    rint,
    row_number,
    struct,
    when,
)

from almoner.contract import Contract
from almoner.entities import PERSON_NO
from almoner.plans.gold import payment_month
from almoner.plans.models import PAYMENTS, Models
from almoner.reports.estimates import filter_valid_payments
from almoner.session import run_in_parallel
from almoner.storage.scratch import materialise
from almoner.storage.warehouse import Warehouse

# Default number of most recent paid months in a payee's baseline. Older months only feed the per-type median.
RECENT_MONTHS = 5
OUTLIER_FACTOR = 2

# Predicted amount in francs when there is no training data.
_FALLBACK_AMOUNT = 1.0

_PAYEE_TYPE_KEY = [PERSON_NO, "type_prestation"]


@dataclass(frozen=True)
class AmountModel:
    """Median amounts per (payee, payment type) and per payment type in the contract."""

    by_payee: DataFrame
    by_type: DataFrame

    @classmethod
    def fit(
        cls, payments: DataFrame, contract: Contract, recent_months: int = RECENT_MONTHS
    ) -> AmountModel:
        """Fit on dated payments with positive amounts. Payee baselines use the last ``recent_months`` paid months."""
        recency = row_number().over(
            Window.partitionBy(*_PAYEE_TYPE_KEY).orderBy(desc("mois"))
        )
        by_payee = (
            payments.dropna(subset=[PERSON_NO])
            .groupBy(*_PAYEE_TYPE_KEY, payment_month())
            .agg(avg("montant_prestation").cast("double").alias("amount"))
            .withColumn("recency", recency)
            .where(col("recency") <= recent_months)
            .groupBy(*_PAYEE_TYPE_KEY)
            .agg(median("amount").alias("payee_amount"))
        )
        return cls(by_payee, _type_medians(payments, contract))

    @classmethod
    def load(cls, warehouse: Warehouse) -> AmountModel:
        """Load the most recently saved model."""
        return cls(
            *[
                warehouse.table("learned", name).read()
                for name in ("amount_by_payee", "amount_by_type")
            ]
        )

    def save(self, warehouse: Warehouse) -> None:
        """Overwrite the stored model."""
        run_in_parallel(
            warehouse.spark,
            [
                lambda: warehouse.table("learned", "amount_by_payee").replace(
                    self.by_payee
                ),
                lambda: warehouse.table("learned", "amount_by_type").replace(
                    self.by_type
                ),
            ],
        )

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``expected_amount`` and an ``is_unusual`` flag for amounts above ``OUTLIER_FACTOR`` times that value."""
        return (
            payments.join(self.by_payee, _PAYEE_TYPE_KEY, "left")
            .join(self.by_type, "type_prestation", "left")
            .select(
                *payments.columns,
                coalesce("payee_amount", "type_amount").alias("expected_amount"),
            )
            .withColumn(
                "is_unusual",
                col("montant_prestation") > OUTLIER_FACTOR * col("expected_amount"),
            )
        )


def train_and_score(
    models: Models,
    warehouse: Warehouse,
    score_from: date,
    recent_months: int = RECENT_MONTHS,
) -> DataFrame:
    """Train and save a model on the valid payments before ``score_from``, then score those from that date on."""
    projected = models[PAYMENTS].select(
        "id", PERSON_NO, "type_prestation", "montant_prestation", "date_prestation"
    )
    payments = materialise(filter_valid_payments(projected, models.contract))
    in_scoring_period = col("date_prestation") >= lit(score_from)
    AmountModel.fit(
        payments.where(~in_scoring_period), models.contract, recent_months
    ).save(warehouse)
    return AmountModel.load(warehouse).score(payments.where(in_scoring_period))


def _type_medians(payments: DataFrame, contract: Contract) -> DataFrame:
    """Return the median amount per payment type in the contract, or the overall median for types with no payments.

    Medians are computed from a histogram of amounts rounded to three significant digits. It has a bounded
    number of bins and, unlike a quantile sketch, is deterministic.
    """
    histogram = payments.groupBy(
        "type_prestation", _round_significant(col("montant_prestation")).alias("bin")
    ).count()

    def weighted_median(values: Column) -> Column:
        return percentile(values, 0.5, col("count"))

    overall_median = coalesce(weighted_median(col("bin")), lit(_FALLBACK_AMOUNT))
    medians = [
        struct(
            lit(payment_type).alias("type_prestation"),
            coalesce(
                weighted_median(
                    when(col("type_prestation") == payment_type, col("bin"))
                ),
                overall_median,
            ).alias("type_amount"),
        )
        for payment_type in contract.payment_types
    ]
    return histogram.agg(array(*medians).alias("medians")).select(inline("medians"))


def _round_significant(amount: Column, digits: int = 3) -> Column:
    unit = F.pow(10, floor(log10(amount)) + 1 - digits)
    return rint(amount / unit) * unit
