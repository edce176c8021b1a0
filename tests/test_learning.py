"""Test sketches and trained models on small datasets with known results."""

from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pytest

from almoner.entities import PAYMENT
from almoner.learning import volume
from almoner.learning.amounts import AmountModel
from almoner.operators.frames import create_small_df
from almoner.reports import estimates
from tests.office import GOODS, PREMIUM, RENT
from tests.support import (
    CONTRACT,
    to_multiset,
    make_bronze_df,
    index_by_key,
    day,
    make_models,
    make_payment,
)

FIRST = date(2025, 1, 1)
LAST_LEARNED = date(2025, 12, 31)
LAST = date(2026, 1, 31)


def make_arrivals_df(spark, daily_counts):
    timestamps = [
        (datetime.combine(ingest_date, time(12)),)
        for ingest_date, n in daily_counts.items()
        for _ in range(n)
    ]
    return create_small_df(spark, timestamps, "_ingested_at timestamp_ntz")


def test_volume_model_learns_seasonality_despite_outliers_and_flags_new_anomalies(
    spark,
):
    days = [FIRST + timedelta(days=offset) for offset in range((LAST - FIRST).days + 1)]
    baseline = {ingest_date: 90 if ingest_date.day <= 5 else 30 for ingest_date in days}
    outliers = {
        date(2025, 11, 10): 3000,
        date(2025, 6, 3): 0,
        date(2026, 1, 3): 30,
        date(2026, 1, 20): 90,
    }
    df = make_arrivals_df(spark, baseline | outliers)

    scored_rows = volume.score(
        df, volume.fit(df, FIRST, LAST_LEARNED), date(2026, 1, 1), LAST
    ).collect()
    assert {row.jour for row in scored_rows if row.is_anomaly} == {
        date(2026, 1, 3),
        date(2026, 1, 20),
    }
    assert [row.expected_rows for row in scored_rows] == pytest.approx(
        [baseline[row.jour] for row in scored_rows], rel=0.1
    )


def test_volume_bounds_are_finite_without_history(spark):
    df = make_arrivals_df(spark, {LAST: 50})
    (scored_row,) = volume.score(
        df, volume.fit(df, FIRST, LAST_LEARNED), LAST, LAST
    ).collect()
    assert (
        scored_row.lower_bound,
        scored_row.expected_rows,
        scored_row.is_anomaly,
    ) == (0, 0, True)


def test_expected_amounts_fall_back_from_payee_to_type_to_all_payments(
    spark, warehouse
):
    rents = [800, 800, 800, 800, 1000, 99999, 1000, 1000]
    history = [
        make_payment(f"R{n}", "tenant", RENT, amount, f"2025-{n + 1:02d}-01")
        for n, amount in enumerate(rents)
    ]
    history += [make_payment(f"G{n}", None, GOODS, 40, "2025-01-01") for n in range(9)]
    AmountModel.fit(make_bronze_df(spark, PAYMENT, history), CONTRACT).save(warehouse)

    new_payments = [
        make_payment("known", "tenant", RENT, 2000, "2026-01-01"),
        make_payment("new payee", "other", RENT, "1800.01", "2026-01-01"),
        make_payment("no payee", None, GOODS, 40, "2026-01-01"),
        make_payment("new type", "tenant", PREMIUM, 300, "2026-01-01"),
    ]
    scored_df = AmountModel.load(warehouse).score(
        make_bronze_df(spark, PAYMENT, new_payments)
    )
    expected = [
        ("known", 1000, False),
        ("new payee", 900, True),
        ("no payee", 40, False),
        ("new type", 40, True),
    ]
    assert to_multiset(
        scored_df.select("id", "expected_amount", "is_unusual")
    ) == to_multiset(expected)


def test_expected_amount_is_positive_without_history(spark):
    model = AmountModel.fit(make_bronze_df(spark, PAYMENT, []), CONTRACT)
    scored_df = model.score(
        make_bronze_df(spark, PAYMENT, [make_payment("1", None, RENT, 5, "2026-01-01")])
    )
    assert scored_df.first().expected_amount > 0


def test_sketches_count_distinct_payees_per_period_and_skip_unknown_values(spark):
    payments = [
        *[make_payment("1", "a", RENT, 10, "2025-01-01")] * 2,
        make_payment("2", "a", RENT, "9999999999.99", "2025-04-01"),
        make_payment("3", "", RENT, 30, "2025-04-02"),
        make_payment("4", "A", RENT, -1, "2025-04-03"),
        make_payment("5", None, "other", 5, "2025-04-04"),
        make_payment("6", "undated", RENT, 5, None),
    ]
    models = make_models(spark, prestation=payments)
    payee_counts_df = estimates.estimate_distinct_payees(
        estimates.build_monthly_payee_sketches(models)
    )
    rollups_df = payee_counts_df.where("grain in ('year', 'total')")
    assert index_by_key(rollups_df, "period_start", "approx_individus") == {
        day("2025-01-01"): 3,
        None: 3,
    }
    max_amount = Decimal("9999999999.99")
    assert to_multiset(estimates.amount_quantiles(models)) == to_multiset(
        [(RENT, 2025, 3, max_amount, 30, max_amount, max_amount)]
    )


def test_quantiles_use_only_current_valid_payments(spark):
    valid_payments = [
        make_payment(f"P-{amount}", None, RENT, amount, "2025-12-31")
        for amount in range(1, 101)
    ]
    edge_cases = [
        make_payment("P-100", "a", RENT, 9999, "2025-12-31", at="2024-01-01"),
        *[
            make_payment(f"amount {amount}", "a", RENT, amount, "2025-01-01")
            for amount in (None, 0, -1)
        ],
        *[
            make_payment(f"type {payment_type}", "a", payment_type, 9999, "2025-01-01")
            for payment_type in (None, "loyer")
        ],
        make_payment("undated", "a", RENT, 9999, None),
        make_payment("alone", "a", RENT, 7, "2026-01-01"),
    ]
    quantiles_df = estimates.amount_quantiles(
        make_models(spark, prestation=valid_payments * 2 + edge_cases)
    )
    assert to_multiset(quantiles_df) == to_multiset(
        [(RENT, 2025, 100, 100, 50, 90, 99), (RENT, 2026, 1, 7, 7, 7, 7)]
    )
