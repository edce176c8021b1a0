"""Model of expected daily ingestion volume, used to flag anomalies.

The model is ``level(day) * rhythm(day of month)``, where ``rhythm`` is the seasonal factor: most aid is paid early in
the month, and the caseload drifts slowly. Medians and clipping make both factors robust to outages and bulk
redeliveries.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    datediff,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from almoner.functions.dates import month_start
from almoner.operators.daily import count_rows_by_day
from almoner.storage.warehouse import Warehouse

# Default lookback window for the trend and the band width. Seasonality is estimated from the full history.
TREND_DAYS = 365
BAND_DEVIATIONS = 2.5

# Converts the median absolute deviation of normally distributed errors to a standard deviation.
_MAD_TO_STDDEV = 1.4826


def train_and_score_band(
    bronze: DataFrame,
    warehouse: Warehouse,
    start_date: date,
    score_from: date,
    end_date: date,
    trend_days: int = TREND_DAYS,
) -> DataFrame:
    """Train and save a model on ``[start_date, score_from)``, then score ``[score_from, end_date]``."""
    model = warehouse.store(
        "learned",
        "daily_volume",
        fit(bronze, start_date, score_from - timedelta(days=1), trend_days),
    )
    return score(bronze, model, score_from, end_date)


def fit(
    bronze: DataFrame, start_date: date, end_date: date, trend_days: int = TREND_DAYS
) -> DataFrame:
    """Fit on the date range, using the last ``trend_days`` for the trend. Return one row per day of month."""
    month_window = Window.partitionBy(month_start("day"))
    day_of_month_window = Window.partitionBy(dayofmonth("day"))
    row_count = col("n_rows")
    baseline = col("month_mean") * col("rhythm")
    daily_stats = (
        count_rows_by_day(bronze, "_ingested_at", (start_date, end_date))
        .withColumn("month_mean", avg(row_count).over(month_window))
        .withColumn(
            "rhythm",
            median(try_divide(row_count, "month_mean")).over(day_of_month_window),
        )
        .withColumn(
            "clipped", least(row_count, baseline + 4 * _poisson_stddev(baseline))
        )
        .withColumn(
            "level",
            try_divide(
                F.sum("clipped").over(month_window), F.sum("rhythm").over(month_window)
            ),
        )
    )
    fitted = col("level") * col("rhythm")
    day_offset = datediff("day", lit(end_date))
    is_recent = day_offset > -trend_days
    recent_level = when(is_recent, col("level"))
    residual_stddev = (
        median(when(is_recent, F.abs(row_count - fitted) / _poisson_stddev(fitted)))
        * _MAD_TO_STDDEV
    )
    summary = daily_stats.agg(
        map_from_entries(collect_set(struct(dayofmonth("day"), "rhythm"))).alias(
            "rhythms"
        ),
        coalesce(
            regr_intercept(recent_level, day_offset), avg(row_count), lit(0.0)
        ).alias("level"),
        zeroifnull(regr_slope(recent_level, day_offset)).alias("daily_growth"),
        greatest(residual_stddev, lit(1.0)).alias("dispersion"),
    )
    # Round off floating-point noise, which depends on the order in which partial sums are merged.
    return summary.withColumn(
        "day_of_month", explode(sequence(lit(1), lit(31)))
    ).select(
        "day_of_month",
        coalesce(col("rhythms")[col("day_of_month")], lit(1.0)).alias("rhythm"),
        lit(end_date).alias("level_on"),
        *[
            F.round(name, 6).alias(name)
            for name in ("level", "daily_growth", "dispersion")
        ],
    )


def score(
    bronze: DataFrame, model: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Flag the days from ``start_date`` to ``end_date`` whose row count is outside the model's prediction band."""
    level = col("level") + col("daily_growth") * datediff("day", "level_on")
    expected = greatest(level * col("rhythm"), lit(0.0))
    margin = BAND_DEVIATIONS * col("dispersion") * _poisson_stddev(expected)
    return (
        count_rows_by_day(bronze, "_ingested_at", (start_date, end_date))
        .join(model, dayofmonth("day") == col("day_of_month"))
        .select(
            col("day").alias("jour"),
            "n_rows",
            expected.alias("expected_rows"),
            greatest(expected - margin, lit(0.0)).alias("lower_bound"),
            (expected + margin).alias("upper_bound"),
        )
        .withColumn(
            "is_anomaly", ~col("n_rows").between(col("lower_bound"), col("upper_bound"))
        )
    )


def _poisson_stddev(expected: Column) -> Column:
    """Return the standard deviation of a Poisson count with the given mean, with a minimum of 1."""
    return sqrt(greatest(expected, lit(1.0)))
