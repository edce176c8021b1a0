"""Time series with one row per calendar day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    inline,
    lit,
    make_date,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from almoner.operators.frames import union_all


def build_date_range(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return a ``day`` column with one row per date from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets.select(date_add(lit(start_date), col("id").cast("int")).alias("day"))


def period_deltas(start: Column, end: Column, measures: Mapping[str, Column]) -> Column:
    """Emit two delta rows per period: its measures on the start ``day``, and their negation the day after it ends."""
    increments = [value.alias(name) for name, value in measures.items()]
    decrements = [(-value).alias(name) for name, value in measures.items()]
    return inline(
        array(
            struct(start.alias("day"), *increments),
            struct(date_add(end, 1).alias("day"), *decrements),
        )
    )


def compute_running_totals(
    deltas: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the daily running total of every column except ``day``, from ``start_date`` to ``end_date``.

    Periods are never exploded into days: deltas are summed per day before the shuffle. Each daily sum is
    then carried forward to January 1 of every later year, so the window can be partitioned by year.
    """
    measures = [name for name in deltas.columns if name != "day"]
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]
    in_range = deltas.where(col("day") <= lit(end_date)).withColumn(
        "day", greatest("day", lit(start_date))
    )
    carry_forward_days = transform(
        sequence(F.year("day"), lit(end_date.year)),
        lambda year: greatest(make_date(year, lit(1), lit(1)), col("day")),
    )
    year_to_date = Window.partitionBy(F.year("day")).orderBy("day")
    return (
        union_all(
            [in_range, build_date_range(deltas.sparkSession, start_date, end_date)]
        )
        .groupBy("day")
        .agg(*sums)
        .select(explode(carry_forward_days).alias("day"), *measures)
        .groupBy("day")
        .agg(*sums)
        .select(
            "day", *[F.sum(name).over(year_to_date).alias(name) for name in measures]
        )
    )


def count_rows_by_day(
    df: DataFrame,
    timestamp_col: str,
    date_range: tuple[date, date] | None = None,
    by: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Count rows per ``day`` as ``n_rows``, filling missing days with 0.

    ``date_range`` defaults to the first through the last day with data. ``by`` maps additional grouping
    columns to all their possible values; each combination of values gets its own series.
    """
    day = col(timestamp_col).cast("date")
    by = by or {}
    is_in_range = (
        day.between(lit(date_range[0]), lit(date_range[1]))
        if date_range
        else day.isNotNull()
    )
    counts = (
        df.where(is_in_range)
        .groupBy(day.alias("day"), *by)
        .agg(count("*").alias("n_rows"))
    )
    if date_range:
        date_spine = build_date_range(df.sparkSession, *date_range)
    else:
        # Referencing the count keeps both uses of ``counts`` on the same plan, so the input is scanned only once.
        bounds = counts.where(col("n_rows") > 0).agg(
            F.min("day").alias("first"), F.max("day").alias("last")
        )
        date_spine = bounds.select(explode(sequence("first", "last")).alias("day"))
    for name, values in by.items():
        date_spine = date_spine.withColumn(name, explode(lit(list(values))))
    return (
        union_all([counts, date_spine])
        .groupBy("day", *by)
        .agg(zeroifnull(F.sum("n_rows")).alias("n_rows"))
    )


def score_volume_anomalies(
    counts: DataFrame,
    lookback_days: int = 14,
    min_history_days: int = 7,
    z_threshold: int = 3,
) -> DataFrame:
    """Compute the z-score of each day from ``count_rows_by_day`` against the preceding ``lookback_days``.

    A day is an anomaly if it is more than ``z_threshold`` sample standard deviations from the trailing mean;
    with zero variance, any different count is an anomaly. Days with insufficient history are never flagged.
    The flag uses exact integer arithmetic, so it does not depend on floating-point summation order.
    """
    group_cols = [name for name in counts.columns if name not in ("day", "n_rows")]
    prior_count = when(col("ahead") > 0, col("n_rows").cast("decimal(15,0)"))
    rolling_stats = (
        counts.withColumn("ahead", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("day", "ahead").alias("day"), *group_cols)
        .agg(
            F.max(when(col("ahead") == 0, col("n_rows"))).alias("n_rows"),
            count(prior_count).alias("n"),
            F.sum(prior_count).alias("total"),
            F.sum(prior_count * prior_count).alias("squares"),
        )
        .where(col("n_rows").isNotNull())
    )
    n = when(col("n") >= max(min_history_days, 2), col("n"))
    scaled_variance = n * col("squares") - col("total") * col("total")
    scaled_residual = n * col("n_rows") - col("total")
    stddev = sqrt(scaled_variance.cast("double") / (n * (n - 1)))
    return rolling_stats.select(
        "day",
        *group_cols,
        "n_rows",
        (col("total").cast("double") / n).alias("mean_before"),
        stddev.alias("stddev_before"),
        try_divide(scaled_residual.cast("double") / n, stddev).alias("z_score"),
        coalesce(
            scaled_residual * scaled_residual * (n - 1)
            > scaled_variance * n * z_threshold**2,
            lit(False),
        ).alias("is_anomaly"),
    )
