"""Detect, resolve and merge overlapping date periods per key. Bounds are inclusive and never open-ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    struct,
    when,
    year,
)

from almoner.operators.joins import join_aggregate


def find_overlapping_periods(
    periods: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Return the periods involved in an overlap and count the overlaps without enumerating pairs.

    Periods a and b with the same key overlap if a starts strictly before b and ends on or after b's start. ``n_pairs``
    counts the pairs in which a period is b, so it sums to the total pair count. Windows run over one row per key and day.
    """
    is_multi_day = (col(end) > col(start)).cast("int")
    deltas = array(
        struct(
            col(start).alias("day"), lit(1).alias("starting"), lit(0).alias("change")
        ),
        struct(
            date_add(start, 1).alias("day"),
            lit(0).alias("starting"),
            is_multi_day.alias("change"),
        ),
        struct(
            date_add(end, 1).alias("day"),
            lit(0).alias("starting"),
            (-is_multi_day).alias("change"),
        ),
    )
    valid_periods = periods.dropna(subset=[key, start])
    key_window = Window.partitionBy(key).orderBy("day")
    start_days = (
        valid_periods.select(key, inline(deltas))
        .groupBy(key, "day")
        .agg(F.sum("starting").alias("starting"), F.sum("change").alias("change"))
        .withColumn("n_pairs", F.sum("change").over(key_window))
        .where(col("starting") > 0)
        .withColumn(
            "overlapped_from",
            lead(when(col("n_pairs") > 0, col("day"))).over(key_window),
        )
        .where("n_pairs > 0 OR overlapped_from IS NOT NULL")
        .select(key, col("day").alias(start), "n_pairs", "overlapped_from")
    )
    has_overlap = (col("n_pairs") > 0) | (col(end) >= col("overlapped_from"))
    return (
        join_aggregate(valid_periods, start_days, [key, start])
        .where(has_overlap)
        .drop("overlapped_from")
    )


def find_overlapping_pairs(
    periods: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Return the pairs that ``find_overlapping_periods`` counts, as the key and two structs ``a`` and ``b``.

    A self-join would compare all periods of a key with each other. Instead, each period is joined to the
    years in which an overlap starts, then to their overlap start dates (at most 366 per year), and finally to
    the periods starting on those dates. Cost scales with the actual overlaps, and hot keys are spread across tasks.
    """
    valid_periods = periods.where(isnotnull(key) & isnotnull(start))
    max_prior_end = F.max(end).over(
        Window.partitionBy(key)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_years = (
        valid_periods.groupBy(key, start)
        .agg(F.max(end).alias(end))
        .withColumn("reached", max_prior_end)
        .where(col(start) <= col("reached"))
        .groupBy(key, year(start).alias("year"))
        .agg(collect_list(start).alias("days"))
    )
    period_struct = struct(*[name for name in periods.columns if name != key])
    a_start = col(f"a.{start}")
    a_end = col(f"a.{end}")
    day = col("day")
    return (
        join_aggregate(
            valid_periods.select(key, period_struct.alias("a")), overlap_years, [key]
        )
        .where(col("year").between(year(a_start), year(a_end)))
        .repartition(
            int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions")), key, "a"
        )
        .withColumn("day", explode("days"))
        .where((a_start < day) & (day <= a_end))
        .join(
            valid_periods.select(
                key, col(start).alias("day"), period_struct.alias("b")
            ),
            [key, "day"],
        )
        .select(key, "a", "b")
    )


def resolve_overlaps(periods: DataFrame, key: str) -> DataFrame:
    """Split periods (day numbers ``since`` to ``until``) into disjoint intervals with the minimum active ``claim``.

    The timeline is divided into aligned blocks of 2**level days. At the level of the highest bit in which its
    two boundaries differ, a period is a suffix of one block plus a prefix of the next. At each level, the claims
    active on a day are therefore those that open on or before it in its block and those that close after it,
    which takes two running minima. Periods are never self-joined or collected. Boundaries are aggregated before
    the shuffle, so a key's task gets at most one row per level and day, however many periods the key has.
    """
    block_window = Window.partitionBy(
        key, "asked_level", expr("shiftright(day, asked_level)")
    )
    later_in_block = block_window.orderBy(desc("day")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    min_opened = F.min(expr("if(level = asked_level, opens, NULL)")).over(
        block_window.orderBy("day")
    )
    min_closing_later = F.min(expr("if(level = asked_level, closes, NULL)")).over(
        later_in_block
    )
    next_boundary = lead("day").over(Window.partitionBy(key).orderBy("day"))
    boundaries = periods.selectExpr(
        key,
        "least(length(bin(since ^ (until + 1))) - 1, 31) AS level",
        "stack(2, since, claim, NULL, until + 1, NULL, claim) AS (day, opens, closes)",
    )
    return (
        boundaries.groupBy(key, "level", "day")
        .agg(F.min("opens").alias("opens"), F.min("closes").alias("closes"))
        .withColumn("levels", collect_set("level").over(Window.partitionBy(key)))
        .withColumn("asked_level", explode("levels"))
        .select(key, "day", least(min_opened, min_closing_later).alias("claim"))
        .groupBy(key, "day")
        .agg(F.min("claim").alias("claim"))
        .select(
            key, col("day").alias("since"), (next_boundary - 1).alias("until"), "claim"
        )
        .where("claim IS NOT NULL")
    )


def merge_periods(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Merge overlapping or adjacent periods into numbered spells, with the gap before each (gaps and islands).

    Periods with a null key or start, or that end before they start, are ignored.
    """
    key_window = Window.partitionBy(key).orderBy(start)
    max_prior_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = col("gap")
    return (
        periods.where(col(key).isNotNull() & (col(start) <= col(end)))
        .groupBy(key, start)
        .agg(F.max(end).alias(end), count("*").alias("n_periods"))
        .withColumn("gap", datediff(start, max_prior_end) - 1)
        .withColumn(
            "spell_no", count_if(gap.isNull() | (gap > 0)).over(key_window).cast("int")
        )
        .groupBy(key, "spell_no")
        .agg(
            F.min(start).alias("spell_start"),
            F.max(end).alias("spell_end"),
            F.sum("n_periods").alias("n_periods"),
            F.max(when(gap > 0, gap)).alias("gap_days_before"),
        )
    )
