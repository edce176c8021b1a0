"""Point-in-time lookups by key and date, without join fan-out.

A range join of events to periods yields one row per matching period, costs events times periods for a
hot key, and needs another shuffle of the events to pick one match. Instead, all lookups for a key are
merged into one timeline of non-overlapping intervals. Every event then matches at most one row, in a
single join.

Period bounds are inclusive. Rows with a null key or bound, or that end before they start, are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from almoner.operators.frames import union_all
from almoner.operators.periods import resolve_overlaps
from almoner.operators.salting import NUM_SALTS, KeySalter
from almoner.storage.scratch import ScratchFolder

BUCKET_DAYS = 366

_EPOCH = date(1970, 1, 1)

# Sentinel epoch days that sort before and after every valid date.
_DAWN, _DUSK = -(2**30), 2**30


@dataclass(frozen=True)
class StaticLookup:
    """Looks up ``value`` from the key's single row, regardless of the event date, even when it is null."""

    rows: DataFrame
    value: Column

    def stretches(self, key: str) -> DataFrame:
        """Return one unbounded interval per key."""
        return _select_intervals(
            self.rows, key, lit(_DAWN), lit(_DUSK), self.value.alias("value")
        )


@dataclass(frozen=True)
class AnyPeriodLookup:
    """Yields true on dates covered by at least one period. A key should have few periods with the same start."""

    rows: DataFrame
    start: Column
    end: Column

    def stretches(self, key: str) -> DataFrame:
        """Return the periods without resolving overlaps, since the timeline tracks the one that ends last."""
        return _select_intervals(
            self.rows,
            key,
            unix_date(self.start),
            unix_date(self.end),
            lit(True).alias("value"),
        )


@dataclass(frozen=True)
class RankedPeriodLookup:
    """Looks up ``value`` from the period covering the date. Overlaps resolve to the lowest ``precedence``, then value."""

    rows: DataFrame
    value: Column
    start: Column
    end: Column
    precedence: Sequence[Column] = ()

    def stretches(self, key: str) -> DataFrame:
        """Return non-overlapping intervals per key, trimming each period to the days on which it ranks first."""
        ranked_value = struct(*self.precedence, self.value.alias("value")).alias(
            "claim"
        )
        intervals_df = _select_intervals(
            self.rows, key, unix_date(self.start), unix_date(self.end), ranked_value
        )
        return resolve_overlaps(intervals_df, "_key").select(
            "_key", "since", "until", "claim.value"
        )


Lookup = StaticLookup | AnyPeriodLookup | RankedPeriodLookup


def latest_first(date_col: Column) -> Column:
    """Return a precedence expression that ranks later dates first."""
    return -unix_date(date_col)


@dataclass(frozen=True)
class SkewConfig:
    """Controls how a key's events are distributed across tasks. It does not affect the results.

    Hot keys are salted and bucketed by year within ``busy_span``, the date range containing most events.
    Bucketing also limits the number of timeline rows that each event of a hot key is compared with.
    """

    busy_span: tuple[date, date]
    salting: KeySalter

    def bucket(self, key: str, epoch_day: Column) -> Column:
        """Return the year bucket of an epoch day for hot keys. Days outside ``busy_span`` are clamped to it."""
        min_day, max_day = ((bound - _EPOCH).days for bound in self.busy_span)
        clamped_day = greatest(least(epoch_day, lit(max_day)), lit(min_day))
        return self.salting.if_hot(key, floor((clamped_day - min_day) / BUCKET_DAYS))


def point_in_time_join(
    events_df: DataFrame,
    key: str,
    date_col: str,
    lookups: Mapping[str, Lookup],
    skew_config: SkewConfig,
) -> DataFrame:
    """Add one column per entry of ``lookups``, holding its value as of the event date, or null."""
    return Timeline.of(key, lookups, ScratchFolder(events_df.sparkSession)).at(
        events_df, key, date_col, skew_config
    )


@dataclass(frozen=True)
class Timeline:
    """Merged lookups, materialised so that joins can reuse them and Spark can plan with their actual size."""

    rows: DataFrame
    names: Sequence[str]

    @classmethod
    def of(
        cls, key: str, lookups: Mapping[str, Lookup], scratch: ScratchFolder
    ) -> Timeline:
        """Merge and materialise the lookups."""
        return cls(scratch.materialise(merge_lookups(key, lookups)), list(lookups))

    def at(
        self, events_df: DataFrame, key: str, date_col: str, skew_config: SkewConfig
    ) -> DataFrame:
        """Add the value of every lookup as of each event's date, or null if there is no match."""
        event_day = coalesce(unix_date(date_col), lit(_DAWN))
        buckets = explode(
            sequence(
                skew_config.bucket("_key", col("_since")),
                skew_config.bucket("_key", col("_until")),
            )
        )
        timeline_df = (
            skew_config.salting.repeat(self.rows, "_key")
            .withColumn("_bucket", buckets)
            .alias("timeline")
        )
        salted_df = (
            skew_config.salting.salt(events_df, key)
            .withColumn("_bucket", skew_config.bucket(key, event_day))
            .alias("events")
        )
        join_conditions = [
            _composite_join_key("events", key)
            == _composite_join_key("timeline", "_key"),
            col(key) == col("_key"),
            event_day.between(col("_since"), col("_until")),
        ]
        value_cols = [
            when(event_day <= col(f"_{name}.until"), col(f"_{name}.value")).alias(name)
            for name in self.names
        ]
        return (
            salted_df.join(timeline_df, join_conditions, "left")
            .select("events.*", *value_cols)
            .drop("_salt", "_bucket")
        )


def _composite_join_key(table_alias: str, key: str) -> Column:
    """Combine key, bucket and salt into one integer, which the join sorts much faster than strings with a common prefix."""
    return expr(
        f"xxhash64({key}) ^ ({table_alias}._bucket * {NUM_SALTS} + {table_alias}._salt)"
    )


def _select_intervals(
    df: DataFrame, key: str, since: Column, until: Column, *extra_cols: Column
) -> DataFrame:
    intervals_df = df.select(
        col(key).alias("_key"), since.alias("since"), until.alias("until"), *extra_cols
    )
    return intervals_df.where("_key IS NOT NULL AND since <= until")


def merge_lookups(key: str, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Return one row per key and interval start, with each lookup's latest-ending interval started by then."""
    intervals_df = union_all(
        lookup.stretches(key).selectExpr(
            "_key", "since AS _since", f"struct(until, value) AS _{name}"
        )
        for name, lookup in lookups.items()
    )
    window = Window.partitionBy("_key").orderBy("_since")
    running_max_cols = [
        F.max(f"_{name}").over(window).alias(f"_{name}") for name in lookups
    ]
    last_day = greatest("_since", *[f"_{name}.until" for name in lookups])
    return (
        intervals_df.select(
            "_key",
            "_since",
            lead("_since").over(window).alias("_next"),
            *running_max_cols,
        )
        .withColumn("_until", least(col("_next") - 1, last_day))
        .where("_since <= _until")
        .drop("_next")
    )
