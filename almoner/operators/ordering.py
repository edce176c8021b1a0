"""Skew-resistant row numbering, lag, lead and forward fill within groups of any size.

A standard window sorts a whole group in one task. Here the rows are range-partitioned by group and sort
order, which splits a large group into consecutive slices. Window functions run within each slice, and
values that cross slice boundaries come from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from almoner.storage.scratch import ScratchFolder

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and totally ordered within a group by ``order``."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        scratch: ScratchFolder,
    ) -> OrderedGroups:
        """Range-partition ``df`` into slices and materialise them, since re-evaluation could change the boundaries."""
        sliced = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(scratch.materialise(sliced), keys, order)

    @classmethod
    def by_day(
        cls, df: DataFrame, keys: Sequence[str], timestamp_col: str
    ) -> OrderedGroups:
        """Order by ``timestamp_col`` and slice by date. The boundaries are fixed, so nothing is materialised."""
        return cls(
            df.withColumn(_SLICE, col(timestamp_col).cast("date")),
            keys,
            [timestamp_col],
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, without the internal slice column."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Subsequent window operations apply only to the remaining rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_rank(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        preceding_slices = self._across.rowsBetween(Window.unboundedPreceding, -1)
        with_offsets = self._with_summary(
            count("*"), zeroifnull(F.sum("_summary").over(preceding_slices))
        )
        return self._adding(
            with_offsets, name, col("_carried") + row_number().over(self._within)
        )

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's ``value`` (lag), or null for a group's first row. ``value`` must be non-null."""
        with_boundaries = self._with_summary(
            max_by(value, struct(*self.order)), lag("_summary").over(self._across)
        )
        return self._adding(
            with_boundaries, name, coalesce(lag(value).over(self._within), "_carried")
        )

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value`` (lead), or null for a group's last row. ``value`` must be non-null."""
        with_boundaries = self._with_summary(
            min_by(value, struct(*self.order)), lead("_summary").over(self._across)
        )
        return self._adding(
            with_boundaries, name, coalesce(lead(value).over(self._within), "_carried")
        )

    def with_latest(self, name: str, value: Column) -> OrderedGroups:
        """Forward-fill the last non-null ``value`` at or before each row. This is the basis of an as-of join."""
        last_in_slice = max_by(value, when(value.isNotNull(), struct(*self.order)))
        preceding_slices = self._across.rowsBetween(Window.unboundedPreceding, -1)
        with_boundaries = self._with_summary(
            last_in_slice, last("_summary", ignorenulls=True).over(preceding_slices)
        )
        running_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._adding(
            with_boundaries,
            name,
            coalesce(last(value, ignorenulls=True).over(running_window), "_carried"),
        )

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _with_summary(self, summary: Column, carry_over: Column) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        summaries = self.sliced.groupBy(*slice_keys).agg(summary.alias("_summary"))
        return self.sliced.join(
            summaries.select(*slice_keys, carry_over.alias("_carried")), slice_keys
        )

    def _adding(self, df: DataFrame, name: str, value: Column) -> OrderedGroups:
        return replace(self, sliced=df.withColumn(name, value).drop("_carried"))
