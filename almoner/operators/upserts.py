"""Upsert changes into a table that has one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from almoner.operators.dedup import earliest_by_key, latest_by_key
from almoner.operators.frames import union_all
from almoner.operators.joins import semi_join, anti_join


@dataclass(frozen=True)
class MergeRule:
    """Defines which row to keep per key: the latest (or earliest) by ``order``, or the incoming row if no order is set."""

    keys: Sequence[str]
    order: Sequence[str] = ()
    keep_earliest: bool = False

    def survivors(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` to one row per key according to ``order``."""
        return (earliest_by_key if self.keep_earliest else latest_by_key)(
            df, self.keys, self.order
        )

    def merge(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Upsert ``changes_df`` into ``target_df``. Target rows whose key has no change skip deduplication."""
        changed_keys_df = changes_df.select(*self.keys)
        upserts_df = (
            self.survivors(
                union_all([semi_join(target_df, changed_keys_df), changes_df])
            )
            if self.order
            else changes_df
        )
        return union_all([anti_join(target_df, changed_keys_df), upserts_df])
