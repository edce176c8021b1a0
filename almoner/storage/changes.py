"""Detect rows added or removed since a table version. Incremental jobs track versions, never timestamps."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from almoner.functions.keys import checksum, is_flat
from almoner.operators.joins import net_moves, semi_join
from almoner.operators.sieve import is_large
from almoner.storage.files import Folder
from almoner.storage.scratch import ScratchFolder
from almoner.storage.table import Table


@dataclass(frozen=True)
class ChangeSet:
    """A table's current ``version`` and ``rows``, plus the rows added or removed since a base version (``touched``).

    ``touched`` is ``None`` if the changes are unknown because the base version has expired or never existed.
    """

    version: int
    rows: DataFrame
    touched: DataFrame | None
    has_removals: bool

    def to_merge(self, key: str) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows to upsert and the keys to delete first, for a target with one row per ``key``."""
        if not self.has_removals:
            return self.touched, None
        return semi_join(self.rows, self.touched.select(key)), self.touched.select(key)


def get_changes_since(table: Table, version: int, scratch: ScratchFolder) -> ChangeSet:
    """Diff the table's current parts against ``version``, ignoring rows that only moved between parts."""
    current = table.manifest()
    previous = table.log.at_version(table.name, min(version, current.version))
    added = current.parts.keys() - previous.parts.keys()
    removed = previous.parts.keys() - current.parts.keys()
    if not 0 < version <= current.version or not all(
        Folder(table.spark, path).exists() for path in removed
    ):
        return ChangeSet(current.version, table.scan(current), None, has_removals=True)

    def read_parts(parts: set[str]) -> DataFrame:
        return table.scan(replace(current, parts=dict.fromkeys(sorted(parts))))

    if not removed:
        return ChangeSet(
            current.version, table.scan(current), read_parts(added), has_removals=False
        )
    old_df = read_parts(removed)
    new_df = read_parts(added)
    if current.partition_by and is_flat(current.schema) and is_large(old_df):
        old_df, new_df = _prune_unchanged_partitions(
            old_df, new_df, current.partition_by, scratch
        )
    changed_df = scratch.materialise(net_moves(old_df, new_df).drop("_sign"))
    return ChangeSet(
        current.version, table.scan(current), changed_df, has_removals=True
    )


def _prune_unchanged_partitions(
    old_df: DataFrame, new_df: DataFrame, partition_by: str, scratch: ScratchFolder
) -> list[DataFrame]:
    """Drop partitions with matching row counts and checksums from both inputs. These are aggregated map-side."""
    dfs = [df.withColumn("_partition", expr(partition_by)) for df in (old_df, new_df)]
    aggregates = count("*").alias("n_rows"), F.sum(
        checksum(old_df.columns).cast("decimal(28,0)")
    ).alias("checksum")
    diff_df = net_moves(*[df.groupBy("_partition").agg(*aggregates) for df in dfs])
    changed_partitions_df = scratch.materialise(diff_df.select("_partition"))
    return [semi_join(df, changed_partitions_df).drop("_partition") for df in dfs]
