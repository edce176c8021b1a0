"""Type 2 slowly changing dimensions (SCD2).

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null while the
version is open. Only a change in one of the *tracked* columns opens a new version.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, inline, lead, lit, struct, when

from almoner.functions.dates import timestamp_ntz_lit
from almoner.functions.keys import null_safe_equal
from almoner.operators.dedup import latest_by_key
from almoner.operators.frames import union_all
from almoner.operators.ordering import OrderedGroups


def open_versions(df: DataFrame, at: datetime) -> DataFrame:
    """Mark every row as an open version valid from ``at``."""
    return df.withColumns(
        {
            "valid_from": timestamp_ntz_lit(at),
            "valid_to": lit(None).cast("timestamp_ntz"),
        }
    )


def merge_snapshot(
    history: DataFrame,
    state: DataFrame,
    key: str,
    tracked: Sequence[str],
    at: datetime,
    close_missing: bool = False,
    rank: str | None = None,
    only_later: bool = False,
) -> DataFrame:
    """Merge the snapshot ``state``, which has one row per key, into ``history``. Closed versions are not shuffled.

    Keys missing from ``state`` stay open unless ``close_missing`` is set. An unchanged version has its ``rank``
    column updated from the snapshot. With ``only_later``, rows whose rank does not exceed the current one are ignored.
    """
    candidates = open_versions(state, at)
    is_open = col("valid_to").isNull()
    version = struct(*candidates.columns)
    joined = (
        history.where(is_open)
        .select(key, version.alias("old"))
        .join(candidates.select(key, version.alias("new")), key, "full")
    )
    old, new = col("old"), col("new")
    closed_version = old.withField("valid_to", timestamp_ntz_lit(at))
    unchanged_version = old.withField(rank, new[rank]) if rank else old
    merged_versions = (
        when(old.isNull(), array(new))
        .when(new.isNull(), array(closed_version if close_missing else old))
        .when(new[rank] <= old[rank] if only_later else lit(False), array(old))
        .when(null_safe_equal("old", "new", tracked), array(unchanged_version))
        .otherwise(array(closed_version, new))
    )
    return joined.select(inline(merged_versions)).union(
        history.where(~is_open).select(*candidates.columns)
    )


def get_snapshot_versions(
    records: DataFrame,
    key: str,
    order: Sequence[str],
    snapshot_times: Sequence[datetime],
) -> DataFrame:
    """Return the latest record for each key as of each snapshot, valid from ``valid_from`` until ``valid_to``.

    The first column of ``order`` is the arrival time. The window holds at most one row per key and snapshot.
    """
    first_visible_at = coalesce(
        *[
            when(col(order[0]) <= timestamp_ntz_lit(at), timestamp_ntz_lit(at))
            for at in sorted(snapshot_times)
        ]
    )
    visible_records = records.withColumn("valid_from", first_visible_at).dropna(
        subset=["valid_from"]
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    return latest_by_key(visible_records, [key, "valid_from"], order).withColumn(
        "valid_to", next_valid_from
    )


def mark_version_boundaries(
    changes: OrderedGroups, tracked: Sequence[str]
) -> DataFrame:
    """Flag changes that start a version in ``opens_version`` and set ``valid_to`` to the next version's ``valid_from``."""
    tracked_values = struct(*tracked)
    lagged = changes.with_previous("_before", tracked_values)
    is_new_version = ~col("_before").eqNullSafe(tracked_values)
    new_versions = lagged.where(is_new_version).with_next("valid_to", col("valid_from"))
    return (
        union_all([new_versions.rows, lagged.where(~is_new_version).rows])
        .withColumn("opens_version", is_new_version)
        .drop("_before")
    )
