"""SCD Type 2 history of residence permits, with point-in-time lookups by payment date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    date_add,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from almoner.entities import INGESTION_ORDER, PERMIT, PERSON_NO
from almoner.functions.dates import fill_open_end, timestamp_ntz_lit
from almoner.functions.keys import surrogate_key
from almoner.operators.dedup import latest_by_key
from almoner.operators.history import merge_snapshot, open_versions
from almoner.operators.timeline import (
    RankedPeriodLookup,
    SkewConfig,
    latest_first,
    point_in_time_join,
)
from almoner.storage.changes import get_changes_since
from almoner.storage.manifests import Marks
from almoner.storage.partitions import by_key_range
from almoner.storage.scratch import ScratchFolder
from almoner.storage.table import Table, commit
from almoner.storage.warehouse import Warehouse

# A change in any of these columns is a status change and opens a new version.
TRACKED_COLUMNS = ("permis", "date_debut", "date_fin")

# Holds the ingestion order of the last row that confirmed a version.
_LAST_DELIVERY = "last_delivery"


def history_table(warehouse: Warehouse) -> Table:
    """Return the table that snapshots are merged into. Closed versions go in a partition that later snapshots skip."""
    partition_by = f"if(valid_to IS NULL, string({by_key_range('id')}), 'closed')"
    return warehouse.table("history", PERMIT.name, partition_by)


def get_permit_versions(history: Table) -> DataFrame:
    """Return every version in the history with a stable surrogate key."""
    return (
        history.read()
        .select(surrogate_key("id", "valid_from").alias("scd_id"), "*")
        .drop(_LAST_DELIVERY)
    )


def take_snapshot(
    permits: DataFrame,
    history: Table,
    at: datetime,
    only_new: bool = False,
    marks: Marks | None = None,
) -> None:
    """Merge bronze rows into the history as of ``at``, unless it already has a snapshot at or after that time.

    The input must hold every ingested version of the permits it includes. With ``only_new``, it holds only new
    rows, which apply only if ingested after the last one the history saw. Permits absent from the input are unchanged.
    """
    last_snapshot_at = history.marks().get("snapshot")
    if last_snapshot_at and at <= datetime.fromisoformat(last_snapshot_at):
        return
    snapshot = latest_by_key(permits, ["id"], INGESTION_ORDER)
    snapshot = snapshot.select(
        *PERMIT.columns, struct(*INGESTION_ORDER).alias(_LAST_DELIVERY)
    )
    merge = partial(
        merge_snapshot,
        state=snapshot,
        key="id",
        tracked=TRACKED_COLUMNS,
        at=at,
        rank=_LAST_DELIVERY,
        only_later=only_new,
    )
    edit = (
        history.rewrite(open_versions(permits, at), merge)
        if last_snapshot_at
        else history.replacement(open_versions(snapshot, at))
    )
    commit([edit], {**(marks or {}), "snapshot": at.isoformat()})


def snapshot_new_commits(bronze: Table, history: Table, at: datetime) -> None:
    """Take an incremental snapshot of the permits with bronze inserts or deletes since the last snapshot."""
    with ScratchFolder(bronze.spark) as scratch:
        changes = get_changes_since(
            bronze, int(history.marks().get("bronze", 0)), scratch
        )
        permits = changes.rows if changes.touched is None else changes.to_merge("id")[0]
        take_snapshot(
            permits,
            history,
            at,
            not changes.has_removals,
            {"bronze": str(changes.version)},
        )


def backfill(
    bronze_permits: DataFrame, history: Table, snapshot_times: Iterable[datetime]
) -> None:
    """Backfill snapshots for past times, each from the rows ingested since the previous one."""
    ingested_at = col("_ingested_at")
    for previous_at, at in pairwise([None, *sorted(snapshot_times)]):
        is_new = (
            lit(True)
            if previous_at is None
            else ingested_at > timestamp_ntz_lit(previous_at)
        )
        take_snapshot(
            bronze_permits.where(is_new & (ingested_at <= timestamp_ntz_lit(at))),
            history,
            at,
            only_new=True,
        )


def join_permit_history(
    payments: DataFrame, versions: DataFrame, skew_config: SkewConfig
) -> DataFrame:
    """Add the payee's ``permit_id`` and permit code from ``versions``, as of the start of the payment date.

    A version matches the days within both the permit's period and its own validity period, so later corrections
    never change the result. If several permits match, the latest start date is chosen, then the highest id.
    """
    permit_lookup = RankedPeriodLookup(
        versions.dropna(subset=["date_debut"]),
        value=struct(col("id").alias("permit_id"), "permis"),
        start=greatest(
            col("date_debut"), date_add(_last_day_begun_before("valid_from"), 1)
        ),
        end=least(fill_open_end(col("date_fin")), _last_day_begun_before("valid_to")),
        precedence=[latest_first(col("date_debut")), bitwise_not("id")],
    )
    joined = point_in_time_join(
        payments, PERSON_NO, "date_prestation", {"recorded": permit_lookup}, skew_config
    )
    return joined.select(*payments.columns, "recorded.*")


def _last_day_begun_before(timestamp_col: str) -> Column:
    return (col(timestamp_col) - expr("INTERVAL 1 MICROSECOND")).cast("date")
