"""Schema checks on snapshots of the warehouse catalog.

A snapshot is the set of rows with the same ``branch_name`` and ``observed_at``. Each row describes one column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    desc,
    explode,
    lit,
    translate,
    when,
)

from almoner.operators.frames import create_small_df, union_all
from almoner.operators.ordering import OrderedGroups
from almoner.sources.dataset import SCHEMAS
from almoner.storage.warehouse import Warehouse

MAIN_BRANCH = "main"
OBSERVED_ZONES = ("bronze", "silver", "gold")

# Maps Spark type names to catalog type names where they differ.
CATALOG_TYPES = {
    "string": "text",
    "int": "integer",
    "decimal": "numeric",
    "timestamp_ntz": "timestamp",
}

_SNAPSHOT_KEY = ["branch_name", "observed_at"]


def snapshot_schemas(
    warehouse: Warehouse, at: datetime, branch: str = MAIN_BRANCH
) -> DataFrame:
    """Record the current schemas of the warehouse tables and return all snapshots so far."""
    columns = [
        (branch, at, zone, name, column, position, _to_catalog_type(dtype))
        for (zone, name), table in warehouse.tables().items()
        if zone in OBSERVED_ZONES
        for position, (column, dtype) in enumerate(table.read().dtypes, start=1)
    ]
    audit_table = warehouse.table("audit", "catalog_columns")
    audit_table.append(
        create_small_df(warehouse.spark, columns, SCHEMAS["catalog_columns"]),
        {branch: at.isoformat()},
    )
    return audit_table.read()


def get_latest_snapshots(catalog: DataFrame) -> DataFrame:
    """Return the latest snapshot timestamp for each branch."""
    return catalog.groupBy("branch_name").agg(F.max("observed_at").alias("observed_at"))


def detect_schema_drift(catalog: DataFrame, zone: str) -> DataFrame:
    """Return the columns in a zone that were added, removed or retyped between consecutive snapshots of a branch."""
    ordered_snapshots = OrderedGroups.by_day(
        catalog.select(*_SNAPSHOT_KEY).distinct(), ["branch_name"], "observed_at"
    )
    return _diff_snapshots(
        catalog,
        zone,
        ordered_snapshots.with_previous(
            "previous_at", col("observed_at")
        ).rows.dropna(),
    )


def detect_latest_drift(
    catalog: DataFrame, zone: str, table: str, branch: str = MAIN_BRANCH
) -> DataFrame:
    """Return a table's schema drift between the last two snapshots of a branch."""
    branch_catalog = catalog.where(col("branch_name") == branch)
    last_two = (
        branch_catalog.select(*_SNAPSHOT_KEY)
        .distinct()
        .orderBy(desc("observed_at"))
        .limit(2)
    )
    bounds = [
        F.max("observed_at").alias("observed_at"),
        F.min("observed_at").alias("previous_at"),
    ]
    snapshot_pair = (
        last_two.groupBy("branch_name").agg(*bounds).where("previous_at < observed_at")
    )
    return _diff_snapshots(
        branch_catalog.where(col("table_name") == table), zone, snapshot_pair
    )


def _diff_snapshots(
    catalog: DataFrame, zone: str, snapshot_pairs: DataFrame
) -> DataFrame:
    """Return the schema changes from ``previous_at`` to ``observed_at`` for each of a branch's ``snapshot_pairs``.

    Each catalog row is joined to the pairs that start or end with its snapshot, so that an aggregation replaces
    a full outer self-join. The catalog compresses so well that Spark would underestimate its size and broadcast
    it, so a sort-merge join is forced and the result is repartitioned before the aggregation sorts it.
    """
    seen_at = col("seen_at")
    old_type = col("old_type")
    new_type = col("new_type")
    change_kind = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .otherwise("retyped")
    )
    group_keys = [*_SNAPSHOT_KEY, "previous_at", "table_name", "column_name"]
    return (
        catalog.where(col("table_schema") == zone)
        .withColumnRenamed("observed_at", "seen_at")
        .hint("merge")
        .join(
            snapshot_pairs.withColumn(
                "seen_at", explode(array("previous_at", "observed_at"))
            ),
            ["branch_name", "seen_at"],
        )
        .repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(
            F.max(when(seen_at == col("previous_at"), col("data_type"))).alias(
                "old_type"
            ),
            F.max(when(seen_at == col("observed_at"), col("data_type"))).alias(
                "new_type"
            ),
        )
        .where(~old_type.eqNullSafe(new_type))
        .select(*group_keys, change_kind.alias("change_kind"), old_type, new_type)
    )


def personal_columns(
    catalog: DataFrame, zone: str, forbidden_names: Iterable[str]
) -> DataFrame:
    """Find forbidden column names in a zone's latest snapshots, ignoring case. Only exact matches are blocking."""
    column_name = col("column_name")
    forbidden_names = list(forbidden_names)
    is_forbidden = translate(column_name, ascii_uppercase, ascii_lowercase).isin(
        forbidden_names
    )
    return (
        catalog.where((col("table_schema") == zone) & is_forbidden)
        .join(get_latest_snapshots(catalog), _SNAPSHOT_KEY)
        .select(
            *_SNAPSHOT_KEY,
            "table_name",
            column_name,
            column_name.isin(forbidden_names).alias("is_blocking"),
        )
    )


def find_contract_violations(
    catalog: DataFrame, zone: str, table: str, expected_schema: Mapping[str, str]
) -> DataFrame:
    """Return the differences between ``expected_schema`` and a table's latest snapshot on each branch."""
    latest_snapshots = get_latest_snapshots(catalog)
    type_map = create_map(
        *[
            lit(item)
            for name, dtype in expected_schema.items()
            for item in (name, _to_catalog_type(dtype))
        ]
    )
    expected = latest_snapshots.select(
        "branch_name", explode(type_map).alias("column_name", "expected_type")
    )
    actual = (
        catalog.where((col("table_schema") == zone) & (col("table_name") == table))
        .join(latest_snapshots, _SNAPSHOT_KEY)
        .select("branch_name", "column_name", col("data_type").alias("actual_type"))
    )
    expected_type = col("expected_type")
    actual_type = col("actual_type")
    problem = (
        when(actual_type.isNull(), "missing")
        .when(expected_type.isNull(), "unexpected")
        .otherwise("wrong_type")
    )
    return (
        union_all([expected, actual])
        .groupBy("branch_name", "column_name")
        .agg(
            F.max(expected_type).alias("expected_type"),
            F.max(actual_type).alias("actual_type"),
        )
        .where(~expected_type.eqNullSafe(actual_type))
        .select(
            "branch_name",
            "column_name",
            problem.alias("problem"),
            expected_type,
            actual_type,
        )
    )


def _to_catalog_type(spark_type: str) -> str:
    return CATALOG_TYPES.get(spark_type.partition("(")[0], spark_type)
