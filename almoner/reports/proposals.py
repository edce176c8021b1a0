"""Evaluate proposed data contract versions against actual payments before adopting one."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from almoner.contract import Contract
from almoner.entities import PERSON_NO
from almoner.functions.keys import quote_identifier
from almoner.functions.money import TOTAL_TYPE, sum_or_zero
from almoner.functions.values import null_to_false
from almoner.operators.frames import create_small_df, union_all
from almoner.operators.joins import join_aggregate
from almoner.plans.gold import pivot_payee_months
from almoner.plans.models import PAYMENTS, PERMITS, Models
from almoner.session import run_in_parallel
from almoner.sources.dataset import SCHEMAS
from almoner.storage.scratch import ScratchFolder, materialise
from almoner.storage.warehouse import Warehouse

CURRENT_CONTRACT_VERSION = 1

_TYPE_COLUMN = "type_prestation"
_PIVOT_SCHEMA = f"contract_version int, column_name string, n_rows bigint, n_nonzero bigint, column_total {TOTAL_TYPE}"


def build_contract_types(
    spark: SparkSession, contracts_by_version: Mapping[int, Contract]
) -> DataFrame:
    """Build the ``contract_types`` table, with one row per contract version and allowed payment type."""
    rows = [
        (
            version,
            type_name,
            Decimal(contract.caps[type_name]) if type_name in contract.caps else None,
            type_name in contract.migrant_types,
        )
        for version, contract in contracts_by_version.items()
        for type_name in contract.payment_types
    ]
    return create_small_df(spark, rows, SCHEMAS["contract_types"])


def assess_contract_impact(models: Models, contract_types: DataFrame) -> DataFrame:
    """Count the payments each version would flag, and those whose result would differ from the current contract.

    Payments are pre-aggregated by the columns the rules depend on, then joined only to the versions that list
    their type. Counts for unlisted types are derived from the totals.
    """
    evaluated_payments = models.judge(
        models[PAYMENTS].dropna(subset=[_TYPE_COLUMN]), PERMITS
    )
    current_types = contract_types.where(
        col("contract_version") == CURRENT_CONTRACT_VERSION
    )
    payment_groups = materialise(
        join_aggregate(
            evaluated_payments.groupBy(
                _TYPE_COLUMN, "montant_prestation", "has_permit"
            ).count(),
            current_types,
            [_TYPE_COLUMN],
            "left",
        )
        .withColumn("so_far", when(col("contract_version").isNotNull(), _rule_flags()))
        .drop("contract_version", "plafond", "reserve_migrants")
    )

    def count_payments(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    flags = _rule_flags()
    is_currently_listed = col("so_far").isNotNull()
    n_with_type, n_currently_listed = payment_groups.agg(
        count_payments(lit(True)), count_payments(is_currently_listed)
    ).first()
    n_no_longer_listed = n_currently_listed - count_payments(is_currently_listed)
    return (
        union_all(
            [
                join_aggregate(payment_groups, contract_types, [_TYPE_COLUMN]),
                contract_types,
            ]
        )
        .groupBy("contract_version")
        .agg(
            (n_with_type - count_payments(lit(True))).alias("n_invalid"),
            count_payments(flags["is_suspect"]).alias("n_suspect"),
            count_payments(flags["lacks_permit"]).alias("n_without_permit"),
            (
                count_payments(~flags.eqNullSafe(col("so_far"))) + n_no_longer_listed
            ).alias("n_changed"),
        )
    )


def _rule_flags() -> Column:
    return struct(
        null_to_false(col("montant_prestation") > col("plafond")).alias("is_suspect"),
        null_to_false(col("reserve_migrants") & ~col("has_permit")).alias(
            "lacks_permit"
        ),
    )


def write_pivots(
    models: Models, contract_types: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write a monthly pivot table for each contract version, then read it back and profile its amount columns.

    Payments are aggregated once across the types of all versions; each table is a projection of that result.
    Only the type names are collected to the driver, since they become column names.
    """
    types_by_version = dict(
        contract_types.groupBy("contract_version")
        .agg(sort_array(collect_set(_TYPE_COLUMN)))
        .collect()
    )
    if not types_by_version:
        return create_small_df(models.spark, [], _PIVOT_SCHEMA)
    all_types = sorted(set(chain.from_iterable(types_by_version.values())))
    column_by_type = {
        type_name: f"type_{index}" for index, type_name in enumerate(all_types)
    }
    payments = models.facts_from().dropna(subset=[PERSON_NO, "date_prestation"])
    pivoted = pivot_payee_months(
        payments, {column: type_name for type_name, column in column_by_type.items()}
    )

    # Type names may differ only by case, so a case-sensitive session is needed to distinguish their columns.
    session = models.spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    target = Warehouse(session, warehouse.root)

    def write_and_profile(
        version: int, payment_types: list[str], monthly_df: DataFrame
    ) -> list[tuple]:
        amount_columns = [
            zeroifnull(column_by_type[type_name]).alias(f"mnt_{type_name}")
            for type_name in payment_types
        ]
        table = target.store(
            "proposals",
            f"monthly_v{version}",
            monthly_df.select(PERSON_NO, "mois", *amount_columns),
        )
        return [
            (version, *profile)
            for profile in _profile_columns(table.drop(PERSON_NO, "mois"))
        ]

    with ScratchFolder(models.spark) as scratch:
        path = scratch.new_path()
        pivoted.write.parquet(path)
        monthly_df = session.read.schema(pivoted.schema).parquet(path)
        profiles = run_in_parallel(
            session,
            [
                partial(write_and_profile, *entry, monthly_df)
                for entry in types_by_version.items()
            ],
        )
    return create_small_df(models.spark, chain.from_iterable(profiles), _PIVOT_SCHEMA)


def _profile_columns(df: DataFrame) -> list[tuple]:
    """Return each column's name, row count, non-zero count and sum, computed in a single aggregation."""
    agg_exprs = [
        struct(
            count("*"),
            count_if(col(quote_identifier(name)) != 0),
            sum_or_zero(quote_identifier(name)),
        )
        for name in df.columns
    ]
    return [
        (name, *stats)
        for name, stats in zip(df.columns, df.agg(*agg_exprs).first(), strict=True)
    ]
