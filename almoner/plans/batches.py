"""Audit, roll back and replay bronze batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from almoner.entities import INGESTION_ORDER, PAYMENT, Entity
from almoner.functions.keys import null_safe_equal
from almoner.functions.money import sum_or_zero
from almoner.operators.frames import union_all
from almoner.operators.joins import semi_join, anti_join
from almoner.plans.silver import get_current_rows
from almoner.sources.provenance import BATCH_CHANNEL
from almoner.storage.table import Table
from almoner.storage.warehouse import Warehouse

# Rows that match on these columns are duplicates of the same ingested record.
_DELIVERY_KEY = ("_batch_id", "id")


def summarize_batches(bronze_payments_df: DataFrame) -> DataFrame:
    """Summarize each batch of the batch load: rows ingested, payments first seen in it, and payments still current."""
    is_batch_load = col("_source_system") == BATCH_CHANNEL
    record_counts_df = (
        bronze_payments_df.where(is_batch_load)
        .groupBy(*_DELIVERY_KEY)
        .agg(F.min("_ingested_at").alias("ingested_at"), count("*").alias("copies"))
    )
    version = struct(
        *INGESTION_ORDER, is_batch_load.alias("from_batch_load"), "montant_prestation"
    )
    first = F.min(version).withField("role", lit("first"))
    last = F.max(version).withField("role", lit("last"))
    first_and_last_df = (
        bronze_payments_df.groupBy("id")
        .agg(array(first, last).alias("ends"))
        .select(inline("ends"))
    )
    is_current = col("role") == "last"
    return (
        union_all([record_counts_df, first_and_last_df.where("from_batch_load")])
        .groupBy("_batch_id")
        .agg(
            F.min("ingested_at").alias("ingested_at"),
            F.sum("copies").alias("n_rows"),
            count("copies").alias("n_ids"),
            count_if(col("role") == "first").alias("n_first"),
            count_if(is_current).alias("n_current"),
            sum_or_zero(when(is_current, col("montant_prestation"))).alias(
                "current_amount"
            ),
        )
    )


def loaded_on(load_date: date) -> Column:
    """Return a predicate matching the rows that the batch load ingested on ``load_date``."""
    return (col("_source_system") == BATCH_CHANNEL) & (
        col("_ingested_at").cast("date") == lit(load_date)
    )


def rollback_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the quarantine table that stores an entity's rolled-back bronze rows for replay."""
    return warehouse.table("quarantine", f"rolled_back_{entity.name}")


def roll_back(bronze: Table, quarantine: Table, condition: Column) -> None:
    """Move the rows matching ``condition`` from bronze to ``quarantine``.

    Rows are quarantined before they are deleted, and only once, so the job is safe to rerun after an
    interruption at any point.
    """
    rollback_df = bronze.read().where(condition)
    quarantine.append(
        anti_join(rollback_df, quarantine.read().select(*_DELIVERY_KEY))
        if quarantine.exists()
        else rollback_df
    )
    bronze.delete_where(condition)


def replay(bronze: Table, quarantine: Table) -> None:
    """Restore the rolled-back records that are not already in bronze."""
    quarantined_df = quarantine.read()
    existing_keys_df = semi_join(
        bronze.read(near=quarantined_df), quarantined_df.select(*_DELIVERY_KEY)
    ).select(*_DELIVERY_KEY)
    bronze.append(anti_join(quarantined_df, existing_keys_df))


def compute_rollback_impact(
    removed_df: DataFrame, remaining_df: DataFrame
) -> DataFrame:
    """Classify each payment whose current row was rolled back as removed, reverted or unchanged."""

    def get_current_versions(df: DataFrame, alias: str) -> DataFrame:
        rank = struct(*INGESTION_ORDER).alias("rank")
        return get_current_rows(df, PAYMENT).select(
            "id", struct(rank, *PAYMENT.columns).alias(alias)
        )

    is_removed = col("new").isNull()
    outcome = (
        when(is_removed, "removed")
        .when(null_safe_equal("old", "new", list(PAYMENT.columns)), "unchanged")
        .otherwise("reverted")
    )
    return (
        get_current_versions(removed_df, "old")
        .join(
            get_current_versions(
                semi_join(remaining_df, removed_df.select("id")), "new"
            ),
            "id",
            "left",
        )
        .where(is_removed | (col("old.rank") > col("new.rank")))
        .select(
            "id",
            outcome.alias("outcome"),
            col("old.rank._batch_id").alias("removed_batch_id"),
            col("old.montant_prestation").alias("old_amount"),
            col("new.rank._batch_id").alias("new_batch_id"),
            col("new.montant_prestation").alias("new_amount"),
        )
    )
