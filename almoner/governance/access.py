"""Append-only access log recording each run's role and command, and whether PII was exposed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, struct, zeroifnull

from almoner.contract import Contract
from almoner.entities import ENTITIES
from almoner.functions.dates import month_start
from almoner.functions.values import in_domain, null_to_false
from almoner.operators.frames import create_small_df
from almoner.plans.models import MODELS, PERSONS, Models
from almoner.plans.silver import mask_personal_data
from almoner.runs import Run
from almoner.storage.table import Table
from almoner.storage.warehouse import Warehouse

_SCHEMA = (
    "invocation_id string, executed_at timestamp_ntz, commande string, role_courant string, "
    "pii_exposees boolean, nb_noeuds int"
)


def access_log_table(warehouse: Warehouse) -> Table:
    """Return the access log table, which is created on first write."""
    return warehouse.table("audit", "access_log")


def log_run(
    warehouse: Warehouse, run: Run, contract: Contract, role: str, n_nodes: int
) -> None:
    """Append an access log entry for an Almoner run."""
    entry = (
        run.id,
        run.at,
        run.command,
        role,
        contract.exposes_personal_data(role),
        n_nodes,
    )
    access_log_table(warehouse).append(
        create_small_df(warehouse.spark, [entry], _SCHEMA)
    )


def build_log_entries(run_events_df: DataFrame, contract: Contract) -> DataFrame:
    """Convert run events to access log entries."""
    return run_events_df.select(
        "invocation_id",
        "executed_at",
        "commande",
        "role_courant",
        null_to_false(in_domain(col("role_courant"), contract.authorised_roles)).alias(
            "pii_exposees"
        ),
        zeroifnull(array_size("results")).alias("nb_noeuds"),
    )


def log_reported_runs(
    warehouse: Warehouse, run_events_df: DataFrame, contract: Contract
) -> None:
    """Append entries for the run events, skipping invocation IDs that are already logged."""
    table = access_log_table(warehouse)
    entries_df = build_log_entries(run_events_df, contract)
    table.append(
        entries_df.join(table.read(), "invocation_id", "left_anti")
        if table.exists()
        else entries_df
    )


def monthly_summary(entries_df: DataFrame) -> DataFrame:
    """Return counts of runs, PII exposures, builds and nodes, plus the latest run ID, per month and role."""
    return entries_df.groupBy(
        month_start(col("executed_at").cast("date")).alias("mois"), "role_courant"
    ).agg(
        count("*").alias("n_runs"),
        count_if("pii_exposees").alias("n_exposing"),
        count_if(col("commande") == "build").alias("n_builds"),
        F.sum("nb_noeuds").alias("n_nodes"),
        F.max(struct("executed_at", "invocation_id"))["invocation_id"].alias(
            "last_invocation_id"
        ),
    )


def read_persons(models: Models, warehouse: Warehouse, run: Run) -> DataFrame:
    """Log the access and return the persons model, masked according to ``models.role``."""
    log_run(warehouse, run, models.contract, models.role, n_nodes=1)
    return models[PERSONS]


def create_views(models: Models, warehouse: Warehouse, run: Run) -> None:
    """Log a SQL session and register the tables as temporary views, masked according to ``models.role``.

    Bronze tables and models keep their names; history, audit and failure tables are prefixed with their zone.
    """
    views = {name: models[name] for name in (*ENTITIES, *MODELS)}
    for (zone, name), table in warehouse.tables().items():
        if zone in ("history", "audit", "failures"):
            views[f"{zone}_{name}"] = table.read()
    log_run(warehouse, run, models.contract, models.role, len(views))
    for name, df in views.items():
        mask_personal_data(df, models.contract, models.role).createOrReplaceTempView(
            name
        )
