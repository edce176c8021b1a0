"""Data protection jobs: PII access, retention and erasure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from almoner.contract import Contract
from almoner.entities import ENTITIES, PAYMENT, PERMIT, PERSON, PERSON_NO
from almoner.functions.money import sum_or_zero
from almoner.governance import access, erasure
from almoner.jobs.context import AS_OF, RUN_AT, SNAPSHOTS, open_models
from almoner.operators.frames import union_with_labels, create_small_df
from almoner.operators.joins import join_aggregate
from almoner.plans.build import build
from almoner.plans.forgetting import erase_persons
from almoner.plans.models import FACTS, MODELS, Models
from almoner.plans.permit_history import backfill, history_table
from almoner.plans.silver import get_current_rows
from almoner.quality.findings import overlapping_memberships
from almoner.reports import audit
from almoner.runs import Run
from almoner.session import run_in_parallel
from almoner.sources.change_feed import with_person_number
from almoner.sources.dataset import Dataset
from almoner.storage.table import Table
from almoner.storage.warehouse import Warehouse
from almoner.streaming import mirrors
from almoner.streaming.ingest import feed_quarantine_table, get_rejected_messages
from almoner.streaming.sink import run_available_now


def persons_by_role(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ("dpo", "analyste_bi")
) -> DataFrame:
    """Return the person register as visible to each role in ``roles``. Every read is logged."""
    warehouse = Warehouse.temporary(spark)
    dfs_by_role = {}
    for role in roles:
        persons = access.read_persons(
            open_models(spark, data_dir, role), warehouse, Run("read", RUN_AT)
        )
        dfs_by_role[role] = persons.select(
            PERSON_NO,
            "nom",
            "prenom",
            "email",
            "navs",
            "date_naissance",
            "is_navs_valide",
        )
    return union_with_labels(dfs_by_role, "role_courant")


def pii_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each reported run with its role and whether it exposed PII, and return the access log."""
    warehouse = Warehouse.temporary(spark)
    access.log_reported_runs(
        warehouse, Dataset(spark, data_dir).read("run_events"), Contract.load()
    )
    return access.access_log_table(warehouse).read()


def pii_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total runs and runs that exposed PII per month and role."""
    return access.monthly_summary(
        access.build_log_entries(
            Dataset(spark, data_dir).read("run_events"), Contract.load()
        )
    )


def retention_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments, flagging those older than the retention period."""
    return audit.retention(open_models(spark, data_dir))


def erasure_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return persons who requested erasure but are still in bronze, flagging overdue requests."""
    return erasure.backlog(
        open_models(spark, data_dir), Dataset(spark, data_dir).read("forget_requests")
    )


def erasure_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each erasure request with the purge that fulfilled it and whether the deadline was met."""
    requests, completions = map(
        Dataset(spark, data_dir).read, ["forget_requests", "forget_completions"]
    )
    return erasure.timeliness(
        requests, completions, Contract.load().erasure_deadline_days, RUN_AT
    )


def forget_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to a copy of bronze, rebuild, and count deleted and remaining rows per person."""
    dataset = Dataset(spark, data_dir)
    run = Run("forget", RUN_AT)
    warehouse = dataset.copy_bronze(Warehouse.temporary(spark))
    erased = erasure.forget(warehouse, dataset.read("forget_requests"), run)
    models = Models(spark, warehouse.bronze, Contract.load(), AS_OF)
    build(models, warehouse, run)

    rebuilt = models.published_in(warehouse)
    tables = {
        name: rebuilt[name]
        for name in (*ENTITIES, *MODELS)
        if PERSON_NO in rebuilt[name].columns
    }
    remaining_counts = (
        erasure.traces(erased, tables)
        .groupBy(PERSON_NO)
        .agg(F.sum("n_rows").alias("n_left"))
    )
    deleted_count_columns = [f"n_{name}" for name in ENTITIES]
    return erased.join(remaining_counts, PERSON_NO, "left").select(
        PERSON_NO,
        "n_requests",
        "first_requested_at",
        *deleted_count_columns,
        zeroifnull("n_left").alias("n_left"),
    )


def erasure_rebuild_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts and totals per type before and after applying erasure requests to a copy of bronze."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.copy_bronze(Warehouse.temporary(spark), [PAYMENT])
    snapshots = {"before": warehouse.bronze(PAYMENT.name)}
    erasure.purge(warehouse, dataset.read("forget_requests"))
    snapshots["after"] = warehouse.bronze(PAYMENT.name)

    state = col("state")
    amount = col("montant_prestation")
    payments = union_with_labels(
        {name: get_current_rows(df, PAYMENT) for name, df in snapshots.items()}, "state"
    )
    return payments.groupBy("type_prestation").agg(
        *[count_if(state == name).alias(f"n_{name}") for name in snapshots],
        *[
            sum_or_zero(when(state == name, amount)).alias(f"amount_{name}")
            for name in snapshots
        ],
    )


def warehouse_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate nine tables that reference persons, apply erasure requests to all, and count rows before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.copy_bronze(Warehouse.temporary(spark))
    requests = dataset.read("forget_requests")
    tables = _populate_stores(dataset, warehouse)

    def count_rows_by_table() -> dict[str, list[int]]:
        persons = union_with_labels(
            {name: table.read().select(PERSON_NO) for name, table in tables.items()},
            "store",
        )
        with_requests = join_aggregate(
            persons, erasure.requested_persons(requests), [PERSON_NO], "left"
        )
        table_counts = (
            with_requests.groupBy("store")
            .agg(count("*"), count("n_requests"))
            .collect()
        )
        return dict.fromkeys(tables, [0, 0]) | {
            name: counts for name, *counts in table_counts
        }

    counts_before = count_rows_by_table()
    erase_persons(warehouse, requests, Contract.load(), Run("forget", RUN_AT))
    rows = [
        (name, *counts_before[name], *counts_after)
        for name, counts_after in count_rows_by_table().items()
    ]
    return create_small_df(
        spark,
        rows,
        "store_name string, n_before long, n_requested long, n_after long, n_left long",
    )


def _populate_stores(dataset: Dataset, warehouse: Warehouse) -> dict[str, Table]:
    models = Models(dataset.spark, warehouse.bronze, Contract.load(), AS_OF)
    history = history_table(warehouse)
    overlaps = warehouse.table("failures", "membership_overlaps")
    quarantine = feed_quarantine_table(warehouse)
    write_tasks = [
        lambda: build(models, warehouse, Run("build", RUN_AT), only=[FACTS]),
        lambda: backfill(warehouse.bronze(PERMIT.name), history, SNAPSHOTS),
        lambda: overlaps.replace(overlapping_memberships(models)),
        lambda: run_available_now(
            mirrors.deduplicate_events(dataset.stream("cdc_messages"), warehouse)
        ),
        lambda: quarantine.replace(get_rejected_messages(dataset.messages())),
    ]
    run_in_parallel(dataset.spark, write_tasks)
    return {
        **{name: warehouse.table("bronze", name) for name in ENTITIES},
        "facts": warehouse.table("gold", FACTS),
        "permit_history": history,
        "test_failures": overlaps,
        "feed_events": mirrors.get_event_table(warehouse),
        "feed_quarantine": quarantine,
    }


def erasure_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources upstream of bronze from which persons who requested erasure could be re-ingested."""
    dataset = Dataset(spark, data_dir)
    sources = {
        f"src_{entity.name}": dataset.read(f"src_{entity.name}")
        for entity in (PERSON, PAYMENT)
    }
    sources["cdc_messages"] = with_person_number(
        dataset.messages(), even_if_broken=False
    )
    return erasure.traces(dataset.read("forget_requests"), sources)
