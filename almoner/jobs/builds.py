"""Jobs that publish silver and gold models: individually, as a full build, on a schedule, or to the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
)

from almoner.contract import Contract
from almoner.entities import PERSON_NO
from almoner.functions.money import TOTAL_TYPE, to_cents, to_francs
from almoner.functions.values import lookup
from almoner.jobs.context import AS_OF, LAST_RELEASE_AT, RUN_AT, open_models
from almoner.operators.frames import union_with_labels, create_small_df, union_all
from almoner.plans.build import build
from almoner.plans.chain import PipelineRun, get_latest_task_states
from almoner.plans.documentation import publish_and_register, register_silver
from almoner.plans.models import (
    COVERAGE,
    FACTS,
    MEMBERSHIPS,
    MODELS,
    MONTHLY_PAYMENTS,
    MONTHLY_RENT,
    PAYMENTS,
    PERMITS,
    PERSONS,
    Models,
    select_models,
)
from almoner.plans.publish import publish_table, publish_view
from almoner.quality import checks, suites
from almoner.quality.gate import failure_table, failures
from almoner.runs import Mode, Run
from almoner.session import run_in_parallel
from almoner.sources.dataset import Dataset
from almoner.storage.warehouse import Warehouse

SCHEDULED_RUNS = (RUN_AT, datetime(2026, 10, 5))

# Amount column for each model that has one.
_AMOUNT_COLUMNS = {
    PAYMENTS: "montant_prestation",
    FACTS: "montant_prestation",
    MONTHLY_PAYMENTS: "total_mensuel",
    MONTHLY_RENT: "total_loyer",
}


def silver_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of current persons, with validity flags and masked PII."""
    return publish_view(open_models(spark, data_dir), PERSONS)


def silver_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of current household memberships, with end dates filled in for open-ended periods."""
    return publish_view(open_models(spark, data_dir), MEMBERSHIPS)


def silver_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of current permits, with codes validated and end dates filled in for open-ended periods."""
    return publish_view(open_models(spark, data_dir), PERMITS)


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of current payments, with unknown types and excessive amounts flagged."""
    return publish_view(open_models(spark, data_dir), PAYMENTS)


def silver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the coverage period table and record rows with a null person number as failures."""
    models = open_models(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    coverage = publish_table(models, COVERAGE, warehouse)
    null_person_failures = failures(
        [checks.not_null(COVERAGE, PERSON_NO)], models.using({COVERAGE: coverage})
    )
    failure_table(warehouse, "build", COVERAGE).replace(null_person_failures)
    return coverage


def gold_fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table: each payment with its household, daily cost and seven compliance flags."""
    return publish_table(
        open_models(spark, data_dir), FACTS, Warehouse.temporary(spark)
    )


def gold_monthly_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish totals by type for each payee and month, flagging rows that exceed the monthly cap."""
    return publish_table(
        open_models(spark, data_dir), MONTHLY_PAYMENTS, Warehouse.temporary(spark)
    )


def gold_monthly_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rent totals per household and month, flagging months with multiple rent payments."""
    return publish_table(
        open_models(spark, data_dir), MONTHLY_RENT, Warehouse.temporary(spark)
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all nine models in warning mode, and return the published row counts and total amounts."""
    models = open_models(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return build(
        models,
        warehouse,
        Run("build", RUN_AT),
        suites.data_tests(models.contract),
        measure=_sizes,
    ).measured


def _sizes(published: Models) -> DataFrame:
    amounts = union_all(
        published[name].select(
            lit(model.zone).alias("zone_name"),
            lit(name).alias("table_name"),
            to_cents(expr(_AMOUNT_COLUMNS.get(name, "NULL"))).alias("cents"),
        )
        for name, model in MODELS.items()
    )
    agg_exprs = count("*").alias("n_rows"), to_francs(F.sum("cents")).alias(
        "total_amount"
    )
    metrics = {
        row.table_name: row
        for row in amounts.groupBy("zone_name", "table_name").agg(*agg_exprs).collect()
    }
    rows = [
        metrics.get(name, (model.zone, name, 0, None)) for name, model in MODELS.items()
    ]
    schema = (
        f"zone_name string, table_name string, n_rows bigint, total_amount {TOTAL_TYPE}"
    )
    return create_small_df(published.spark, rows, schema)


def strict_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build in fail-fast mode and return the status and failed rules of each model, including skipped models."""
    models = open_models(spark, data_dir)
    gate_checks = suites.build_gate_checks(models.contract)
    result = build(
        models,
        Warehouse.temporary(spark),
        Run("build", RUN_AT, Mode.STRICT),
        gate_checks,
    )
    rows = [
        (
            name,
            result.status(name),
            ",".join(result.broken_rules(name)) if name in result.built else None,
        )
        for name in MODELS
    ]
    return create_small_df(
        spark, rows, "table_name string, status string, failed_rules string"
    )


def scheduled_run(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = SCHEDULED_RUNS
) -> DataFrame:
    """Run the scheduled pipeline for each timestamp in ``times`` and return the final state of each task."""
    models = open_models(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for run_at in times:
        PipelineRun(
            models,
            warehouse,
            Run("run", run_at),
            Dataset(spark, data_dir).read("catalog_columns"),
        ).execute()
    return get_latest_task_states(warehouse).drop("attempts", "invocation_id")


def scheduled_run_tests(
    spark: SparkSession, data_dir: str, only_valid_permits: bool = True
) -> DataFrame:
    """Run the scheduled pipeline once and summarize the logged test results by rule."""
    dataset = Dataset(spark, data_dir)
    contract = replace(Contract.load(), only_valid_permits_overlap=only_valid_permits)
    warehouse = dataset.copy_bronze(Warehouse.temporary(spark))
    models = Models(spark, warehouse.bronze, contract, AS_OF)
    pipeline = PipelineRun(
        models, warehouse, Run("run", RUN_AT), dataset.read("catalog_columns")
    )
    pipeline.execute()
    category = lookup(
        col("test_name"),
        {"unique": "UNIQUE", "unique_combination": "UNIQUE", "not_null": "NOT_NULL"},
    )
    worst_status = coalesce(max_by("status", "n_failures"), lit("skipped")).alias(
        "status"
    )
    by_rule = pipeline.results().groupBy(coalesce("regle", category).alias("regle"))
    return by_rule.agg(F.sum("n_failures").alias("n_failures"), worst_status).dropna(
        subset=["regle"]
    )


def silver_catalog_views(
    spark: SparkSession, data_dir: str, database_name: str = "almoner_silver"
) -> DataFrame:
    """Register silver in the catalog and query it from a new session before and after an incremental bronze load."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    dataset.deliver(warehouse, until=LAST_RELEASE_AT)
    models = Models(spark, warehouse.bronze, Contract.load(), AS_OF)
    publish_table(models, COVERAGE, warehouse)
    database = register_silver(
        models, warehouse, database_name, f"{database_name}_sources"
    )
    reader_session = spark.newSession()
    names = select_models(["silver"])
    pii_columns = models.contract.personal_columns
    mask = models.contract.mask

    def count_rows(name: str) -> tuple[int, int | None]:
        df = reader_session.table(database.qualified(name))
        is_masked = array_size(array_remove(array(*pii_columns), mask)) == 0
        return df.agg(
            count("*"), count_if(is_masked) if name == PERSONS else lit(None)
        ).first()

    counts_before = run_in_parallel(
        reader_session, [partial(count_rows, name) for name in names]
    )
    dataset.deliver(warehouse, since=LAST_RELEASE_AT)
    counts_after = run_in_parallel(
        reader_session, [partial(count_rows, name) for name in names]
    )
    rows = []
    for name, (n_before, _), counts in zip(
        names, counts_before, counts_after, strict=True
    ):
        table_info = reader_session.catalog.getTable(database.qualified(name))
        columns = reader_session.table(database.qualified(name)).columns
        table_kind = "view" if table_info.tableType == "VIEW" else "table"
        rows.append(
            (
                name,
                table_kind,
                ",".join(columns),
                n_before,
                *counts,
                table_info.description,
            )
        )
    schema = "table_name string, table_kind string, column_names string, n_before bigint, n_after bigint"
    return create_small_df(
        spark, rows, f"{schema}, n_masked bigint, table_comment string"
    )


def documented_gold_tables(
    spark: SparkSession, data_dir: str, database_name: str = "almoner_gold"
) -> DataFrame:
    """Publish the fact and rent tables to the catalog, rebuild them, and return their metadata and row counts."""
    models = open_models(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    names = (FACTS, MONTHLY_RENT)
    publish_and_register(models, warehouse, database_name, names)
    database = publish_and_register(models, warehouse, database_name, names)
    row_counts = {
        name: spark.table(database.qualified(name)).agg(count("*").alias("table_rows"))
        for name in names
    }
    columns = database.columns(names).join(
        union_with_labels(row_counts, "table_name"), "table_name"
    )
    return columns.select(
        "table_name",
        "column_name",
        "ordinal_position",
        "data_type",
        "table_rows",
        "column_comment",
        "table_comment",
    )
