"""Data quality jobs: test suites, quality gates, and individual tests with their failing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from almoner.entities import MEMBERSHIP, PAYMENT, PERMIT, PERSON_NO, INGESTION_METADATA
from almoner.jobs.context import RUN_AT, open_models
from almoner.operators.frames import union_with_labels, create_small_df
from almoner.plans.build import build
from almoner.plans.models import FACTS, MEMBERSHIPS, PERMITS
from almoner.plans.publish import publish_table
from almoner.quality import findings, suites
from almoner.quality.checks import Severity
from almoner.quality.gate import (
    CheckResult,
    materialize_payment_flags,
    record_results,
    results_table,
    run_checks,
)
from almoner.runs import Mode, Run
from almoner.sources.dataset import Dataset
from almoner.storage.scratch import ScratchFolder
from almoner.storage.warehouse import Warehouse


def quality_gate(
    spark: SparkSession, data_dir: str, modes: tuple[Mode, ...] = tuple(Mode)
) -> DataFrame:
    """Test the eighteen business rules once and report, for each mode, whether they would block the run."""
    warehouse = Warehouse.temporary(spark)
    results = _run_business_rule_checks(spark, data_dir, warehouse)
    results_df = record_results(
        warehouse, results, *[Run("test", RUN_AT, mode) for mode in modes]
    )
    return results_df.select(
        "run_mode", "regle", "severity", "n_failures", "status", "run_blocked"
    )


def gate_self_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on known bad data to verify that every rule that blocks only in strict mode fires."""
    results = _run_business_rule_checks(spark, data_dir, Warehouse.temporary(spark))
    fired = {
        r.check.rule: r.blocks(Mode.STRICT)
        for r in results
        if r.check.severity is Severity.STRICT
    }
    rows = [
        (rule, has_fired, any(fired.values()), all(fired.values()))
        for rule, has_fired in fired.items()
    ]
    return create_small_df(
        spark,
        rows,
        "regle string, fired boolean, strict_fails boolean, self_test_passed boolean",
    )


def _run_business_rule_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> list[CheckResult]:
    with ScratchFolder(spark) as scratch:
        models = materialize_payment_flags(open_models(spark, data_dir), scratch)
        return run_checks(
            suites.business_rules(models.contract), models, warehouse, "gate"
        )


def full_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, run all declared source, model and catalog tests, and return one row per test."""
    models = open_models(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    catalog_columns = Dataset(spark, data_dir).read("catalog_columns")
    all_checks = [
        *suites.data_tests(models.contract),
        *suites.catalog_tests(catalog_columns, models.contract),
    ]
    build(models, warehouse, Run("test", RUN_AT), all_checks)
    results_df = results_table(warehouse).read()
    return results_df.select(
        "table_name",
        "test_name",
        "column_name",
        "regle",
        "severity",
        "n_failures",
        "status",
    )


def structural_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null and uniqueness tests on the raw bronze tables and return one row per test."""
    warehouse = Warehouse.temporary(spark)
    results = run_checks(
        suites.bronze_structure_checks(),
        open_models(spark, data_dir),
        warehouse,
        "structure",
    )
    return record_results(warehouse, results, Run("test", RUN_AT)).select(
        "table_name",
        "test_name",
        "column_name",
        "n_failures",
        (col("n_failures") == 0).alias("passed"),
    )


def bronze_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and reconcile its row count against the bronze payments."""
    models = open_models(spark, data_dir)
    facts = publish_table(models, FACTS, Warehouse.temporary(spark))
    return findings.reconcile_counts(
        models[PAYMENT.name], facts, models.contract.tolerated_loss
    )


def delivery_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each table's rows dropped between bronze and silver: duplicates, redeliveries and old versions."""
    return findings.delivery_breakdown(open_models(spark, data_dir))


def membership_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of household memberships for the same person with overlapping date ranges."""
    return _stored(
        "membership_overlaps",
        findings.overlapping_memberships(open_models(spark, data_dir)),
    )


def permit_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of permits for the same person with overlapping date ranges, including invalid permits."""
    return _stored(
        "permit_overlaps", findings.overlapping_permits(open_models(spark, data_dir))
    )


def simultaneous_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return memberships or permits with the same person and start date, which the overlap rules do not catch."""
    models = open_models(spark, data_dir)
    periods = {MEMBERSHIP.name: models[MEMBERSHIPS], PERMIT.name: models[PERMITS]}
    return union_with_labels(
        {name: findings.find_simultaneous_starts(df) for name, df in periods.items()},
        "table_name",
    )


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payees missing from the person register, with their payment counts."""
    return _stored(
        "orphan_payees", findings.orphan_payees(open_models(spark, data_dir))
    )


def duplicate_monthly_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return persons who were paid the maintenance allowance more than once in a month."""
    return _stored(
        "repeated_allowances",
        findings.repeated_allowances(open_models(spark, data_dir)),
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each permit code and payment type that the contract does not allow."""
    violations = _stored(
        "values_outside_domain",
        findings.find_out_of_domain_values(open_models(spark, data_dir)),
    )
    return violations.groupBy("regle", "valeur_hors_domaine").agg(
        count("*").alias("n_rows")
    )


def nonpositive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a zero or negative amount, along with their ingestion metadata."""
    models = open_models(spark, data_dir)
    (positive_amount_check,) = suites.rules(models.contract, ["RG_14"])
    output_columns = [
        "id",
        PERSON_NO,
        "type_prestation",
        "montant_prestation",
        "date_prestation",
        *INGESTION_METADATA,
    ]
    return _stored(
        "nonpositive_amounts",
        positive_amount_check.failing_rows(models).select(*output_columns),
    )


def person_identity_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return persons with inconsistent biographical data or an invalid national ID, excluding their PII."""
    return _stored(
        "identity_faults", findings.identity_faults(open_models(spark, data_dir))
    )


def shared_national_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of person numbers that share a national ID."""
    return findings.shared_national_ids(open_models(spark, data_dir))


def _stored(name: str, failing_rows: DataFrame) -> DataFrame:
    return Warehouse.temporary(failing_rows.sparkSession).store(
        "failures", name, failing_rows
    )
