"""Data quality check suites for the warehouse. ``RG_nn`` codes are the office's business rule identifiers."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from almoner.contract import Contract, ContractError
from almoner.entities import (
    ENTITIES,
    HOUSEHOLD_NO,
    MEMBERSHIP,
    PAYMENT,
    PERMIT,
    PERSON_NO,
)
from almoner.operators.daily import count_rows_by_day, score_volume_anomalies
from almoner.operators.frames import create_small_df
from almoner.operators.periods import find_overlapping_periods
from almoner.plans.models import (
    COVERAGE,
    FACTS,
    GOLD,
    MEMBERSHIPS,
    MODELS,
    MONTHLY_PAYMENTS,
    MONTHLY_RENT,
    PAYMENTS,
    PERMITS,
    PERSONS,
    Models,
)
from almoner.plans.silver import END, START
from almoner.quality import checks, findings, monitors
from almoner.quality.catalog import MAIN_BRANCH, detect_latest_drift, personal_columns
from almoner.quality.checks import Check, Severity

WARN = Severity.WARN
STRICT = Severity.STRICT
ERROR = Severity.ERROR


def row_rules(contract: Contract) -> list[Check]:
    """Return the row-level business rules."""
    return [
        checks.flag_is(PERSONS, "is_dates_coherentes", True).graded(STRICT, "RG_06"),
        checks.flag_is(PERSONS, "is_navs_valide", True).graded(STRICT, "RG_28"),
        checks.within_domain(PERMITS, "permis", contract.permit_codes).graded(
            STRICT, "RG_09"
        ),
        checks.within_domain(
            PAYMENTS, "type_prestation", contract.payment_types
        ).graded(STRICT, "RG_10"),
        checks.between(PAYMENTS, "montant_prestation", low=0, strictly=True).graded(
            STRICT, "RG_14"
        ),
        checks.flag_is(FACTS, "is_montant_suspect", False).graded(WARN, "RG_15"),
        checks.flag_is(FACTS, "is_conforme_couverture", True).graded(WARN, "RG_18"),
        checks.flag_is(FACTS, "is_alerte_senior", False).graded(WARN, "RG_20"),
        checks.flag_is(FACTS, "is_alerte_lamal_age", False).graded(WARN, "RG_25"),
        checks.flag_is(FACTS, "is_verse_apres_deces", False).graded(STRICT, "RG_26"),
        checks.flag_is(FACTS, "is_migrant_sans_permis", False).graded(WARN, "RG_27"),
        checks.flag_is(MONTHLY_PAYMENTS, "is_plafond_mensuel_depasse", False).graded(
            WARN, "RG_19"
        ),
        checks.flag_is(MONTHLY_RENT, "is_doublon_loyer", False).graded(STRICT, "RG_17"),
    ]


def cross_table_rules() -> list[Check]:
    """Return the business rules that compare rows within or across tables."""
    return [
        Check(
            MEMBERSHIPS, "no_overlap", None, _overlapping_memberships, STRICT, "RG_13"
        ),
        Check(PERMITS, "no_overlap", None, _overlapping_permits, STRICT, "RG_29"),
        Check(
            PAYMENTS,
            "one_allowance_a_month",
            None,
            findings.repeated_allowances,
            STRICT,
            "RG_16",
        ),
        Check(
            PAYMENTS, "known_payee", PERSON_NO, findings.orphan_payees, STRICT, "RG_23"
        ),
        Check(
            FACTS,
            "reconciles_with_bronze",
            None,
            _find_excessive_row_loss,
            ERROR,
            "RG_24",
        ),
    ]


def business_rules(contract: Contract) -> list[Check]:
    """Return all eighteen business rules, sorted by rule code."""
    return sorted(
        [*row_rules(contract), *cross_table_rules()], key=lambda check: check.rule
    )


def rules(contract: Contract, rule_codes: Collection[str]) -> list[Check]:
    """Return the business rules with the given codes."""
    return filter_by_rule_codes(business_rules(contract), rule_codes)


def filter_by_rule_codes(
    suite: Sequence[Check], rule_codes: Collection[str]
) -> list[Check]:
    """Filter checks by rule code. Unknown codes raise ``ContractError`` so that a typo cannot pass silently."""
    if unknown_codes := sorted(set(rule_codes) - {check.rule for check in suite}):
        raise ContractError(f"no test enforces {', '.join(unknown_codes)}")
    return [check for check in suite if check.rule in rule_codes]


def release_checks(contract: Contract) -> list[Check]:
    """Return the business rules, with payment checks retargeted to the persisted fact table."""
    return [
        replace(check, table=FACTS) if check.table == PAYMENTS else check
        for check in business_rules(contract)
    ]


def freshness(at: datetime) -> list[Check]:
    """Return checks that fail if a bronze table is empty or exceeds the contract's freshness threshold."""
    return [
        Check(
            name,
            "fresh",
            "_ingested_at",
            partial(_find_stale_source, name, at),
            ERROR,
            "RG_02",
        )
        for name in ENTITIES
    ]


def minimum_volume_checks(contract: Contract) -> list[Check]:
    """Return minimum row count checks. A nearly empty bronze table indicates a failed load, not a lack of payments."""
    return [
        checks.minimum_rows(table, min_rows).graded(ERROR, "RG_30")
        for table, min_rows in contract.minimum_rows.items()
    ]


def build_gate_checks(contract: Contract) -> list[Check]:
    """Return the checks that gate the stages of a strict build."""
    return [*minimum_volume_checks(contract), *business_rules(contract)]


def model_structure_checks() -> list[Check]:
    """Return the key uniqueness, not-null and accepted-values checks for the models."""
    suite = [
        checks.not_null(MEMBERSHIPS, END),
        checks.not_null(COVERAGE, PERSON_NO),
        checks.accepted_values(
            COVERAGE, "source_couverture", [MEMBERSHIP.name, PERMIT.name]
        ),
    ]
    for name, model in MODELS.items():
        if len(model.key) == 1:
            suite += [
                checks.unique(name, *model.key),
                checks.not_null(name, *model.key),
            ]
        elif model.key:
            suite.append(checks.unique_combination(name, *model.key))
    return suite


def bronze_structure_checks() -> list[Check]:
    """Return checks that profile raw bronze tables for nulls and duplicate keys."""
    return [
        *[
            checks.not_null(table, column)
            for table, entity in ENTITIES.items()
            for column in entity.columns
        ],
        *[checks.unique(table, "id") for table in ENTITIES],
        *[
            checks.unique_combination(entity.name, *entity.business_key)
            for entity in (MEMBERSHIP, PERMIT)
        ],
    ]


def model_tests(contract: Contract) -> list[Check]:
    """Return the key, not-null and row-level checks."""
    return [
        checks.not_null(PAYMENT.name, "montant_prestation"),
        *model_structure_checks(),
        *row_rules(contract),
    ]


def data_tests(contract: Contract) -> list[Check]:
    """Return all checks that a build runs on the bronze tables and the models."""
    volume_check = Check(
        PAYMENTS,
        "usual_daily_volume",
        "_ingested_at",
        _find_anomalous_days,
        WARN,
        "RG_31",
    )
    return [
        *minimum_volume_checks(contract),
        volume_check,
        *model_tests(contract),
        *cross_table_rules(),
    ]


def source_alarms(catalog: DataFrame, at: datetime) -> list[Check]:
    """Return the previous-day volume and schema drift checks for payments. Each reports at most one failure."""
    changes = sort_array(collect_list(struct("column_name", "change_kind"))).alias(
        "changes"
    )
    drift = (
        detect_latest_drift(catalog, "bronze", PAYMENT.name)
        .groupBy("observed_at")
        .agg(changes)
    )

    def find_volume_anomaly(models: Models) -> DataFrame:
        return monitors.score_previous_day_volume(models[PAYMENT.name], at).where(
            "is_anomaly"
        )

    return [
        Check(
            PAYMENT.name,
            "usual_volume_yesterday",
            "_ingested_at",
            find_volume_anomaly,
            WARN,
            "RG_31",
        ),
        Check(
            PAYMENT.name, "unchanged_schema", None, lambda _models: drift, WARN, "RG_32"
        ),
    ]


def no_pii_in_gold_check() -> Check:
    """Build a check that fails for each gold column whose name the contract lists as PII."""

    def find_pii_columns(models: Models) -> DataFrame:
        pii_columns = models.contract.personal_columns
        violations = [
            (name, column)
            for name in GOLD
            for column in models[name].columns
            if column in pii_columns
        ]
        return create_small_df(
            models.spark, violations, "table_name string, column_name string"
        )

    return Check(
        FACTS, "no_personal_columns_in_gold", None, find_pii_columns, ERROR, "RG_33"
    )


def catalog_tests(
    catalog: DataFrame, contract: Contract, branch: str = MAIN_BRANCH
) -> list[Check]:
    """Return the schema drift and PII checks, which read a branch's catalog metadata rather than table data."""
    drift = detect_latest_drift(catalog, "bronze", PAYMENT.name, branch)
    pii_columns = personal_columns(
        catalog.where(col("branch_name") == branch), "gold", contract.personal_columns
    )
    return [
        Check(
            PAYMENT.name, "stable_schema", None, lambda _models: drift, WARN, "RG_32"
        ),
        Check(
            FACTS,
            "no_personal_columns_in_gold",
            None,
            lambda _models: pii_columns.where("is_blocking"),
            ERROR,
            "RG_33",
        ),
    ]


def _overlapping_memberships(models: Models) -> DataFrame:
    return _overlap_failures(models[MEMBERSHIPS], HOUSEHOLD_NO)


def _overlapping_permits(models: Models) -> DataFrame:
    permit_filter = (
        col("is_permis_valide")
        if models.contract.only_valid_permits_overlap
        else lit(True)
    )
    return _overlap_failures(models[PERMITS].where(permit_filter), "permis")


def _overlap_failures(periods: DataFrame, label: str) -> DataFrame:
    """Return both periods of each overlapping pair, counting one failure per pair on the later period."""
    overlaps = find_overlapping_periods(
        periods.select("id", PERSON_NO, label, START, END), PERSON_NO, START, END
    )
    return overlaps.withColumnRenamed("n_pairs", "n_failures")


def _find_stale_source(name: str, at: datetime, models: Models) -> DataFrame:
    return monitors.check_source_health(models, at, [name]).where(
        col("status") == "error"
    )


def _find_excessive_row_loss(models: Models) -> DataFrame:
    counts = findings.reconcile_counts(
        models[PAYMENT.name], models[FACTS], models.contract.tolerated_loss
    )
    return counts.where(col("status") == "error")


def _find_anomalous_days(models: Models) -> DataFrame:
    return score_volume_anomalies(
        count_rows_by_day(models[PAYMENTS], "_ingested_at")
    ).where("is_anomaly")
