"""Tests for schema drift, PII column and schema contract checks, using handwritten catalog snapshots."""

from pyspark.sql.functions import day

from almoner.operators.frames import create_small_df
from almoner.quality import catalog, suites
from almoner.quality.gate import count_failures
from almoner.sources.dataset import SCHEMAS
from tests.support import (
    CONTRACT,
    to_multiset,
    index_by_key,
    make_models,
    parse_timestamp,
)


def make_observations_df(spark, *snapshots):
    """Build catalog rows for the payment table from ``(branch, timestamp, zone, {column: type})`` snapshots."""
    rows = [
        (
            branch,
            parse_timestamp(observed_at),
            zone,
            "prestation",
            name,
            position,
            data_type,
        )
        for branch, observed_at, zone, columns in snapshots
        for position, (name, data_type) in enumerate(columns.items())
    ]
    return create_small_df(spark, rows, SCHEMAS["catalog_columns"])


def test_schema_drift_is_reported_once_within_and_across_days(spark):
    observations_df = make_observations_df(
        spark,
        ("main", "2025-01-01 08:00", "bronze", {"id": "text", "amount": "numeric"}),
        ("main", "2025-01-01 12:00", "bronze", {"amount": "text", "id": "text"}),
        ("main", "2025-01-05", "bronze", {"ID": "text", "amount": "text"}),
        ("main", "2025-01-06", "gold", {"id": "text"}),
        ("feature", "2025-01-03", "bronze", {"other": "date"}),
    )
    drift_df = catalog.detect_schema_drift(observations_df, "bronze").select(
        day("observed_at"), "column_name", "change_kind"
    )
    removed_columns = [(6, "ID", "removed"), (6, "amount", "removed")]
    assert to_multiset(drift_df) == to_multiset(
        [
            (1, "amount", "retyped"),
            (5, "id", "removed"),
            (5, "ID", "added"),
            *removed_columns,
        ]
    )
    latest_drift = {
        branch: catalog.detect_latest_drift(
            observations_df, "bronze", "prestation", branch
        )
        for branch in ("main", "feature")
    }
    assert (latest_drift["main"].count(), latest_drift["feature"].count()) == (2, 0)


def test_only_current_exact_match_pii_columns_on_main_are_blocking(spark):
    observations_df = make_observations_df(
        spark,
        ("main", "2025-01-01", "gold", {"navs": "text"}),
        (
            "main",
            "2025-01-02",
            "gold",
            {"email": "text", "NOM": "text", "nom_mois": "text"},
        ),
        ("main", "2025-01-02", "silver", {"prenom": "text"}),
        ("feature", "2025-01-01", "gold", {"nom": "text"}),
    )
    pii_columns_df = catalog.personal_columns(
        observations_df, "gold", CONTRACT.personal_columns
    )
    assert index_by_key(pii_columns_df, "column_name", "is_blocking") == {
        "email": True,
        "NOM": False,
        "nom": True,
    }
    failure_counts_df = count_failures(
        suites.catalog_tests(observations_df, CONTRACT), make_models(spark)
    )
    assert index_by_key(failure_counts_df, "regle", "n_failures") == {
        "RG_32": 0,
        "RG_33": 1,
    }


def test_schema_contract_is_checked_per_branch(spark):
    observations_df = make_observations_df(
        spark,
        ("sound", "2025-01-01", "gold", {"amount": "numeric", "id": "text"}),
        (
            "edited",
            "2025-01-01",
            "gold",
            {"id": "bigint", "amount": "numeric", "extra": "date"},
        ),
        ("unbuilt", "2025-01-01", "bronze", {"id": "text"}),
    )
    violations_df = catalog.find_contract_violations(
        observations_df,
        "gold",
        "prestation",
        {"id": "string", "amount": "decimal(12,2)"},
    )
    expected_edited = [
        ("edited", "id", "wrong_type"),
        ("edited", "extra", "unexpected"),
    ]
    expected_unbuilt = [("unbuilt", "id", "missing"), ("unbuilt", "amount", "missing")]
    assert to_multiset(
        violations_df.select("branch_name", "column_name", "problem")
    ) == to_multiset(expected_edited + expected_unbuilt)
