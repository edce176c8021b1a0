from dataclasses import replace
from decimal import Decimal

import pytest

from almoner.plans.gold import FACT_COLUMNS
from almoner.plans.models import (
    CALENDAR,
    COVERAGE,
    FACTS,
    MEMBERSHIPS,
    MONTHLY_PAYMENTS,
    PERSONS,
)
from almoner.quality import checks
from almoner.quality.findings import reconcile_counts
from almoner.quality.gate import count_failures, materialize_payment_flags
from almoner.quality.suites import business_rules, rules
from almoner.reports import anomalies, audit, proposals
from almoner.storage.scratch import ScratchFolder
from tests.office import TABLES_WITH_INVALID_ROWS, GOODS, RENT, VALID_TABLES
from tests.support import (
    CONTRACT,
    to_multiset,
    index_by_key,
    day,
    make_membership,
    make_models,
    make_payment,
    make_person,
)


def test_valid_boundary_rows_pass_all_rules(spark):
    counts_df = count_failures(
        business_rules(CONTRACT),
        materialize_payment_flags(
            make_models(spark, **VALID_TABLES), ScratchFolder(spark)
        ),
    )
    assert to_multiset(counts_df.select("n_failures")) == to_multiset([[0]] * 18)


def test_each_rule_detects_its_violations(spark):
    counts_df = count_failures(
        business_rules(CONTRACT),
        materialize_payment_flags(
            make_models(spark, **TABLES_WITH_INVALID_ROWS), ScratchFolder(spark)
        ),
    )
    one_failure_per_rule = {check.rule: 1 for check in business_rules(CONTRACT)}
    assert index_by_key(counts_df, "regle", "n_failures") == one_failure_per_rule | {
        "RG_18": 2,
        "RG_24": 0,
    }


@pytest.mark.parametrize("office", [VALID_TABLES, TABLES_WITH_INVALID_ROWS])
def test_dashboard_counts_match_quality_gate_failures(spark, office):
    models = make_models(spark, **office)
    dashboard_counts = index_by_key(
        anomalies.anomaly_counts(models), "regle", "nb_anomalies"
    )
    gate_counts_df = count_failures(
        rules(CONTRACT, dashboard_counts),
        materialize_payment_flags(models, ScratchFolder(spark)),
    )
    assert len(dashboard_counts) == 15
    assert dashboard_counts == index_by_key(gate_counts_df, "regle", "n_failures")


def test_audit_report_lists_exactly_the_flagged_payments(spark):
    flagged_ids = {
        row.id
        for row in audit.flagged_payments(
            make_models(spark, **TABLES_WITH_INVALID_ROWS)
        ).collect()
    }
    uncovered_ids = {"permit expired", "unknown payee"}
    assert flagged_ids == uncovered_ids | {
        "allowance to senior",
        "premium at 17",
        "after death",
        "no permit",
    }


def test_overlapping_memberships_resolve_to_one_household_without_duplicating_payments(
    spark,
):
    memberships = [
        make_membership("a", "long", "2020-01-01"),
        make_membership("a", "visit 2", "2022-01-01", "2022-06-30"),
        make_membership("a", "visit 1", "2022-01-01", "2022-03-31"),
        make_membership("a", None, "2022-01-01", "2022-09-30"),
    ]
    expected_by_date = {
        "2019-12-31": (None, False),
        "2021-12-31": ("long", True),
        "2022-03-31": ("visit 1", True),
        "2022-04-01": ("visit 2", True),
        "2022-07-01": (None, True),
        "2022-10-01": ("long", True),
        None: (None, False),
    }
    payments = [
        make_payment(f"P-{payment_date}", "a", RENT, 1, payment_date)
        for payment_date in expected_by_date
    ]
    facts_df = make_models(spark, dossier=memberships, prestation=payments)[FACTS]
    assert facts_df.dtypes == list(FACT_COLUMNS.items())
    result_df = facts_df.select(
        "date_prestation", "numero_dossier", "is_conforme_couverture"
    )
    assert to_multiset(result_df) == to_multiset(
        (day(payment_date), *expected)
        for payment_date, expected in expected_by_date.items()
    )


def test_missing_permit_flag_is_null_for_untyped_payment_without_permit(spark):
    untyped_payments = [
        make_payment("1", "migrant", None, 1, "2025-01-01"),
        make_payment("2", "adult", None, 1, "2025-01-01"),
    ]
    facts_df = make_models(spark, **{**VALID_TABLES, "prestation": untyped_payments})[
        FACTS
    ]
    result_df = facts_df.select(
        "numero_individu",
        "is_migrant_sans_permis",
        "is_type_valide",
        "is_alerte_senior",
    )
    assert to_multiset(result_df) == to_multiset(
        [("migrant", False, None, False), ("adult", None, None, False)]
    )


def test_ingestion_time_ties_are_broken_by_highest_id_then_batch(spark):
    versions = [
        make_membership("a", "H", "2020-01-01", "2021-01-01", id=1, _batch_id="z"),
        make_membership("a", "H", "2020-01-01", "2022-01-01", id=2, _batch_id="a"),
        make_membership("a", "H", "2020-01-01", None, id=2, _batch_id="b"),
        make_membership("a", "H", "2020-01-01", "2023-01-01", id=3, at="2024-01-01"),
    ]
    current_df = make_models(spark, dossier=versions)[MEMBERSHIPS].select(
        "date_fin_normalisee", "is_actif"
    )
    assert to_multiset(current_df) == to_multiset([(day("9999-12-31"), True)])


def test_pii_is_masked_after_validation(spark):
    persons = [make_person("a", sexe="h", email=None)]
    columns = ["nom", "email", "is_navs_valide", "sexe_normalise"]
    masked_df, unmasked_df = (
        make_models(spark, role=role, individu=persons)[PERSONS].select(columns)
        for role in ("DPO", "dpo")
    )
    assert to_multiset(masked_df) == to_multiset(
        [("MASQUÉ", "MASQUÉ", True, "Non spécifié")]
    )
    assert to_multiset(unmasked_df) == to_multiset(
        [("Exemple", None, True, "Non spécifié")]
    )


def test_contract_determines_covering_permits_and_payment_type_columns(spark):
    custom_contract = replace(
        CONTRACT, permit_codes=["Z"], payment_types=[RENT, "AIDE_TRANSPORT"]
    )
    models = make_models(
        spark, custom_contract, permis=TABLES_WITH_INVALID_ROWS["permis"]
    )
    assert to_multiset(models[COVERAGE].select("reference_couverture")) == to_multiset(
        [["Z"]]
    )
    assert models[MONTHLY_PAYMENTS].columns[5:] == ["mnt_loyer", "mnt_aide_transport"]


def test_monthly_totals_distinguish_null_from_zero(spark):
    payments = [
        make_payment("1", "only null", RENT, None, "2025-01-01"),
        make_payment("2", "unknown type", "other", 6000, "2025-01-01"),
        make_payment("3", None, RENT, 5, "2025-01-01"),
    ]
    monthly_df = make_models(spark, prestation=payments)[MONTHLY_PAYMENTS]
    metric_columns = [
        "total_mensuel",
        "is_plafond_mensuel_depasse",
        "mnt_loyer",
        "mnt_prime_lamal",
    ]
    result_df = monthly_df.select("numero_individu", *metric_columns)
    expected = [
        ("only null", None, None, None, 0),
        ("unknown type", 6000, True, 0, 0),
        (None, 5, False, None, None),
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_calendar_ends_on_as_of_date(spark):
    days = make_models(spark)[CALENDAR].sort("date_jour").collect()
    assert len(days) == 2466
    assert tuple(days[4]) == (
        day("2020-01-05"),
        2020,
        1,
        1,
        "Janvier",
        7,
        True,
        day("2020-01-01"),
    )
    assert days[-1].date_jour == day("2026-10-01")
    assert (
        make_models(spark, replace(CONTRACT, month_names="ABCDEFGHIJKL"))[CALENDAR]
        .tail(1)[0]
        .nom_mois
        == "J"
    )


def test_generic_checks_handle_nulls(spark):
    payments = [
        make_payment(f"P-{n}", None, payment_type, n, None)
        for n, payment_type in enumerate([None, None, "x", "x", RENT])
    ]
    models = make_models(spark, prestation=payments)
    expected_failures = [
        (checks.not_null("prestation", "type_prestation"), 2),
        (checks.unique("prestation", "type_prestation"), 1),
        (
            checks.unique_combination(
                "prestation", "type_prestation", "numero_individu"
            ),
            2,
        ),
        (checks.within_domain("prestation", "type_prestation", [RENT]), 2),
        (checks.accepted_values("prestation", "type_prestation", [RENT]), 1),
        (checks.between("prestation", "montant_prestation", 1, 3), 2),
        (checks.between("prestation", "montant_prestation", high=3, strictly=True), 2),
        (checks.minimum_rows("prestation", 5), 0),
        (checks.minimum_rows("permis", 1), 1),
    ]
    for check, expected in expected_failures:
        assert check.failing_rows(models).count() == expected, check.name


def test_reconciliation_allows_ten_percent_loss_and_any_increase_unless_symmetric(
    spark,
):
    def get_status(gold_count, **options):
        return (
            reconcile_counts(
                spark.range(100), spark.range(gold_count), Decimal("0.1"), **options
            )
            .first()
            .status
        )

    assert [
        get_status(90),
        get_status(89),
        get_status(200),
        get_status(111, symmetric=True),
    ] == ["pass", "error", "pass", "error"]


def test_advance_is_cleared_only_by_payment_on_later_date_within_six_months(spark):
    advances = [
        make_payment(payee, payee, "AVANCE_RENTE", 1, "2025-08-31")
        for payee in ("in time", "late", "same day")
    ]
    other_payments = [
        make_payment("1", "in time", GOODS, 1, "2026-02-28"),
        make_payment("2", "late", GOODS, 1, "2026-03-01"),
        make_payment("3", "same day", GOODS, 1, "2025-08-31"),
        make_payment("undecided", "recent", "AVANCE_RENTE", 1, "2026-04-02"),
    ]
    uncleared_df = audit.lone_advances(
        make_models(spark, prestation=advances + other_payments)
    )
    assert index_by_key(uncleared_df, "id", "next_payment_date") == {
        "late": day("2026-03-01"),
        "same day": None,
    }


def test_proposals_are_compared_with_empty_contract_when_none_is_active(spark):
    payments = [
        make_payment("1", "a", RENT, 10, "2025-01-01"),
        make_payment("2", "a", "x", 1, None),
        make_payment("3", "a", None, 1, None),
    ]
    proposal = replace(CONTRACT, payment_types=[RENT], caps={}, migrant_types=[RENT])
    versions_df = proposals.build_contract_types(
        spark, dict.fromkeys(range(2, 12_000), proposal)
    )
    impact_df = proposals.assess_contract_impact(
        make_models(spark, prestation=payments), versions_df
    )
    assert to_multiset(impact_df) == to_multiset(
        (version, 1, 0, 1, 1) for version in range(2, 12_000)
    )


def test_pivot_preserves_case_and_special_characters_in_payment_types(spark, warehouse):
    payment_types = ["a.b `c`", RENT, RENT.lower()]
    payments = [
        make_payment(payment_type, "a", payment_type, i + 1, "2025-01-01")
        for i, payment_type in enumerate(payment_types)
    ]
    versions_df = proposals.build_contract_types(
        spark, {1: replace(CONTRACT, payment_types=[*payment_types, "unpaid"])}
    )
    profile_df = proposals.write_pivots(
        make_models(spark, prestation=payments), versions_df, warehouse
    )
    expected_totals = {
        "mnt_a.b `c`": 1,
        "mnt_LOYER": 2,
        "mnt_loyer": 3,
        "mnt_unpaid": 0,
    }
    assert index_by_key(profile_df, "column_name", "column_total") == expected_totals
