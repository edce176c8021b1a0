"""Report tests using small inputs and hand-computed results. All persons and national ids are synthetic."""

from dataclasses import replace
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.jobs import audits, dashboards, monitoring, privacy, quality
from almoner.quality import suites
from almoner.sources.dataset import SCHEMAS
from tests.office import (
    ALLOWANCE,
    EMERGENCY,
    TABLES_WITH_INVALID_ROWS,
    GOODS,
    RENT,
    VALID_TABLES,
)
from tests.support import (
    NOW,
    to_multiset,
    index_by_key,
    day,
    make_membership,
    parse_timestamp,
    make_payment,
    make_permit,
    make_person,
)

JAN, FEB, MAR, APR, MAY, JUN = (day(f"2025-0{month}-01") for month in range(1, 7))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given rows to Parquet and runs a job on them; all other tables are empty."""

    def run_job(job, **tables):
        for name, schema_ddl in SCHEMAS.items():
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema_ddl))
            )
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        return job(spark, str(tmp_path))

    return run_job


def test_ghost_rent_is_flagged_from_day_after_last_member_left(run):
    members = [
        make_membership("a", "closed", "2020-01-01", "2024-06-30"),
        make_membership(None, "closed", None, "2024-12-31"),
    ]
    members += [
        make_membership("b", "alive", "2020-01-01", "2021-01-01"),
        make_membership("c", "alive", "2020-01-01"),
    ]
    members += [make_membership("d", None, "2020-01-01", "2021-01-01")]
    payment_specs = [
        ("a", "2024-12-31"),
        ("a", "2025-01-01"),
        ("a", None),
        ("b", "2025-01-01"),
        ("d", "2025-01-01"),
    ]
    rents = [
        make_payment(str(i), payee, RENT, 9, paid_on)
        for i, (payee, paid_on) in enumerate(payment_specs)
    ]
    result_df = run(audits.ghost_household_rents, dossier=members, prestation=rents)
    assert to_multiset(result_df) == to_multiset(
        [("1", "a", "closed", 9, JAN, day("2024-12-31"), 1)]
    )


def test_duplicate_rents_are_ranked_by_date_and_id_within_month(run):
    members = [
        make_membership(person_id, household_id, "2020-01-01")
        for person_id, household_id in [("a", "H"), ("b", "H"), ("c", None)]
    ]
    payment_specs = {
        "P-9": ("a", JAN),
        "P-10": ("b", JAN),
        "last": ("b", "2025-01-31"),
        "next": ("a", FEB),
    }
    payment_specs |= {"homeless": ("c", JAN), "homeless again": ("c", JAN)}
    rents = [
        make_payment(key, payee, RENT, None, str(paid_on))
        for key, (payee, paid_on) in payment_specs.items()
    ]
    assert to_multiset(
        run(audits.duplicate_rent_payments, dossier=members, prestation=rents)
    ) == to_multiset(
        [
            ("P-10", "H", JAN, "b", JAN, None, 1, 3, "P-10", True),
            ("P-9", "H", JAN, "a", JAN, None, 2, 3, "P-10", False),
            ("last", "H", JAN, "b", day("2025-01-31"), None, 3, 3, "P-10", True),
        ]
    )


def test_payments_after_death_exclude_date_of_death(run):
    persons = [
        make_person("a", died="2025-01-31"),
        make_person(None, died="2020-01-01"),
        make_person("alive"),
    ]
    payment_specs = [
        ("a", 5, "2025-01-31"),
        ("a", None, str(FEB)),
        ("a", None, str(MAR)),
        ("a", 5, None),
        (None, 5, str(FEB)),
    ]
    payments = [
        make_payment(str(i), payee, GOODS, amount, paid_on)
        for i, (payee, amount, paid_on) in enumerate(payment_specs)
    ]
    result_df = run(audits.payments_after_death, individu=persons, prestation=payments)
    assert to_multiset(result_df) == to_multiset(
        [("a", day("2025-01-31"), 2, None, FEB, MAR, 29)]
    )


def test_person_born_on_leap_day_becomes_senior_on_march_first(run):
    persons = [
        make_person("leap", born="1960-02-29"),
        make_person("young", born="1961-10-02"),
        make_person("undated", born=None),
    ]
    payment_specs = [
        ("leap", "2025-02-28"),
        ("leap", str(MAR)),
        ("leap", None),
        ("young", str(MAR)),
        ("undated", str(MAR)),
    ]
    payments = [
        make_payment(str(i), payee, ALLOWANCE, 1, paid_on)
        for i, (payee, paid_on) in enumerate(payment_specs)
    ]
    expected = [
        ("0", "leap", day("2025-02-28"), 64, 66, False, True),
        ("1", "leap", MAR, 65, 66, True, True),
    ]
    assert to_multiset(
        run(audits.senior_alert_at_payment, individu=persons, prestation=payments)
    ) == to_multiset(expected)


TABLES_WITH_NULL_PAYEE = {
    **TABLES_WITH_INVALID_ROWS,
    "prestation": [
        *TABLES_WITH_INVALID_ROWS["prestation"],
        make_payment("nobody's", None, EMERGENCY, None, None),
    ],
}


def test_alerts_by_family_aggregates_cases_persons_and_full_amounts(run):
    expected = [
        ("RG_15", 1, 1, Decimal("2500.01")),
        ("RG_19", 1, 1, Decimal("5000.01")),
        ("RG_20", 1, 1, 900),
    ]
    expected += [("RG_25", 1, 1, 300), ("RG_26", 1, 1, 50), ("RG_27", 2, 1, 50)]
    assert to_multiset(
        run(audits.alerts_by_family, **TABLES_WITH_NULL_PAYEE)
    ) == to_multiset(expected)


def test_anomaly_trend_groups_violations_by_payment_month(run):
    expected = [
        ("RG_19", JAN, 1, Decimal("5000.01")),
        ("RG_16", FEB, 1, 1800),
        ("RG_17", FEB, 1, 2400),
    ]
    expected += [
        ("RG_18", MAR, 1, 10),
        ("RG_20", MAR, 1, 900),
        ("RG_25", MAR, 1, 300),
        ("RG_10", APR, 1, 10),
    ]
    expected += [
        ("RG_14", APR, 1, 0),
        ("RG_15", APR, 1, Decimal("2500.01")),
        ("RG_27", MAY, 1, 50),
    ]
    expected += [
        ("RG_26", JUN, 1, 50),
        ("RG_18", day("2026-01-01"), 1, 10),
        ("RG_18", None, 1, 0),
    ]
    assert to_multiset(
        run(audits.anomaly_trend_monthly, **TABLES_WITH_NULL_PAYEE)
    ) == to_multiset([*expected, ("RG_27", None, 1, 0)])


# 2025-01-31 is a Friday and 2025-03-01 is a Saturday.
SPENDING = [
    make_payment("1", "a", RENT, 10, "2025-01-01"),
    make_payment("2", "a", RENT, -3, "2025-01-31"),
    make_payment("3", "a", RENT, None, "2025-03-01"),
    make_payment("4", None, None, 5, None),
]


def test_kpis_preserve_null_groups_and_null_totals(run):
    expected = [(JAN, RENT, 2, 1, 7), (MAR, RENT, 1, 1, None), (None, None, 1, 0, 5)]
    assert to_multiset(
        run(dashboards.kpi_by_type_monthly, prestation=SPENDING)
    ) == to_multiset(expected)


def test_coverage_includes_end_date_and_counts_each_payment_once(run):
    members = [
        make_membership("a", "H", "2020-01-01", str(JAN)),
        make_membership(None, "H", "2020-01-01"),
    ]
    permits = [
        make_permit("a", "B", str(JAN), str(JAN)),
        make_permit("a", "b", "2020-01-01"),
        make_permit("a", "C", None),
    ]
    result_df = run(
        dashboards.coverage_rate_monthly,
        prestation=SPENDING,
        dossier=members,
        permis=permits,
    )
    assert to_multiset(result_df) == to_multiset(
        [(JAN, 2, 1, 0.5, -3), (MAR, 1, 0, 0, 0), (None, 1, 0, 0, 5)]
    )


def test_heatmap_zero_fills_months_without_payments(run):
    expected = [("a", JAN, 2, 7), ("a", FEB, 0, 0), ("a", MAR, 1, 0)]
    assert to_multiset(
        run(dashboards.person_month_heatmap, prestation=SPENDING)
    ) == to_multiset(expected)


def test_rollup_counts_distinct_payees_and_includes_undated_payments_only_in_total(run):
    metrics_by_period = {("month", JAN): (2, 0, 1, 7), ("month", MAR): (1, 1, 1, None)}
    metrics_by_period |= {("quarter", JAN): (3, 1, 1, 7), ("year", JAN): (3, 1, 1, 7)}
    totals = {RENT: (3, 1, 1, 7), "OTHER": (1, 0, 0, 5), "ALL": (4, 1, 1, 12)}
    expected = [
        (*period, group, *metrics)
        for period, metrics in metrics_by_period.items()
        for group in (RENT, "ALL")
    ]
    expected += [("total", None, group, *metrics) for group, metrics in totals.items()]
    assert to_multiset(
        run(dashboards.spend_rollup, prestation=SPENDING)
    ) == to_multiset(expected)


def test_payment_calendar_excludes_out_of_range_dates(run):
    boundary_payments = [
        make_payment(paid_on, "a", GOODS, 1, paid_on)
        for paid_on in ("2019-12-31", "2026-10-01", "2026-10-02")
    ]
    calendar_df = run(
        dashboards.payment_calendar, prestation=SPENDING + boundary_payments
    )
    payment_days_df = calendar_df.where("nb_versements > 0").select(
        "nom_mois", "jour_semaine_iso", "is_weekend", "total_verse"
    )
    expected = [
        ("Janvier", 3, False, 10),
        ("Janvier", 5, False, -3),
        ("Mars", 6, True, 0),
        ("Octobre", 4, False, 1),
    ]
    assert to_multiset(payment_days_df) == to_multiset(expected)


def test_caseload_counts_overlapping_periods_once(run):
    members = [
        make_membership("a", "H", str(JAN), "2025-01-02"),
        make_membership("a", None, "2025-01-02", "2025-01-03"),
    ]
    members += [
        make_membership(None, "ignored", str(JAN)),
        make_membership("b", "inverted", str(FEB), str(JAN)),
    ]
    caseload_df = run(
        dashboards.daily_caseload,
        dossier=members,
        permis=[make_permit("a", "B", "2025-01-03", "2025-01-04")],
    )
    active_days_df = caseload_df.where("n_covered + n_households > 0").withColumn(
        "date_jour", F.day("date_jour")
    )
    assert to_multiset(active_days_df) == to_multiset(
        [(1, 1, 1, 0, 0, 1), (2, 1, 1, 0, 0, 1), (3, 1, 0, 0, 1, 0), (4, 1, 0, 1, 0, 0)]
    )


def test_permit_transitions_are_classified_as_overlap_contiguous_or_gap(run):
    end_dates = {
        "open": None,
        "touching": str(FEB),
        "seamless": "2025-01-31",
        "gap": "2025-01-29",
        None: None,
    }
    permits = [
        make_permit(person_id, "N", str(JAN), end_date)
        for person_id, end_date in end_dates.items()
    ]
    permits += [
        *(make_permit(person_id, "F", str(FEB)) for person_id in end_dates),
        make_permit("gap", "Z", "2025-01-30"),
    ]
    assert to_multiset(
        run(dashboards.permit_transitions, permis=permits)
    ) == to_multiset([("N", "F", 4, 4, 2, 1, 1, 2)])


def test_bronze_rows_are_classified_as_duplicate_redelivered_superseded_or_current(run):
    payments = [
        *[make_payment("1", None, None, 1, None)] * 3,
        *(make_payment("1", None, None, amount, None) for amount in (1, None)),
    ]
    empty_table_counts = [
        (name, 0, 0, 0, 0, 0) for name in ("individu", "dossier", "permis")
    ]
    assert to_multiset(
        run(quality.delivery_breakdown, prestation=payments)
    ) == to_multiset([*empty_table_counts, ("prestation", 5, 2, 1, 1, 1)])


def test_shared_national_ids_include_only_current_well_formed_ids(run):
    first_id_attrs, second_id_attrs = (
        {"navs": f"756.0000.0000.0{digit}"} for digit in "12"
    )
    persons = [
        make_person("b", **first_id_attrs),
        make_person("B", **first_id_attrs),
        make_person(None, **first_id_attrs),
        make_person("old", at=str(JAN), **first_id_attrs),
    ]
    persons += [
        make_person("old", **second_id_attrs),
        make_person("unborn", born=None, **second_id_attrs),
    ]
    persons += [
        make_person(person_id, navs=navs)
        for person_id, navs in [("w", None), ("x", None), ("y", "756"), ("z", "756")]
    ]
    expected = [
        ("b", "B", 2, True),
        ("B", "B", 2, True),
        ("old", "old", 2, False),
        ("unborn", "old", 2, False),
    ]
    assert to_multiset(
        run(quality.shared_national_ids, individu=persons)
    ) == to_multiset(expected)


def test_identity_failures_report_first_matching_reason(run):
    valid_persons = [
        make_person("a", born="1900-01-01", died="1900-01-01"),
        make_person("b", born="2026-10-01"),
        make_person("c", born=None),
    ]
    invalid_persons = [
        make_person("d", "2030-01-01", "2020-01-01"),
        make_person("e", "2026-10-02", navs=""),
        make_person(None, "1899-12-31"),
    ]
    result_df = run(
        quality.person_identity_failures,
        individu=[*valid_persons, *invalid_persons, make_person("f", navs=None)],
    ).drop("id")
    expected = [
        ("d", "RG_06", "death_before_birth"),
        ("e", "RG_06", "born_in_future"),
        ("e", "RG_28", "malformed"),
    ]
    assert to_multiset(result_df) == to_multiset(
        [*expected, (None, "RG_06", "born_too_early"), ("f", "RG_28", "missing")]
    )


def test_domain_checks_require_exact_match_and_allow_nulls(run):
    permits = [
        make_permit(str(i), code, None)
        for i, code in enumerate(["B", "b", "b", "", None])
    ]
    payments = [
        make_payment(str(payment_type), "a", payment_type, 1, None)
        for payment_type in (RENT, f"{RENT} ", None)
    ]
    expected = [("RG_09", "b", 2), ("RG_09", "", 1), ("RG_10", "LOYER ", 1)]
    assert to_multiset(
        run(quality.domain_violations, permis=permits, prestation=payments)
    ) == to_multiset(expected)


def test_simultaneous_periods_exclude_inverted_date_ranges(run):
    members = [
        make_membership(person_id, household_id, str(FEB), str(FEB))
        for person_id in ("a", None)
        for household_id in ("H", None)
    ]
    permits = [
        make_permit("a", "B", str(FEB)),
        make_permit("a", "C", str(FEB), "2025-01-31"),
    ]
    assert to_multiset(
        run(quality.simultaneous_periods, dossier=members, permis=permits)
    ) == to_multiset([("dossier", "a", FEB, 2)])


def test_erasure_request_matches_first_completion_at_or_after_request_time(run):
    requests = [
        ("a", JAN),
        ("a", FEB),
        ("a", APR),
        ("b", "2026-08-31"),
        ("b", "2026-09-01"),
        (None, JAN),
    ]
    completions = [
        ("a", JAN),
        ("a", JAN),
        ("a", "2025-03-03"),
        ("a", "2025-05-02"),
        ("b", "2026-10-02"),
        (None, FEB),
    ]
    result_df = run(
        privacy.erasure_timeliness,
        forget_requests=[
            dict(
                request_id=i,
                numero_individu=person_id,
                requested_at=parse_timestamp(str(requested_at)),
            )
            for i, (person_id, requested_at) in enumerate(requests)
        ],
        forget_completions=[
            dict(
                numero_individu=person_id,
                completed_at=parse_timestamp(str(completed_at)),
            )
            for person_id, completed_at in completions
        ],
    )
    expected = [
        (0, "on_time"),
        (30, "on_time"),
        (31, "late"),
        (31, "overdue"),
        (30, "pending"),
        (638, "unidentified"),
    ]
    assert [row[-2:] for row in result_df.sort("request_id").collect()] == expected


def make_event(key, at, command=None, role=None, inputs=None):
    nodes = inputs and [
        {"node": node, "depends_on": dependencies}
        for node, dependencies in inputs.items()
    ]
    return dict(
        invocation_id=key,
        executed_at=parse_timestamp(at),
        commande=command,
        role_courant=role,
        results=nodes,
    )


def test_pii_access_is_aggregated_by_month_and_case_sensitive_role(run):
    end_of_january = "2025-01-31 23:59:59"
    events = [
        make_event("b", end_of_january, "build", "dpo", {"x": None, "y": []}),
        make_event("a", end_of_january, "test", "dpo"),
    ]
    events += [
        make_event("c", str(FEB), "Build", "DPO"),
        make_event("d", str(FEB), "build"),
    ]
    expected = [
        (JAN, "dpo", 2, 2, 1, 2, "b"),
        (FEB, "DPO", 1, 0, 0, 0, "c"),
        (FEB, None, 1, 0, 1, 0, "d"),
    ]
    assert to_multiset(
        run(privacy.pii_access_summary, run_events=events)
    ) == to_multiset(expected)


def test_lineage_impact_uses_shortest_path_to_each_dashboard(run):
    dependencies = {
        "exposure.1": ["model", "source", None],
        "exposure.2": ["model"],
        "model": ["source"],
        "source": ["model"],
    }
    result_df = run(
        monitoring.lineage_impact,
        run_events=[
            make_event("a", str(JAN), inputs=dependencies),
            make_event("b", str(JAN)),
        ],
    )
    assert to_multiset(result_df) == to_multiset(
        [("model", 2, 2, 1), ("source", 2, 1, 2)]
    )


def make_payment_arrivals(payment_type, days):
    return [
        make_payment(
            f"{payment_type} {i}",
            "a",
            payment_type,
            1,
            None,
            at=f"2026-09-{day_of_month:02d}",
        )
        for i, day_of_month in enumerate(days)
    ]


def test_volume_drop_is_flagged_only_for_types_with_a_week_of_history(run):
    payments = (
        make_payment_arrivals(RENT, range(1, 8))
        + make_payment_arrivals(GOODS, range(1, 7))
        + make_payment_arrivals(None, range(1, 9))
    )
    scored_df = run(monitoring.volume_anomalies_by_type, prestation=payments).where(
        "day(jour) > 6"
    )
    assert to_multiset(
        scored_df.where("is_anomaly").select(F.day("jour"), "type_group", "n_rows")
    ) == to_multiset([(8, RENT, 0)])
    assert to_multiset(
        scored_df.where("type_group = 'OTHER'").select("n_rows", "mean_before")
    ) == to_multiset([(1, None), (1, 1)])


def test_nightly_monitor_allows_values_exactly_at_threshold(run):
    def make_catalog_column(at, name):
        table_metadata = {
            "branch_name": "main",
            "observed_at": at,
            "table_schema": "bronze",
            "table_name": "prestation",
        }
        return {**table_metadata, "column_name": name, "data_type": "text"}

    result_df = run(
        monitoring.nightly_source_monitor,
        individu=[make_person("a", at="2026-09-28")] * 5,
        permis=[make_permit("a", "B", None, at="2026-09-27 23:59:59")] * 2,
        prestation=make_payment_arrivals(RENT, [*range(16, 31), 30]),
        catalog_columns=[
            make_catalog_column(parse_timestamp(str(JAN)), "id"),
            make_catalog_column(NOW, "id"),
            make_catalog_column(NOW, "new"),
        ],
    )
    freshness_results = [
        ("individu", 72, "warn"),
        ("dossier", None, "error"),
        ("permis", 72, "error"),
        ("prestation", 24, "pass"),
    ]
    row_count_results = [
        ("individu", 5, "pass"),
        ("dossier", 0, "error"),
        ("permis", 2, "error"),
        ("prestation", 16, "pass"),
    ]
    expected = [
        *(("RG_02", *row) for row in freshness_results),
        *(("RG_30", *row) for row in row_count_results),
    ]
    assert to_multiset(result_df) == to_multiset(
        [
            *expected,
            ("RG_31", "prestation", 2, "warn"),
            ("RG_32", "prestation", 1, "warn"),
        ]
    )


@pytest.mark.parametrize(
    ("office", "silenced", "n_fired", "verdict"),
    [
        (TABLES_WITH_INVALID_ROWS, None, 11, (True, True)),
        (TABLES_WITH_INVALID_ROWS, "RG_26", 10, (True, False)),
        (VALID_TABLES, None, 0, (False, False)),
    ],
)
def test_gate_self_test_passes_only_if_every_blocking_rule_fires(
    run, monkeypatch, office, silenced, n_fired, verdict
):
    original_business_rules = suites.business_rules

    def get_rules_with_one_disabled(contract):
        return [
            replace(check, finds=lit(False)) if check.rule == silenced else check
            for check in original_business_rules(contract)
        ]

    monkeypatch.setattr(suites, "business_rules", get_rules_with_one_disabled)
    result_df = run(quality.gate_self_test, **office)
    fired = index_by_key(result_df, "regle", "fired")
    assert (len(fired), sum(fired.values()), fired.get(silenced, False)) == (
        11,
        n_fired,
        False,
    )
    assert to_multiset(result_df.select("strict_fails", "self_test_passed")).keys() == {
        verdict
    }
