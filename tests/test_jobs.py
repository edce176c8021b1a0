"""Tests each job on the sample tables against its reference SQL, or against its invariants if it has none."""

from bisect import bisect_left, bisect_right
from functools import partialmethod
from statistics import mean

import pyarrow.parquet as pq
import pytest

from almoner.jobs import audits, builds, dashboards, monitoring, quality, sql, streams
from almoner.jobs.__main__ import main
from almoner.jobs.registry import JOBS
from almoner.sources.dataset import Dataset
from tests.roughen import write_dirty_copy, copy_and_split_tables
from tests.support import to_multiset, index_by_key, connect_duckdb


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def rough(sample, tmp_path_factory):
    return write_dirty_copy(sample, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="module")
def scattered(rough, tmp_path_factory):
    return copy_and_split_tables(
        rough,
        tmp_path_factory.mktemp("scattered"),
        ["cdc_messages", "prestation"],
        files=3,
    )


def run_duckdb_query(folder, query):
    return connect_duckdb(folder).sql(sql.with_shared_ctes(query)).fetchall()


def to_rounded_multiset(rows):
    return to_multiset(
        [float(f"{value:.9g}") if isinstance(value, float) else value for value in row]
        for row in rows
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit_dashboard",
        "bronze_gold_reconciliation",
        "cdc_ingest_all_topics",
        "contract_driven_pivot",
        "daily_caseload",
        "household_networks",
        "lineage_upstream",
        "nightly_source_monitor",
        "strict_build",
        "volume_anomalies",
    ],
)
def test_job_handles_empty_tables(spark, sample, tmp_path, name):
    for path in sample.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), tmp_path / path.name)
    assert to_multiset(JOBS[name](spark, str(tmp_path))) == to_multiset(
        connect_duckdb(tmp_path).sql(sql.load_sql(name)).fetchall()
    )


def test_job_runs_from_cli(spark, sample, tmp_path):
    main(["source_freshness", str(sample), "--output", str(tmp_path / "result")], spark)
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


@pytest.mark.parametrize("name", sorted(JOBS.keys() & vars(streams)))
def test_streaming_job_matches_sql_with_out_of_order_micro_batches(
    spark, rough, scattered, name, monkeypatch
):
    monkeypatch.setattr(Dataset, "stream", partialmethod(Dataset.stream, batch_bytes=1))
    expected = connect_duckdb(rough).sql(sql.load_sql(name)).fetchall()
    assert to_rounded_multiset(
        JOBS[name](spark, str(scattered)).collect()
    ) == to_rounded_multiset(expected)


def test_full_suite_reports_every_declared_test(spark, rough):
    results_df = quality.full_test_suite(spark, str(rough))
    assert (
        len(to_multiset(results_df.select("table_name", "test_name", "column_name")))
        == results_df.count()
        == 43
    )
    failures_by_rule = index_by_key(
        results_df.where("regle <> 'RG_30'"), "regle", "n_failures"
    )
    assert (
        failures_by_rule.items()
        >= dict(
            run_duckdb_query(rough, "SELECT regle, n_failures FROM rule_failures")
        ).items()
    )
    pii_columns_query = """
        SELECT * FROM last_catalog
        WHERE branch_name = 'main' AND table_schema = 'gold' AND column_name IN ('nom', 'prenom', 'email', 'navs')
    """
    assert failures_by_rule["RG_33"] == len(run_duckdb_query(rough, pii_columns_query))
    assert index_by_key(
        results_df.where("status = 'error'"), "table_name", "test_name"
    ) == {
        "prestation": "not_null",
        "stg_couverture_unifiee": "not_null",
        "fct_prestations": "no_personal_columns_in_gold",
    }


def test_catalog_documents_every_gold_column(spark, rough):
    columns = builds.documented_gold_tables(spark, str(rough)).collect()
    row_counts_query = """
        SELECT 'fct_prestations', count(*) FROM facts
        UNION ALL SELECT 'agg_loyers_dossier_mensuel', count(*) FROM household_months
    """
    assert len(columns) == 21
    assert all(column.column_comment and column.table_comment for column in columns)
    assert {(column.table_name, column.table_rows) for column in columns} == set(
        run_duckdb_query(rough, row_counts_query)
    )


def test_silver_views_reflect_new_bronze_rows_but_coverage_table_does_not(spark, rough):
    stats_by_table = {
        row.table_name: row
        for row in builds.silver_catalog_views(spark, str(rough)).collect()
    }
    coverage = stats_by_table.pop("stg_couverture_unifiee")
    persons = stats_by_table["stg_individu"]
    cte_names = ("persons", "memberships", "permits", "payments")
    row_counts = [
        run_duckdb_query(rough, f"SELECT count(*) FROM {name}")[0][0]
        for name in cte_names
    ]
    assert [(row.table_kind, row.n_after) for row in stats_by_table.values()] == [
        ("view", n_rows) for n_rows in row_counts
    ]
    assert all(
        row.n_before < row.n_after and row.table_comment
        for row in stats_by_table.values()
    )
    assert (coverage.table_kind, coverage.n_before, coverage.n_masked) == (
        "table",
        coverage.n_after,
        None,
    )
    assert persons.n_masked == persons.n_after
    assert (
        persons.column_names.split(",")
        == connect_duckdb(rough).sql(sql.load_sql("silver_persons")).columns
    )


def test_approx_beneficiary_counts_are_within_five_percent(spark, rough):
    exact_counts_query = """
        SELECT grain, CASE WHEN grain <> 'total' THEN date_trunc(grain, mois)::DATE END,
            count(*), count(DISTINCT numero_individu)
        FROM (SELECT *, unnest(['month', 'quarter', 'year', 'total']) AS grain FROM payments)
        WHERE numero_individu IS NOT NULL AND mois IS NOT NULL
        GROUP BY ALL
    """
    exact_counts = {
        row[:3]: row[3] for row in run_duckdb_query(rough, exact_counts_query)
    }
    approx_counts = {
        row[:3]: row[3]
        for row in dashboards.approx_beneficiaries(spark, str(rough)).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, rough):
    sorted_amounts_query = """
        SELECT (type_prestation, year(mois)), list(montant_prestation ORDER BY montant_prestation)
        FROM payments WHERE is_type_valide AND mois IS NOT NULL AND montant_prestation > 0 GROUP BY ALL
    """
    amounts_by_group = dict(run_duckdb_query(rough, sorted_amounts_query))
    estimates = dashboards.approx_amount_quantiles(spark, str(rough)).collect()
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row.type_prestation, row.annee]
        size, tolerance = len(amounts), 0.005 * len(amounts) + 1
        assert (row.n_payments, row.max_amount) == (size, amounts[-1])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(abs(rank - quantile * size) <= tolerance for rank in ranks)


def test_amount_model_beats_per_type_median_on_held_out_payments(spark, sample):
    ((n_held_out, baseline_mae),) = run_duckdb_query(
        sample,
        """
        SELECT count(*), avg(abs(montant_prestation - guess)) FROM (
            SELECT *, median(montant_prestation) FILTER (year(mois) < 2026) OVER (PARTITION BY type_prestation) AS guess
            FROM payments WHERE is_type_valide AND montant_prestation > 0
        ) WHERE year(mois) >= 2026
        """,
    )
    predictions = audits.learned_expected_amount(spark, str(sample)).collect()
    assert len(predictions) == n_held_out
    assert (
        mean(
            abs(float(row.montant_prestation) - row.expected_amount)
            for row in predictions
        )
        <= 0.8 * baseline_mae
    )


def test_volume_model_beats_constant_baseline_on_held_out_days(spark, sample):
    q2_daily_mean_query = "SELECT count(*) / 91 FROM prestation WHERE _ingested_at >= '2026-04-01' AND _ingested_at < '2026-07-01'"
    ((baseline,),) = run_duckdb_query(sample, q2_daily_mean_query)
    predictions = monitoring.learned_volume_band(spark, str(sample)).collect()
    baseline_mae = mean(abs(row.n_rows - baseline) for row in predictions)
    assert len(predictions) == 92
    assert (
        mean(abs(row.n_rows - row.expected_rows) for row in predictions)
        <= 0.8 * baseline_mae
    )
    assert (
        mean(row.upper_bound - row.lower_bound for row in predictions)
        <= 4 * baseline_mae
    )
    assert mean(row.is_anomaly for row in predictions) <= 0.25
