"""End-to-end CLI tests: loading, building, CDC ingestion, erasure and redelivery of an erased person's data."""

import csv
from itertools import count

import pytest
from pyspark.sql.functions import col

from almoner.cli import main
from almoner.cli.reporting import MODEL_REPORTS
from almoner.entities import ENTITIES, PAYMENT
from almoner.operators.frames import create_small_df
from almoner.plans.build import build
from almoner.plans.models import FACTS, MONTHLY_PAYMENTS, MONTHLY_RENT, PAYMENTS
from almoner.runs import Run
from almoner.sources.dataset import SCHEMAS
from tests.office import TABLES_WITH_INVALID_ROWS, GOODS, VALID_TABLES
from tests.support import (
    CONTRACT,
    NOW,
    to_multiset,
    make_bronze_df,
    index_by_key,
    make_cdc_envelope,
    make_message,
    make_models,
    make_payment,
)


class CliRunner:
    """Runs CLI commands against one warehouse and stores their inputs and outputs in a folder."""

    def __init__(self, warehouse, folder):
        self._warehouse = warehouse
        self._paths = (str(folder / f"file-{index}") for index in count())

    def __call__(self, *args):
        common_args = ["--warehouse", self._warehouse.root, "--at", NOW.isoformat()]
        return main([*common_args, *map(str, args)], self._warehouse.spark)

    def saved(self, df):
        path = next(self._paths)
        df.write.parquet(path)
        return path

    def output_of(self, *args):
        path = next(self._paths)
        assert self(*args, "--output", path) == 0
        return self._warehouse.spark.read.parquet(path)


@pytest.fixture
def almoner(warehouse, tmp_path):
    """Return a CLI runner for a warehouse loaded from CSV exports of ``VALID_TABLES``."""
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for name, entity in ENTITIES.items():
        with open(export_dir / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, list(entity.bronze_columns))
            writer.writeheader()
            writer.writerows(VALID_TABLES[name])
    runner = CliRunner(warehouse, tmp_path)
    assert runner("load-csv", export_dir) == 0
    return runner


def test_erased_person_is_excluded_from_all_ingestion_channels(
    spark, warehouse, almoner, capsys
):
    assert [
        almoner("monitor"),
        almoner("--mode", "strict", "--database", "served", "release"),
    ] == [0, 0]
    assert almoner("--at", "2026-12-01", "freshness") == 1

    requests_path = almoner.saved(
        create_small_df(spark, [(1, "migrant", NOW)], SCHEMAS["forget_requests"])
    )
    assert index_by_key(
        almoner.output_of("backlog", requests_path), "numero_individu", "n_rows"
    ) == {"migrant": 5}
    assert almoner("--database", "served", "forget", requests_path) == 0
    assert (
        warehouse.table("gold", FACTS).read().count()
        == spark.table(f"served.{FACTS}").count()
        == 10
    )
    capsys.readouterr()
    almoner("retired")
    assert "/bronze/prestation/" in capsys.readouterr().out

    new_payments = [
        make_payment("z erased", "migrant", GOODS, 1, "2025-01-01"),
        make_payment("z negative", "adult", GOODS, -1, "2025-01-01"),
    ]
    messages = [
        make_message(PAYMENT, offset, make_cdc_envelope(row))
        for offset, row in enumerate(new_payments)
    ]
    source_path = almoner.saved(make_bronze_df(spark, PAYMENT, new_payments))
    cdc_path = almoner.saved(create_small_df(spark, messages, SCHEMAS["cdc_messages"]))
    options = ["--recent-only", "--option", "mergeSchema", "true"]
    missing_df = almoner.output_of(
        "compare-source", PAYMENT.name, source_path, *options
    )
    assert index_by_key(missing_df, "row_id", "difference") == {
        "z negative": "not_loaded"
    }
    assert [
        almoner("ingest", PAYMENT.name, source_path),
        almoner("consume", cdc_path),
    ] == [0, 0]
    added_df = warehouse.bronze(PAYMENT.name).where("id > 'z'")
    assert index_by_key(added_df, "_source_system", "id") == {
        "postgres_src": "z negative",
        "redpanda_cdc": "z negative",
    }
    assert almoner("watch", "payment-alerts", cdc_path) == 0
    assert index_by_key(
        almoner.output_of("report", "payment-alerts"), "id", "regle"
    ) == {"z negative": "RG_14"}

    assert to_multiset(almoner.output_of("diff").select("change_kind")) == to_multiset(
        [["added"]]
    )
    assert almoner("--mode", "strict", "build") == 1
    assert "RG_14 (1)" in capsys.readouterr().err
    assert tuple(almoner.output_of("report", "largest-household").first()) == ("H2", 3)


def test_runs_only_selected_models_and_rules_and_records_history(
    warehouse, almoner, capsys
):
    assert almoner("build", "--select", FACTS, "--downstream") == 0
    published = {
        name for zone, name in warehouse.tables() if zone in ("silver", "gold")
    }
    assert published == {FACTS, MONTHLY_PAYMENTS, MONTHLY_RENT}
    assert [
        almoner("test", "--rules", "RG_17", "RG_33"),
        almoner("test", "--rules", "RG_71"),
    ] == [0, 1]
    assert "no test enforces RG_71" in capsys.readouterr().err

    pass_counts = index_by_key(
        almoner.output_of("report", "test-history"), "node", "n_pass"
    )
    assert [node for node, n_pass in pass_counts.items() if n_pass > 1] == [
        f"test.{MONTHLY_RENT}.never_true.is_doublon_loyer"
    ]
    upstream_df = almoner.output_of("report", "lineage").where(
        "exposure = 'exposure.spending'"
    )
    assert index_by_key(upstream_df, "upstream_node", "hops")[f"model.{PAYMENTS}"] == 2


def test_computes_totals_anomalies_and_contract_impact_from_warehouse(
    almoner, tmp_path, capsys
):
    assert [
        almoner("refresh-totals"),
        almoner("--at", "2026-10-02", "refresh-totals"),
    ] == [0, 0]
    assert (
        sum(
            row.nb_versements
            for row in almoner.output_of("report", "monthly-totals").collect()
        )
        == 12
    )
    assert to_multiset(
        almoner.output_of("unusual-amounts", "2025-01-06").select("id")
    ) == to_multiset([])
    assert index_by_key(
        almoner.output_of("volume-band", "2026-09-29"), "n_rows", "is_anomaly"
    ) == {0: False, 12: True}

    proposed_contract_path = tmp_path / "proposed.toml"
    proposed_contract_path.write_text("caps = { LOYER = 1000 }")
    assert almoner("impact", proposed_contract_path) == 0
    assert "|2|0|2|0|2|" in capsys.readouterr().out.replace(" ", "")


def test_sql_queries_all_zones_with_role_based_masking_and_access_logging(almoner):
    names_query = "SELECT DISTINCT nom FROM individu UNION SELECT nom FROM stg_individu"
    assert to_multiset(almoner.output_of("sql", names_query)) == to_multiset(
        [[CONTRACT.mask]]
    )
    assert to_multiset(
        almoner.output_of("--role", "dpo", "sql", names_query)
    ) == to_multiset([["Exemple"]])
    assert almoner("forget-one", "youth", 7) == 0

    access_log_df = almoner.output_of(
        "sql",
        "SELECT role_courant, pii_exposees FROM audit_access_log WHERE commande = 'sql'",
    )
    assert to_multiset(access_log_df) == to_multiset(
        [("analyste_bi", False), ("dpo", True)]
    )
    assert to_multiset(
        almoner.output_of("sql", f"SELECT count(*) AS n FROM {FACTS}")
    ) == to_multiset([[11]])


def test_scheduled_run_fails_on_check_error_even_after_building(
    spark, warehouse, almoner, capsys
):
    null_amount_df = make_bronze_df(
        spark, PAYMENT, [make_payment("no amount", "adult", GOODS, None, "2025-01-01")]
    )
    warehouse.table("bronze", PAYMENT.name).append(null_amount_df)
    assert almoner("run", "--retry-delay", 0) == 1
    assert "prestation.not_null.montant_prestation" in capsys.readouterr().err
    assert warehouse.table("gold", FACTS).read().count() == 13

    warehouse.table("bronze", "individu").delete_where(
        col("numero_individu") != "youth"
    )
    assert almoner("--at", "2026-10-01T04:00", "run", "--retry-delay", 0) == 1
    assert (
        "RG_30" in capsys.readouterr().err
        and warehouse.table("gold", FACTS).version() == 1
    )


def test_missing_export_does_not_truncate_table(warehouse, almoner, tmp_path):
    assert almoner("load-csv", tmp_path, "--tables", PAYMENT.name) == 1
    assert warehouse.bronze(PAYMENT.name).count() == 12


def test_reports_from_published_tables_match_reports_from_bronze(spark, warehouse):
    models = make_models(spark, **TABLES_WITH_INVALID_ROWS)
    build(models, warehouse, Run("build", NOW))
    published = models.published_in(warehouse)
    for name, report in MODEL_REPORTS.items():
        assert to_multiset(report(published)) == to_multiset(report(models)), name
