"""Tests for builds, quality gates, releases and the scheduled pipeline, including failures and reruns."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from almoner import ContractError, Mode, Models, Run
from almoner.entities import ENTITIES
from almoner.governance.access import access_log_table
from almoner.operators.frames import create_small_df
from almoner.plans.build import build
from almoner.plans.chain import PipelineRun
from almoner.plans.documentation import (
    DESCRIPTIONS,
    publish_and_register,
    register_silver,
)
from almoner.plans.gold import FACT_COLUMNS
from almoner.plans.models import (
    CALENDAR,
    FACTS,
    MODELS,
    MONTHLY_PAYMENTS,
    MONTHLY_RENT,
    PERMITS,
    PERSONS,
)
from almoner.plans.publish import publish_table
from almoner.plans.release import write_audit_publish
from almoner.quality import gate, suites
from almoner.sources.dataset import SCHEMAS
from tests.office import TABLES_WITH_INVALID_ROWS, GOODS, VALID_TABLES
from tests.support import (
    CONTRACT,
    NOW,
    to_multiset,
    make_bronze_df,
    index_by_key,
    make_models,
    make_payment,
    make_permit,
)

PAID_AFTER_DEATH = {
    **VALID_TABLES,
    "prestation": [
        *VALID_TABLES["prestation"],
        make_payment("late", "deceased", GOODS, 5, "2025-07-01"),
    ],
}


def test_strict_build_skips_tables_downstream_of_failure(spark, warehouse):
    checks = suites.build_gate_checks(CONTRACT)
    valid_build = build(
        make_models(spark, **VALID_TABLES),
        warehouse,
        Run("build", NOW, Mode.STRICT),
        checks,
    )
    assert {valid_build.status(name) for name in MODELS} == {"ok"}

    failed_build = build(
        make_models(spark, **PAID_AFTER_DEATH),
        warehouse,
        Run("build", NOW, Mode.STRICT),
        checks,
    )
    not_ok = {
        name: failed_build.status(name)
        for name in MODELS
        if failed_build.status(name) != "ok"
    }
    assert not_ok == {
        FACTS: "failed",
        MONTHLY_PAYMENTS: "skipped",
        MONTHLY_RENT: "skipped",
    }
    assert failed_build.broken_rules(FACTS) == ["RG_26"]
    assert [
        warehouse.table("gold", name).version() for name in (CALENDAR, MONTHLY_RENT)
    ] == [2, 1]
    assert access_log_table(warehouse).read().count() == 2


def test_low_volume_source_blocks_only_dependent_models(spark, warehouse):
    models = make_models(
        spark, **{**VALID_TABLES, "individu": VALID_TABLES["individu"][:4]}
    )
    result = build(
        models,
        warehouse,
        Run("build", NOW, Mode.STRICT),
        suites.minimum_volume_checks(CONTRACT),
    )
    assert set(MODELS) - set(result.built) == {
        PERSONS,
        FACTS,
        MONTHLY_PAYMENTS,
        MONTHLY_RENT,
    }


def test_quality_gate_stores_failures_without_pii_and_overwrites_on_rerun(
    spark, warehouse
):
    checks = suites.rules(CONTRACT, ["RG_06", "RG_28"])
    failure_table = gate.failure_table(warehouse, "gate", PERSONS)

    results = gate.run_checks(
        checks,
        make_models(spark, role="dpo", **TABLES_WITH_INVALID_ROWS),
        warehouse,
        "gate",
    )
    failures = index_by_key(failure_table.read(), "numero_individu", "details")
    assert failures.keys() == {"unborn", "bad id"}
    assert not any(
        pii in details
        for details in failures.values()
        for pii in ("Exemple", "Alix", "@", "756.")
    )
    gate.enforce_quality_gate(results, Mode.WARN)
    with pytest.raises(gate.QualityGateError, match=r"RG_06 \(1\), RG_28 \(1\)"):
        gate.enforce_quality_gate(results, Mode.STRICT)

    gate.enforce_quality_gate(
        gate.run_checks(checks, make_models(spark, **VALID_TABLES), warehouse, "gate"),
        Mode.STRICT,
    )
    assert failure_table.read().isEmpty()


@pytest.mark.parametrize(
    ("name", "damage", "complaint"),
    [
        (
            FACTS,
            lambda df: df.withColumnRenamed("montant_par_jour", "cout"),
            "montant_par_jour is absent",
        ),
        (FACTS, lambda df: df.withColumn("montant_par_jour", lit(1.0)), "is double"),
        (
            CALENDAR,
            lambda df: df.withColumn("Email", lit(None).cast("string")),
            "personal columns: Email",
        ),
        (CALENDAR, lambda df: df.union(df), "repeated or null"),
        (
            CALENDAR,
            lambda df: df.limit(1).withColumn("date_jour", lit(None).cast("date")),
            "repeated or null",
        ),
    ],
)
def test_model_violating_contract_is_not_published(
    spark, warehouse, name, damage, complaint
):
    models = make_models(spark)
    with pytest.raises(ContractError, match=complaint):
        publish_table(models.using({name: damage(models[name])}), name, warehouse)
    assert not warehouse.table("gold", name).exists()
    assert warehouse.table("gold", name).retired_parts() == []


def test_overlap_check_stores_both_periods_and_can_filter_to_valid_permits(
    spark, warehouse
):
    start_dates = {
        "N": "2020-01-01",
        "unknown": "2020-02-01",
        "F": "2020-12-31",
        "B": "2021-01-01",
    }
    permits = [
        make_permit("a", code, start, "2020-12-31")
        for code, start in start_dates.items()
    ]
    for only_valid, expected_codes, n_pairs in [
        (False, {"N", "unknown", "F"}, 3),
        (True, {"N", "F"}, 1),
    ]:
        models = make_models(
            spark,
            replace(CONTRACT, only_valid_permits_overlap=only_valid),
            permis=permits,
        )
        (result,) = gate.run_checks(
            suites.rules(CONTRACT, ["RG_29"]), models, warehouse, "gate"
        )
        failures = [
            json.loads(row.details)
            for row in gate.failure_table(warehouse, "gate", PERMITS).read().collect()
        ]
        assert {row["permis"]: row["date_debut"] for row in failures} == {
            code: start_dates[code] for code in expected_codes
        }
        assert result.n_failures == n_pairs and all(
            row["id"] and row["date_fin_normalisee"] for row in failures
        )


def test_excessive_row_loss_blocks_release_even_in_warn_mode(spark, warehouse):
    models_with_duplicates = make_models(
        spark, prestation=VALID_TABLES["prestation"] * 2
    )
    assert (
        write_audit_publish(
            models_with_duplicates, warehouse, Run("release", NOW)
        ).blocking_failures
        == 1
    )
    assert warehouse.gold() == {}


def make_chain(models, warehouse, run):
    return PipelineRun(
        models,
        warehouse,
        run,
        create_small_df(models.spark, [], SCHEMAS["catalog_columns"]),
    )


@pytest.mark.parametrize(
    ("hours", "persons", "stale", "error"),
    [
        (68.001, VALID_TABLES["individu"], 4, "RG_02"),
        (68, VALID_TABLES["individu"][1:2], 0, "RG_30"),
    ],
)
def test_stale_or_low_volume_sources_stop_pipeline_before_build(
    spark, warehouse, hours, persons, stale, error
):
    models = make_models(spark, **{**VALID_TABLES, "individu": persons})
    pipeline = make_chain(models, warehouse, Run("run", NOW + timedelta(hours=hours)))
    assert not pipeline.execute() and pipeline.errors() == [error]
    assert index_by_key(pipeline.states().dropna(), "task", "measure") == {
        "freshness": stale
    }
    assert {zone for zone, _ in warehouse.tables()} == {"audit", "failures"}
    downstream_results_df = pipeline.results().where("task != 'freshness'")
    assert to_multiset(downstream_results_df.select("status", "n_failures")).keys() == {
        ("skipped", None)
    }


def test_silver_views_are_masked_documented_and_current_in_new_session(
    spark, warehouse
):
    def append_to_bronze(tables):
        for name, entity in ENTITIES.items():
            warehouse.table("bronze", name).append(
                make_bronze_df(spark, entity, tables[name])
            )

    append_to_bronze(VALID_TABLES)
    register_silver(
        Models(spark, warehouse.bronze, CONTRACT, NOW.date()),
        warehouse,
        "shown",
        "hidden",
    )
    new_session = spark.newSession()
    assert to_multiset(
        new_session.table(f"shown.{PERSONS}").select("nom")
    ) == to_multiset([[CONTRACT.mask]] * 7)

    append_to_bronze(TABLES_WITH_INVALID_ROWS)
    warehouse.table("bronze", "individu").delete_where(
        col("numero_individu") == "adult"
    )
    current_models = Models(spark, warehouse.bronze, CONTRACT, NOW.date())
    for name in (name for name, model in MODELS.items() if model.view):
        view_df = new_session.table(f"shown.{name}")
        assert (view_df.dtypes, to_multiset(view_df)) == (
            current_models[name].dtypes,
            to_multiset(current_models[name]),
        )
        assert all(
            column.description
            for column in new_session.catalog.listColumns(f"shown.{name}")
        )


def test_rebuild_with_new_rows_preserves_descriptions(spark, warehouse):
    publish_and_register(
        make_models(spark, **VALID_TABLES),
        warehouse,
        "described",
        [FACTS, MONTHLY_RENT],
    )
    assert spark.table(f"described.{FACTS}").count() == 12
    database = publish_and_register(
        make_models(spark, **TABLES_WITH_INVALID_ROWS),
        warehouse,
        "described",
        [FACTS, MONTHLY_RENT],
    )

    assert spark.table(f"described.{FACTS}").count() == 24
    describe_df = spark.sql(f"DESCRIBE described.{FACTS}")
    assert (
        index_by_key(describe_df, "col_name", "comment") == DESCRIPTIONS[FACTS].columns
    )
    catalog_rows = database.columns([FACTS]).sort("ordinal_position").collect()
    assert [(row.column_name, row.data_type) for row in catalog_rows] == list(
        FACT_COLUMNS.items()
    )
    assert {row.table_comment for row in catalog_rows} == {DESCRIPTIONS[FACTS].table}
