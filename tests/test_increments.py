"""Tests that incrementally updated tables match a full rebuild after any change to bronze."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from almoner import Models, Run
from almoner.entities import ENTITIES, PAYMENT, PERMIT
from almoner.operators.frames import create_small_df
from almoner.plans import batches
from almoner.plans.build import build
from almoner.plans.end_to_end import load_and_build
from almoner.plans.gold_refresh import refresh_gold
from almoner.plans.models import FACTS, GOLD
from almoner.plans.permit_history import history_table, snapshot_new_commits
from almoner.sources.change_feed import read_message_files
from almoner.sources.dataset import SCHEMAS
from tests.office import GOODS, VALID_TABLES
from tests.support import (
    AS_OF,
    CONTRACT,
    NOW,
    to_multiset,
    make_bronze_df,
    index_by_key,
    day,
    make_cdc_envelope,
    make_message,
    make_payment,
    make_permit,
)

LATER = "2026-10-05"


def deliver(warehouse, entity, *rows):
    warehouse.table("bronze", entity.name).append(
        make_bronze_df(warehouse.spark, entity, rows)
    )


def make_file_feed(spark, folder, messages):
    create_small_df(spark, messages, SCHEMAS["cdc_messages"]).write.parquet(str(folder))
    return read_message_files(spark, str(folder))


@pytest.fixture
def office(warehouse):
    for name, entity in ENTITIES.items():
        deliver(warehouse, entity, *VALID_TABLES[name])
    return warehouse


def assert_gold_matches_rebuild(warehouse, as_of=AS_OF):
    rebuilt = Models(warehouse.spark, warehouse.bronze, CONTRACT, as_of)
    assert {name: to_multiset(df) for name, df in warehouse.gold().items()} == {
        name: to_multiset(rebuilt[name]) for name in GOLD
    }


def test_gold_is_fully_rebuilt_after_contract_change_or_external_write(spark, office):
    refresh_gold(office, replace(CONTRACT, monthly_cap=1), AS_OF)
    assert not refresh_gold(office, CONTRACT, AS_OF)
    build(
        Models(spark, office.bronze, CONTRACT, day("2030-01-01")),
        office,
        Run("build", NOW),
        only=[FACTS],
    )
    assert not refresh_gold(office, CONTRACT, AS_OF)
    assert_gold_matches_rebuild(office)


def test_snapshot_tracks_commits_without_rewriting_closed_versions(warehouse):
    bronze = warehouse.table("bronze", PERMIT.name)
    history = history_table(warehouse)
    closed_parts = set()

    def make_update_step(code, ingested_at):
        return partial(
            deliver,
            warehouse,
            PERMIT,
            make_permit("a", code, "2020-01-01", id=1, at=ingested_at),
        )

    delete_batch = partial(bronze.delete_where, batches.loaded_on(day("2025-06-01")))
    steps = [
        make_update_step("N", "2025-01-01"),
        make_update_step("F", "2025-02-01"),
        make_update_step("F", "2025-04-01"),
    ]
    for index, step in enumerate(
        [
            *steps,
            make_update_step("stale", "2025-03-01"),
            make_update_step("B", "2025-06-01"),
            delete_batch,
        ]
    ):
        step()
        snapshot_new_commits(bronze, history, NOW + timedelta(days=index))
        assert closed_parts <= history.manifest().parts.keys()
        closed_parts = {
            path
            for path, partition in history.manifest().parts.items()
            if partition == "closed"
        }

    versions_df = history.read().selectExpr(
        "permis", "day(valid_from)", "day(valid_to)"
    )
    assert (
        to_multiset(versions_df)
        == to_multiset([("N", 1, 2), ("F", 2, 5), ("B", 5, 6), ("F", 6, None)])
        and len(closed_parts) == 3
    )


def test_ingestion_time_ties_prefer_latest_cdc_then_batch_then_existing_row(
    spark, office, tmp_path
):
    def make_version(key, amount, **overrides):
        return make_payment(key, key, GOODS, amount, None, at=str(NOW), **overrides)

    deliver(
        office,
        PAYMENT,
        *[
            make_version(key, 1, channel="redpanda_cdc", _batch_id="~")
            for key in ("x", "y", "z")
        ]
    )
    source_df = make_bronze_df(
        spark, PAYMENT, [make_version("y", 2), make_version("z", 2)]
    ).select(*PAYMENT.columns)
    messages = [
        make_message(
            PAYMENT, offset, make_cdc_envelope(make_version("z", offset)), hours=0
        )
        for offset in range(3, 9)
    ]
    cdc_stream = make_file_feed(spark, tmp_path / "feed", messages)
    for _ in range(2):
        models = load_and_build(
            {PAYMENT.name: source_df},
            cdc_stream,
            office,
            CONTRACT,
            AS_OF,
            Run("build", NOW),
        )

    undated_df = models[FACTS].where("date_prestation IS NULL")
    assert index_by_key(undated_df, "numero_individu", "montant_prestation") == {
        "x": 1,
        "y": 2,
        "z": 8,
    }
    assert office.bronze(PAYMENT.name).count() == 12 + 3 + 2 + 6
