"""Streaming tests with out-of-order input, one file per micro-batch, and restarts. Malformed messages are synthetic."""

from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from almoner import Dataset, Models
from almoner.entities import MEMBERSHIP, PAYMENT, PERMIT, PERSON
from almoner.operators.frames import create_small_df
from almoner.sources.change_feed import MESSAGE_SCHEMA
from almoner.streaming import alerts, ingest, mirrors, monitors
from almoner.streaming.sink import run_available_now
from tests.office import TABLES_WITH_INVALID_ROWS, GOODS, VALID_TABLES
from tests.support import (
    CONTRACT,
    NOW,
    to_multiset,
    make_bronze_df,
    index_by_key,
    day,
    make_cdc_envelope,
    make_message,
    make_models,
    make_payment,
    make_person,
)


class MicroBatchSource:
    """An append-only streaming file source that produces one micro-batch per write."""

    def __init__(self, spark, folder):
        self._dataset = Dataset(spark, str(folder))
        self._folder = folder
        self._numbers = count()

    def deliver_rows(self, table_name, df):
        table_dir = self._folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(df.toArrow(), table_dir / f"{next(self._numbers)}.parquet")

    def deliver(self, *messages):
        self.deliver_rows(
            "cdc_messages",
            create_small_df(self._dataset.spark, messages, MESSAGE_SCHEMA),
        )

    def stream(self, table_name="cdc_messages"):
        return self._dataset.stream(table_name, batch_bytes=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "inbox")


def test_compaction_partitions_streaming_appends_by_day(warehouse, inbox):
    for offset, hours in enumerate([0, 1, 30]):
        inbox.deliver(
            make_message(PERMIT, offset, make_cdc_envelope({"id": offset}), hours)
        )
    run_available_now(ingest.ingest_feed(inbox.stream(), warehouse, [PERMIT]))
    bronze_table = warehouse.table("bronze", PERMIT.name)
    rows_before = to_multiset(bronze_table.read())
    for _ in range(2):
        bronze_table.compact()
    assert sorted(bronze_table.manifest().parts.values()) == [
        "2026-10-01",
        "2026-10-02",
    ]
    assert (to_multiset(bronze_table.read()), bronze_table.version()) == (
        rows_before,
        4,
    )


def test_ingest_stores_no_data_for_erased_person(spark, warehouse, inbox):
    erased_payload = make_cdc_envelope(make_person("gone", nom="Oubliable"))
    malformed_payloads = [
        make_cdc_envelope(make_person("cut"))[:-1],
        make_cdc_envelope(make_person("mistyped", id="x")),
        erased_payload[:20],
    ]
    payloads = [
        erased_payload,
        erased_payload,
        erased_payload[:-1],
        make_cdc_envelope(make_person("GONE")),
        make_cdc_envelope(make_person(None)),
        *malformed_payloads,
    ]
    inbox.deliver(
        *[
            make_message(PERSON, offset, payload)
            for offset, payload in enumerate(payloads)
        ]
    )
    erased_df = create_small_df(
        spark, [("gone", 7)], "numero_individu string, request_id bigint"
    )
    run_available_now(
        ingest.ingest_feed(inbox.stream(), warehouse, [PERSON], lambda: erased_df)
    )

    assert to_multiset(
        warehouse.bronze(PERSON.name).select("numero_individu")
    ) == to_multiset([["GONE"], [None]])
    counts_df = ingest.get_message_counts(warehouse).select(
        "n_bad", "n_suppressed", "n_suppressed_persons"
    )
    assert to_multiset(counts_df) == to_multiset([(4, 2, 1)])
    quarantined = index_by_key(
        ingest.feed_quarantine_table(warehouse).read(), "msg_offset", "msg_value"
    )
    assert quarantined == {
        2: None,
        5: malformed_payloads[0],
        6: malformed_payloads[1],
        7: None,
    }
    warehouse_dump = str(
        [table.read().collect() for table in warehouse.tables().values()]
    )
    assert "Oubliable" not in warehouse_dump and "gone" not in warehouse_dump


def test_upsert_keeps_latest_message_regardless_of_arrival_order(
    spark, warehouse, inbox
):
    def make_change(offset, key, amount):
        return make_message(
            PAYMENT,
            offset,
            make_cdc_envelope(make_payment(key, "a", GOODS, amount, None)),
        )

    existing_payments = [
        make_payment(key, "a", GOODS, 1, None, at="2030-01-01")
        for key in ("old", "edited")
    ]
    snapshot_df = make_bronze_df(spark, PAYMENT, existing_payments)
    inbox.deliver(make_change(5, "edited", None), make_change(6, "new", 6))
    run_available_now(mirrors.upsert_payments(inbox.stream(), warehouse, snapshot_df))
    delete_message = make_message(
        PAYMENT, 9, make_cdc_envelope(None, op="d", before={"id": "old"})
    )
    inbox.deliver(make_change(4, "edited", 4), make_change(7, "new", 7), delete_message)
    run_available_now(mirrors.upsert_payments(inbox.stream(), warehouse, snapshot_df))

    current_df = mirrors.read_current_payments(warehouse).select(
        "id", "montant_prestation", "from_stream"
    )
    assert to_multiset(current_df) == to_multiset(
        [("old", 1, False), ("edited", None, True), ("new", 7, True)]
    )


def test_deduplication_keeps_original_event_when_replay_arrives_first(warehouse, inbox):
    inbox.deliver(
        make_message(PERMIT, 9, "x", hours=9000, key=None),
        make_message(PERMIT, 2, "y"),
        make_message(PERMIT, 3, None),
    )
    run_available_now(mirrors.deduplicate_events(inbox.stream(), warehouse))
    inbox.deliver(
        make_message(PERMIT, 1, "x", key=None),
        make_message(PERMIT, 4, "y"),
        make_message(PERSON, 5, "y"),
    )
    run_available_now(mirrors.deduplicate_events(inbox.stream(), warehouse))
    assert index_by_key(
        mirrors.read_distinct_events(warehouse), "msg_offset", "msg_value"
    ) == {1: "x", 2: "y", 5: "y"}


def test_stale_change_does_not_overwrite_or_restore_mirrored_row(warehouse, inbox):
    def make_upsert(key, lsn):
        return make_cdc_envelope({"id": key, "numero_dossier": f"at {lsn}"}, lsn)

    def make_delete(key, lsn):
        return make_cdc_envelope(None, lsn, op="d", before={"id": key})

    offsets = count()
    first_batch = [make_upsert(1, 20), make_delete(2, 21), make_delete(3, 22)]
    late_batch = [
        make_upsert(1, 10),
        make_upsert(2, 11),
        make_upsert(3, 30),
        make_upsert(4, None),
    ]
    for payloads in (first_batch, late_batch):
        inbox.deliver(
            *[make_message(MEMBERSHIP, next(offsets), payload) for payload in payloads]
        )
        run_available_now(
            mirrors.mirror_source_table(inbox.stream(), warehouse, MEMBERSHIP)
        )
    assert index_by_key(
        mirrors.read_mirrored_rows(warehouse, MEMBERSHIP), "id", "numero_dossier"
    ) == {1: "at 20", 3: "at 30"}


def test_late_changes_split_and_merge_permit_scd2_versions(warehouse, inbox):
    offsets = count()

    def make_change(key, lsn, code):
        return make_message(
            PERMIT,
            next(offsets),
            make_cdc_envelope({"id": key, "permis": code}, lsn, ts_ms=lsn * 1000),
        )

    def lsn_to_timestamp(lsn):
        return lsn and datetime(1970, 1, 1) + timedelta(seconds=lsn)

    inbox.deliver(
        make_change(1, 10, "N"),
        make_change(1, 30, "N"),
        make_change(2, 10, None),
        make_change(2, 30, "B"),
        make_change(3, 10, "C"),
    )
    run_available_now(mirrors.track_permit_history(inbox.stream(), warehouse))
    inbox.deliver(
        make_change(1, 20, "F"),
        make_change(2, 20, "B"),
        make_change(2, 10, "replayed otherwise"),
    )
    run_available_now(mirrors.track_permit_history(inbox.stream(), warehouse))

    expected = [(1, "N", 10, 20), (1, "F", 20, 30), (1, "N", 30, None)]
    expected += [(2, None, 10, 20), (2, "B", 20, None), (3, "C", 10, None)]
    history_df = mirrors.read_permit_history(warehouse).select(
        "id", "permis", "valid_from", "valid_to"
    )
    assert to_multiset(history_df) == to_multiset(
        (key, code, lsn_to_timestamp(start_lsn), lsn_to_timestamp(end_lsn))
        for key, code, start_lsn, end_lsn in expected
    )


def test_alerts_are_emitted_once_per_change(spark, warehouse, inbox):
    changes = [
        make_message(PAYMENT, offset, make_cdc_envelope(row))
        for offset, row in enumerate(TABLES_WITH_INVALID_ROWS["prestation"])
    ]
    for batch in (changes[::2], changes[1::2]):
        inbox.deliver(*batch)
        run_available_now(
            alerts.watch_payments(
                inbox.stream(), warehouse, make_models(spark, **VALID_TABLES)
            )
        )
    assert to_multiset(
        alerts.read_payment_alerts(warehouse).select("regle", "id")
    ) == to_multiset(
        [
            ("RG_10", "unknown type"),
            ("RG_14", "zero"),
            ("RG_15", "above cap"),
            ("RG_18", "permit expired"),
            ("RG_18", "unknown payee"),
            ("RG_23", "unknown payee"),
            ("RG_26", "after death"),
            ("RG_27", "no permit"),
        ]
    )


def test_alerts_reload_reference_tables_only_when_changed(spark, warehouse, inbox):
    table_reads = []
    for entity in (PERSON, MEMBERSHIP, PERMIT):
        warehouse.table("bronze", entity.name).append(
            make_bronze_df(spark, entity, VALID_TABLES[entity.name])
        )
    models = Models(
        spark,
        lambda name: table_reads.append(name) or warehouse.bronze(name),
        CONTRACT,
        NOW.date(),
    )
    writer = alerts.watch_payments(inbox.stream(), warehouse, models)

    for offset in range(3):
        if offset == 2:
            warehouse.table("bronze", PERSON.name).append(
                make_bronze_df(spark, PERSON, [make_person("newcomer")])
            )
        inbox.deliver(
            make_message(
                PAYMENT,
                offset,
                make_cdc_envelope(
                    make_payment(str(offset), "newcomer", GOODS, 1, "2025-01-01")
                ),
            )
        )
        run_available_now(writer)

    assert to_multiset(
        alerts.read_payment_alerts(warehouse).where("regle = 'RG_23'").select("id")
    ) == to_multiset([["0"], ["1"]])
    assert table_reads.count(PERSON.name) == 2


def test_late_message_splits_activity_gap(warehouse, inbox):
    offsets = count()
    expected_gaps_by_batch = {
        (0, 24, 200): {176: "error"},
        (96, 96, 120.5): {72: "warn", 24.5: "warn", 79.5: "error"},
    }
    for message_hours, expected in expected_gaps_by_batch.items():
        inbox.deliver(
            *[
                make_message(PERMIT, next(offsets), None, hours)
                for hours in message_hours
            ]
        )
        run_available_now(monitors.monitor_activity(inbox.stream(), warehouse))
        assert (
            index_by_key(
                monitors.find_activity_gaps(warehouse, CONTRACT),
                "silent_hours",
                "status",
            )
            == expected
        )
