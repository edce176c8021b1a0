"""Tests for CSV exports, batch loading and CDC envelope decoding. Names and corrupted text are synthetic."""

import base64
import csv
import io
import json
import random
from datetime import UTC
from decimal import Decimal

import pytest
from pyspark.sql.functions import coalesce
from almoner.entities import MEMBERSHIP, PAYMENT
from almoner.operators.frames import create_small_df
from almoner.sources.batch_load import load_increment
from almoner.sources.change_feed import (
    MESSAGE_SCHEMA,
    decode_changes,
    from_kafka_records,
    extract_valid_rows,
)
from tests.support import (
    NOW,
    to_multiset,
    make_bronze_df,
    index_by_key,
    make_cdc_envelope,
    make_message,
    make_payment,
)

VALID_CSV_LINE = "P-1,IND-1,LOYER,12.5,2025-01-01,2025-01-31,2025-01-02,2025-03-30 02:30:00,postgres_src,b1"


def test_string_cursor_starts_with_full_load_and_compares_by_code_point(
    spark, warehouse
):
    bronze_table = warehouse.table("bronze", PAYMENT.name)
    for ids in (["P-10", "M-1"], ["P-10", "M-2", "P-9"]):
        source_df = make_bronze_df(
            spark, PAYMENT, [make_payment(key, None, None, None, None) for key in ids]
        )
        load_increment(source_df.select(*PAYMENT.columns), bronze_table, "id", NOW)
    assert to_multiset(bronze_table.read().select("id")) == to_multiset(
        [["P-10"], ["M-1"], ["P-9"]]
    )


def make_messages_df(spark, entity, payloads):
    return create_small_df(
        spark,
        [
            make_message(entity, offset, payload)
            for offset, payload in enumerate(payloads)
        ],
        MESSAGE_SCHEMA,
    )


def test_row_images_decode_to_source_rows(spark):
    edge_case_amounts = ["9999999999.99", "-9999999999.99", None]
    amounts = [
        "0",
        "-0.01",
        "1.27",
        "1.28",
        "-1.28",
        "-1.29",
        "2.55",
        "-655.36",
        *edge_case_amounts,
    ]
    source_rows = [
        make_payment(f"P-{i}", 'say "é"\n', "", amount, "1969-12-31")
        for i, amount in enumerate(amounts)
    ]
    payloads = [
        make_cdc_envelope({**row, "unknown": [1]}, wrapped=wrapped)
        for row in source_rows
        for wrapped in (False, True)
    ]
    decoded_df = extract_valid_rows(
        make_messages_df(spark, PAYMENT, payloads), PAYMENT
    ).select(*PAYMENT.columns)
    assert to_multiset(decoded_df) == to_multiset(
        [[row[name] for name in PAYMENT.columns] for row in source_rows] * 2
    )


def test_decodes_sign_extended_amounts(spark):
    padded_amounts = [
        base64.b64encode(cents.to_bytes(16, "big", signed=True)).decode()
        for cents in (-200, 200)
    ]
    payloads = [
        make_cdc_envelope({"id": "P-1", "montant_prestation": amount})
        for amount in padded_amounts
    ]
    decoded_df = extract_valid_rows(
        make_messages_df(spark, PAYMENT, payloads), PAYMENT
    ).select("montant_prestation")
    assert to_multiset(decoded_df) == to_multiset([[Decimal(-2)], [Decimal(2)]])


def test_every_message_has_exactly_one_outcome(spark):
    valid_envelope = make_cdc_envelope({"id": "P-1"})
    expected_outcomes = {
        valid_envelope: "usable",
        json.dumps({"after": 5, "payload": {"after": {"id": "P-1"}}}): "usable",
        '{"after":{"id":"P-1"},"x":1,"x":2}': "usable",
        '{"after":{"id":7,"id":"the last counts"}}': "usable",
        None: "skipped",
        "{}": "skipped",
        make_cdc_envelope(None, op="d"): "skipped",
        json.dumps({"after": '{"id": "P-1"}'}): "skipped",
        "": "not a JSON object",
        "null": "not a JSON object",
        f"[{valid_envelope}]": "not a JSON object",
        valid_envelope[:-1]: "not a JSON object",
        valid_envelope + " trailing": "not a JSON object",
        valid_envelope + "]": "not a JSON object",
        valid_envelope + ',{"op":"end"}] junk': "not a JSON object",
        f"{valid_envelope},{valid_envelope}": "not a JSON object",
        valid_envelope.replace('"', "'"): "not a JSON object",
        make_cdc_envelope({"id": None}): "missing id",
        json.dumps({"after": {}}): "missing id",
        make_cdc_envelope({"id": 7}): "malformed id",
        make_cdc_envelope(
            {"id": "P-1", "date_prestation": "20000"}
        ): "malformed date_prestation",
        make_cdc_envelope(
            {"id": "P-1", "date_prestation": 20000.0}
        ): "malformed date_prestation",
        make_cdc_envelope(
            {"id": "P-1", "date_prestation": 2**40}
        ): "malformed date_prestation",
        make_cdc_envelope(
            {"id": "P-1", "type_prestation": True}
        ): "malformed type_prestation",
        make_cdc_envelope(
            {"id": "P-1", "montant_prestation": "1'240.50"}
        ): "malformed montant_prestation",
        make_cdc_envelope(
            {"id": "P-1", "montant_prestation": ""}
        ): "malformed montant_prestation",
        make_cdc_envelope(
            {"id": "P-1", "montant_prestation": Decimal(10**10)}
        ): "malformed montant_prestation",
        make_cdc_envelope(
            {"id": "P-1", "montant_prestation": Decimal(10**25)}
        ): "malformed montant_prestation",
    }
    decoded_df = decode_changes(
        make_messages_df(spark, PAYMENT, expected_outcomes), PAYMENT
    )
    assert (
        index_by_key(
            decoded_df.withColumn("verdict", coalesce("fault", "outcome")),
            "msg_value",
            "verdict",
        )
        == expected_outcomes
    )


def test_deleted_id_and_lsn_must_be_integers(spark):
    payloads = [
        make_cdc_envelope(None, 5, op="d", before={"id": 1}),
        make_cdc_envelope(None, 6, wrapped=True, op="d", before={"id": 2}),
        make_cdc_envelope(None, "7", op="d", before={"id": "3"}),
        make_cdc_envelope(None, 8, op="u", before={"id": 4}),
    ]
    decoded_df = decode_changes(
        make_messages_df(spark, MEMBERSHIP, payloads), MEMBERSHIP
    ).select("deleted_id", "lsn")
    assert to_multiset(decoded_df) == to_multiset(
        [(1, 5), (2, 6), (None, None), (None, 8)]
    )


def test_converts_kafka_records_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = create_small_df(
        spark,
        [("é".encode(), None, "office.src.permis", 2, 7, NOW.replace(tzinfo=UTC))],
        schema,
    )
    assert to_multiset(from_kafka_records(kafka_df, "office.")) == to_multiset(
        [("src.permis", 2, 7, NOW, "é", None)]
    )
