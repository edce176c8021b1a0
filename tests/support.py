"""Helpers for building small test inputs. All persons, names, addresses and national IDs are synthetic."""

from __future__ import annotations

import base64
import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from almoner import Contract, Models
from almoner.entities import ENTITIES, Entity, to_ddl
from almoner.operators.frames import create_small_df

CONTRACT = Contract.load()
NOW = datetime(2026, 10, 1)
AS_OF = NOW.date()
EPOCH = date(1970, 1, 1)

_id_counter = count(1)


def day(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _make_bronze_row(
    at: str = "2026-09-30 20:00", channel: str = "postgres_src", **columns: object
) -> dict:
    row_id = next(_id_counter)
    metadata = {
        "_ingested_at": parse_timestamp(at),
        "_source_system": channel,
        "_batch_id": f"batch-{row_id:06d}",
    }
    return {"id": row_id, **metadata, **columns}


def make_person(
    person_id: str | None,
    born: str | None = "1985-05-05",
    died: str | None = None,
    **other: object,
) -> dict:
    identity = {
        "nom": "Exemple",
        "prenom": "Alix",
        "email": "alix@mail.example",
        "navs": "756.0000.0000.00",
    }
    demographics = {"sexe": "X", "date_naissance": day(born), "date_deces": day(died)}
    return _make_bronze_row(
        **{"numero_individu": person_id, **identity, **demographics, **other}
    )


def make_membership(
    person_id: str | None,
    household_id: str | None,
    start: str | None,
    end: str | None = None,
    **other,
) -> dict:
    period = {"date_debut": day(start), "date_fin": day(end)}
    return _make_bronze_row(
        numero_dossier=household_id, numero_individu=person_id, **period, **other
    )


def make_permit(
    person_id: str | None,
    code: str | None,
    start: str | None,
    end: str | None = None,
    **other,
) -> dict:
    return _make_bronze_row(
        numero_individu=person_id,
        permis=code,
        date_debut=day(start),
        date_fin=day(end),
        **other,
    )


def make_payment(
    key: str,
    payee_id: str | None,
    kind: str | None,
    amount: object,
    payment_date: str | None,
    **other,
) -> dict:
    columns = {
        "id": key,
        "numero_individu": payee_id,
        "type_prestation": kind,
        "montant_prestation": None if amount is None else Decimal(str(amount)),
        **dict.fromkeys(
            ["date_debut_prestation", "date_fin_prestation", "date_prestation"],
            day(payment_date),
        ),
    }
    return _make_bronze_row(**{**columns, **other})


def make_bronze_df(
    spark: SparkSession, entity: Entity, rows: Iterable[dict]
) -> DataFrame:
    columns = entity.bronze_columns
    return create_small_df(
        spark, [[row[name] for name in columns] for row in rows], to_ddl(columns)
    )


def make_models(
    spark: SparkSession,
    contract: Contract = CONTRACT,
    role: str | None = None,
    **tables: list,
) -> Models:
    """Build ``Models`` from the given bronze rows. Unspecified bronze tables are empty."""
    return Models(
        spark,
        lambda name: make_bronze_df(spark, ENTITIES[name], tables.get(name, [])),
        contract,
        AS_OF,
        role,
    )


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def index_by_key(df: DataFrame, key: str, value: str) -> dict:
    pairs = df.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def encode(value: object) -> object:
    """Encode a value in the CDC feed's wire format."""
    if isinstance(value, Decimal):
        cents = int(value * 100)
        return base64.b64encode(
            cents.to_bytes(cents.bit_length() // 8 + 1, "big", signed=True)
        ).decode()
    return (value - EPOCH).days if isinstance(value, date) else value


def make_cdc_envelope(
    row: dict | None, lsn: object = 1, wrapped: bool = False, **other: object
) -> str:
    after_image = row and {
        name: encode(value) for name, value in row.items() if not name.startswith("_")
    }
    payload = {
        "before": None,
        "after": after_image,
        "source": {"lsn": lsn},
        "op": "u",
        "ts_ms": 0,
        **other,
    }
    return json.dumps({"payload": payload} if wrapped else payload)


def make_message(
    entity: Entity,
    offset: int,
    value: str | None,
    hours: float | None = None,
    key: str | None = "{}",
) -> tuple:
    """Build a message timestamped ``hours`` hours after ``NOW``, defaulting to ``offset`` minutes after it."""
    return (
        entity.topic,
        0,
        offset,
        NOW + timedelta(hours=offset / 60 if hours is None else hours),
        key,
        value,
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in folder.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection
