"""Decode the JSON envelopes of the CDC feed. All transformations support both batch and streaming DataFrames.

An envelope is ``{"before", "after", "source": {"lsn"}, "op", "ts_ms"}``, optionally wrapped in
``{"payload": ...}``. The ``after`` object is the row image. Envelopes are parsed as variants, which
preserve each value's JSON type: ``from_json`` would silently coerce a number to a string.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    date_from_unix_date,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    ltrim,
    regexp_extract_all,
    schema_of_variant,
    struct,
    substr,
    try_parse_json,
    try_variant_get,
    unbase64,
    unix_millis,
    when,
)

from almoner.entities import AMOUNT_TYPE, PERSON_NO, Entity, to_ddl
from almoner.functions.dates import from_epoch_millis
from almoner.functions.money import to_francs
from almoner.functions.values import matches_format
from almoner.operators.frames import with_costly_column

MESSAGE_SCHEMA = "topic string, msg_partition int, msg_offset bigint, msg_ts timestamp_ntz, msg_key string, msg_value string"
MESSAGE_ORDER = ("msg_ts", "msg_partition", "msg_offset")

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
BYTES_PER_MICRO_BATCH = 64 * 2**30
MESSAGES_PER_MICRO_BATCH = 500_000_000

# Split a high-volume topic partition across multiple tasks.
MESSAGES_PER_TASK = 500_000

# Decoding outcomes: the message contains a row, contains no row (a delete or tombstone), or is malformed.
USABLE, SKIPPED, BAD = "usable", "skipped", "bad"

# The JSON type the feed uses to encode each column type.
_WIRE_TYPES = {
    "bigint": "bigint",
    "string": "string",
    "date": "bigint",
    AMOUNT_TYPE: "string",
}

_BASE64_PATTERN = (
    r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{4}|[A-Za-z0-9+/]{3}=|[A-Za-z0-9+/]{2}==)"
)

# 0001-01-01 and 9999-12-31 as days since the Unix epoch.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def read_message_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages from Parquet files as they arrive in ``folder``."""
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH)
        .parquet(folder)
    )


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    entities: Iterable[Entity],
    topic_prefix: str = "",
) -> DataFrame:
    """Subscribe to the entities' topics. Requires the Spark Kafka connector on the classpath."""
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option(
            "subscribe", ",".join(topic_prefix + entity.topic for entity in entities)
        )
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", MESSAGES_PER_MICRO_BATCH)
        .option("maxRecordsPerPartition", MESSAGES_PER_TASK)
        .load()
    )
    return from_kafka_records(records, topic_prefix)


def from_kafka_records(records: DataFrame, topic_prefix: str = "") -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.select(
        substr("topic", lit(len(topic_prefix) + 1)).alias("topic"),
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        from_epoch_millis(unix_millis("timestamp")).alias("msg_ts"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def parse_envelopes(
    messages: DataFrame, image_type: str = "map<string, variant>"
) -> DataFrame:
    """Add the parsed ``envelope`` struct (null unless the value is a JSON object) and its row ``image``.

    Each value is parsed and cast once. Fields that should be objects but are not become null. Duplicate keys
    resolve to the last value, which requires enabling ``allowDuplicateKeys`` on the session.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = {
        "after": image_type,
        "before": "struct<id variant>",
        "source": "struct<lsn variant>",
        "op": "string",
        "ts_ms": "variant",
    }
    document, sentinel = _parse_with_sentinel()
    parsed = try_variant_get(
        document,
        "$",
        f"array<struct<{to_ddl(fields)}, payload struct<{to_ddl(fields)}>>>",
    )
    is_valid_json = get("parsed", 1)["op"] == sentinel
    root = get("parsed", 0)
    payload = root["payload"]
    is_wrapped = (
        payload.isNotNull()
        & root["after"].isNull()
        & (payload["after"].isNotNull() | root["op"].isNull())
    )
    envelope = when(is_valid_json & is_wrapped, payload).when(
        is_valid_json, root.dropFields("payload")
    )
    return (
        messages.withColumn("parsed", parsed)
        .transform(with_costly_column, "envelope", envelope)
        .select(*messages.columns, "envelope", col("envelope.after").alias("image"))
    )


def _parse_with_sentinel() -> tuple[Column, str]:
    """Parse ``[value, sentinel]``. The sentinel is the second element only if the value is one complete JSON value.

    The parser would otherwise ignore trailing content. The sentinel is random so that producers cannot forge it.
    """
    sentinel = token_hex(8)
    return (
        try_parse_json(concat(lit("["), "msg_value", lit(f',{{"op":"{sentinel}"}}]'))),
        sentinel,
    )


def decode_topics(messages: DataFrame, entities: Collection[Entity]) -> DataFrame:
    """Decode messages from the entities' topics in a single pass.

    Adds the ``parse_envelopes`` columns, the ``outcome``, the error reason in ``fault``, and one struct column
    named after each entity, which holds the typed row for that entity's messages. Missing fields are null
    and unknown fields are ignored; an incorrectly encoded field marks the message as ``BAD``.
    """
    topic = col("topic")
    image = col("image")
    error = col("fault")
    fields = [name for entity in entities for name in entity.columns]
    decoded = parse_envelopes(
        messages.where(topic.isin([e.topic for e in entities])), _image_schema(fields)
    )
    is_unparseable = isnull("envelope") & isnotnull("msg_value")
    decoded = decoded.withColumn("fault", when(is_unparseable, "not a JSON object"))
    for entity in entities:
        row = col(entity.name)
        matches_topic = topic == entity.topic
        decoded = (
            decoded.withColumn(
                entity.name, when(matches_topic, _extract_wire_fields(image, entity))
            )
            .transform(with_costly_column, entity.name, _decode_row(row, entity))
            .transform(
                with_costly_column,
                "fault",
                coalesce(
                    error, when(matches_topic, _row_decode_error(image, row, entity))
                ),
            )
        )
    outcome = (
        when(error.isNotNull(), BAD).when(image.isNull(), SKIPPED).otherwise(USABLE)
    )
    return decoded.withColumn("outcome", outcome)


def decode_changes(messages: DataFrame, entity: Entity) -> DataFrame:
    """Decode messages from a single entity's topic.

    Adds the typed ``row``, ``fault`` and ``outcome``, the source's ``lsn`` and ``changed_at``, and the
    ``deleted_id`` for delete events.
    """
    envelope = col("envelope")
    is_delete = col("image").isNull() & (envelope["op"] == "d")
    return decode_topics(messages, [entity]).select(
        *messages.columns,
        col(entity.name).alias("row"),
        "fault",
        "outcome",
        _variant_to_scalar(envelope["source"]["lsn"], "bigint").alias("lsn"),
        change_time(envelope).alias("changed_at"),
        when(
            is_delete,
            _variant_to_scalar(envelope["before"]["id"], entity.columns["id"]),
        ).alias("deleted_id"),
    )


def extract_valid_rows(messages: DataFrame, entity: Entity) -> DataFrame:
    """Return the entity's columns for each usable message, with its ordering columns, LSN and change timestamp."""
    valid_messages = decode_changes(messages, entity).where(col("outcome") == USABLE)
    return valid_messages.select("row.*", *MESSAGE_ORDER, "lsn", "changed_at")


def change_time(envelope: Column) -> Column:
    """Return the timestamp of the change at the source, or null if the envelope has none."""
    return from_epoch_millis(_variant_to_scalar(envelope["ts_ms"], "bigint"))


def with_person_number(messages: DataFrame, even_if_broken: bool = True) -> DataFrame:
    """Add the person number from each message's row image, regardless of its topic or other fields."""
    parsed_person_no = _variant_to_scalar(col("image")[PERSON_NO], "string")
    person_no = (
        coalesce(parsed_person_no, extract_person_from_malformed_json())
        if even_if_broken
        else parsed_person_no
    )
    return parse_envelopes(messages, _image_schema([PERSON_NO])).select(
        *messages.columns, person_no.alias(PERSON_NO)
    )


def extract_person_from_malformed_json() -> Column:
    """Extract the first person number from invalid (e.g. truncated) JSON by regex. Use after ``parse_envelopes``."""
    matches = regexp_extract_all("msg_value", lit(rf'"{PERSON_NO}":\s*"([^"]*)"'))
    document, sentinel = _parse_with_sentinel()
    is_valid_json = try_variant_get(document, "$[1].op", "string").eqNullSafe(sentinel)
    return when(isnull("envelope") & ~is_valid_json, get(matches, 0))


def _image_schema(fields: Iterable[str]) -> str:
    return f"struct<{to_ddl(dict.fromkeys(fields, 'variant'))}>"


def _variant_to_scalar(value: Column, json_type: str) -> Column:
    """Cast a variant to ``bigint`` or ``string`` if it holds that type; otherwise return null."""
    return when(
        schema_of_variant(value) == json_type.upper(), value.try_cast(json_type)
    )


def _extract_wire_fields(image: Column, entity: Entity) -> Column:
    """Extract the image's fields as integers and strings. Variant casts are slow, so each field is cast only once."""
    return struct(
        *[
            _variant_to_scalar(image[name], _WIRE_TYPES[dtype]).alias(name)
            for name, dtype in entity.columns.items()
        ]
    )


def _decode_row(raw_row: Column, entity: Entity) -> Column:
    return struct(
        *[
            _decode_field(raw_row[name], dtype).alias(name)
            for name, dtype in entity.columns.items()
        ]
    )


def _row_decode_error(image: Column, row: Column, entity: Entity) -> Column:
    """Return an error message for the first field that is present but failed to decode, or for a missing id."""
    is_present = {
        name: image[name].isNotNull() & ~is_variant_null(image[name])
        for name in entity.columns
    }
    return coalesce(
        *[
            when(row[name].isNull() & is_present[name], f"malformed {name}")
            for name in entity.columns
        ],
        when(image.isNotNull() & row["id"].isNull(), "missing id"),
    )


def _decode_field(raw_value: Column, dtype: str) -> Column:
    if dtype == "date":
        return when(
            raw_value.between(_FIRST_DAY, _LAST_DAY),
            date_from_unix_date(raw_value.try_cast("int")),
        )
    return _decode_amount(raw_value) if dtype == AMOUNT_TYPE else raw_value


def _decode_amount(encoded: Column) -> Column:
    """Decode an amount from base64-encoded cents, stored as a big-endian two's-complement integer of any width."""
    hex_digits = F.hex(unbase64(encoded))
    sign_digit = when(hex_digits >= "8", "F").otherwise("0")
    significant_digits = ltrim(hex_digits, sign_digit)
    # Sign-extend to 64 bits; a negative target base makes ``conv`` treat the value as signed.
    cents = conv(lpad(significant_digits, 16, sign_digit), 16, -10).try_cast("bigint")
    return when(
        matches_format(encoded, _BASE64_PATTERN) & (length(significant_digits) <= 10),
        to_francs(cents).try_cast(AMOUNT_TYPE),
    )
