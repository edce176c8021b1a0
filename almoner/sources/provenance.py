"""Provenance columns for bronze rows: ingestion timestamp, source system and batch id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, md5, regexp_replace

# Values of _source_system for the two ingestion channels.
BATCH_CHANNEL = "postgres_src"
FEED_CHANNEL = "redpanda_cdc"


def add_provenance(
    df: DataFrame, ingested_at: Column, channel: str, batch_id: Column
) -> DataFrame:
    """Add the provenance columns."""
    return df.withColumns(
        {
            "_ingested_at": ingested_at,
            "_source_system": lit(channel),
            "_batch_id": batch_id,
        }
    )


def deterministic_uuid(*columns: str) -> Column:
    """Build a name-based UUID from the given columns. Unlike a random UUID, it is stable across task retries."""
    digest = md5(concat_ws("/", *columns))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
