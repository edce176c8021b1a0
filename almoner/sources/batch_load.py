"""Incremental batch load: copy source rows above a high-water mark into bronze."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from almoner.entities import INGESTION_ORDER, Entity
from almoner.functions.dates import timestamp_ntz_lit
from almoner.functions.values import lookup
from almoner.operators.dedup import latest_by_key
from almoner.operators.joins import diff_tables, semi_join
from almoner.sources.provenance import BATCH_CHANNEL, add_provenance
from almoner.storage.table import Table

# Without a fetch size, some databases return the entire result set at once.
JDBC_FETCH_ROWS = 10_000


def read_source(
    spark: SparkSession, location: str, entity: Entity, options: Mapping[str, str]
) -> DataFrame:
    """Read a source table's declared columns from a Parquet path or from the ``src`` schema at a JDBC URL.

    ``options`` are passed to the Spark reader. For a large JDBC table, include ``partitionColumn`` and its bounds.
    """
    reader = spark.read.option("fetchsize", JDBC_FETCH_ROWS).options(**options)
    df = (
        reader.jdbc(location, f"src.{entity.name}")
        if location.startswith("jdbc:")
        else reader.parquet(location)
    )
    return df.select(*[col(name).cast(dtype) for name, dtype in entity.columns.items()])


def load_increment(
    source: DataFrame,
    bronze: Table,
    cursor_column: str,
    run_at: datetime,
    channel: str = BATCH_CHANNEL,
) -> str:
    """Append source rows whose cursor column exceeds the high-water mark, and return the batch id.

    The cursor is committed atomically with the rows, so an interrupted run neither loses nor duplicates data.
    The first run initialises it from the channel's existing bronze rows. The filter is pushed down to the
    Parquet or JDBC source. Updates at or below the cursor are not detected: see
    ``find_unloaded_changes``.
    """
    cursor_key = f"cursor/{channel}/{cursor_column}"
    batch_id = str(uuid4())
    cursor = bronze.marks().get(cursor_key)
    if cursor is None and bronze.exists():
        cursor = _get_max_value(
            bronze.read().where(col("_source_system") == channel), cursor_column
        )
    if cursor is not None:
        source = source.where(
            col(cursor_column) > lit(cursor).cast(source.schema[cursor_column].dataType)
        )

    batch = bronze.stage(
        add_provenance(source, timestamp_ntz_lit(run_at), channel, lit(batch_id))
    )
    new_cursor = _get_max_value(batch.rows, cursor_column)
    if new_cursor is None:
        batch.discard()
    else:
        bronze.append(batch, {cursor_key: new_cursor})
    return batch_id


def _get_max_value(df: DataFrame, column: str) -> str | None:
    return df.agg(F.max(column).cast("string")).first()[0]


def find_unloaded_changes(
    source: DataFrame, bronze: DataFrame, entity: Entity, source_is_complete: bool
) -> DataFrame:
    """Return the ids that are missing or outdated in bronze, with changed column names but no values.

    Ids found only in bronze are reported as deleted at the source if ``source_is_complete``, but not if the
    source retains only recent rows.
    """
    compare_columns = [name for name in entity.columns if name != "id"]
    bronze_in_scope = (
        bronze if source_is_complete else semi_join(bronze, source.select("id"))
    )
    diff = diff_tables(
        latest_by_key(bronze_in_scope, ["id"], INGESTION_ORDER),
        source,
        "id",
        compare_columns,
    )
    change_labels = {
        "added": "not_loaded",
        "changed": "outdated",
        "removed": "deleted_at_source",
    }
    return diff.select(
        lit(entity.name).alias("table_name"),
        col("id").cast("string").alias("row_id"),
        lookup(col("change_kind"), change_labels).alias("difference"),
        "changed_columns",
    )
