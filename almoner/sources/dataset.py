"""Batch and streaming readers for a directory of Parquet tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from almoner.entities import ENTITIES, Entity, to_ddl
from almoner.functions.dates import timestamp_ntz_lit
from almoner.session import run_in_parallel
from almoner.sources.change_feed import BYTES_PER_MICRO_BATCH, MESSAGE_SCHEMA
from almoner.storage.warehouse import Warehouse

SCHEMAS = {
    **{name: to_ddl(entity.bronze_columns) for name, entity in ENTITIES.items()},
    **{f"src_{name}": to_ddl(entity.columns) for name, entity in ENTITIES.items()},
    "cdc_messages": MESSAGE_SCHEMA,
    "csv_lines": "file_name string, table_name string, line_no bigint, line_text string",
    "forget_requests": "request_id bigint, numero_individu string, requested_at timestamp_ntz",
    "forget_completions": (
        "completion_id bigint, numero_individu string, completed_at timestamp_ntz, invocation_id string"
    ),
    "run_events": (
        "invocation_id string, executed_at timestamp_ntz, commande string, role_courant string, "
        "results array<struct<node: string, status: string, depends_on: array<string>>>"
    ),
    "catalog_columns": (
        "branch_name string, observed_at timestamp_ntz, table_schema string, table_name string, "
        "column_name string, ordinal_position int, data_type string"
    ),
    "contract_types": (
        "contract_version int, type_prestation string, plafond decimal(12,2), reserve_migrants boolean"
    ),
}


@dataclass(frozen=True)
class Dataset:
    """A directory in which each table is a file or subdirectory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its explicit schema, which avoids a schema inference job."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, batch_bytes: int = BYTES_PER_MICRO_BATCH) -> DataFrame:
        """Read a table as a stream, including files added later."""
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def messages(self, streaming: bool = False) -> DataFrame:
        """Read CDC messages, repartitioning if there are few files, as parsing costs ten times as much as a shuffle."""
        batch_df = self.read("cdc_messages")
        parallelism = self.spark.sparkContext.defaultParallelism
        df = self.stream("cdc_messages") if streaming else batch_df
        return (
            df.repartition(parallelism, "msg_partition", "msg_offset")
            if len(batch_df.inputFiles()) < parallelism
            else df
        )

    def deliver(
        self,
        warehouse: Warehouse,
        since: datetime = datetime.min,
        until: datetime = datetime.max,
    ) -> None:
        """Append the rows ingested in ``[since, until)`` to each bronze table in ``warehouse``."""
        ingested_at = col("_ingested_at")
        is_in_range = (ingested_at >= timestamp_ntz_lit(since)) & (
            ingested_at < timestamp_ntz_lit(until)
        )
        appends = [
            partial(
                warehouse.table("bronze", name).append,
                self.read(name).where(is_in_range),
            )
            for name in ENTITIES
        ]
        run_in_parallel(self.spark, appends)

    def copy_bronze(
        self, warehouse: Warehouse, entities: Iterable[Entity] = ENTITIES.values()
    ) -> Warehouse:
        """Shallow-clone the bronze tables into ``warehouse``. No data is copied until a clone is modified."""
        for entity in entities:
            warehouse.table("bronze", entity.name).adopt(
                self.path(entity.name), SCHEMAS[entity.name]
            )
        return warehouse
