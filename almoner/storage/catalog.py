"""Register tables in the Spark catalog, with table and column comments visible to any SQL client."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from almoner.functions.keys import quote_identifier
from almoner.operators.frames import create_small_df

# Key of the manifest mark that names the catalog table to sync after every commit.
CATALOG_MARK = "catalog"


@dataclass(frozen=True)
class TableDescription:
    """Descriptions of a table and its columns. Column keys may be glob patterns such as ``mnt_*``."""

    table: str
    columns: Mapping[str, str]

    def of(self, column: str) -> str:
        """Return the description of a column, raising ``KeyError`` if it has none."""
        for pattern, description in self.columns.items():
            if fnmatchcase(column, pattern):
                return description
        raise KeyError(f"column {column} has no description")


@dataclass(frozen=True)
class Database:
    """A database in the session catalog that holds external Parquet tables."""

    spark: SparkSession
    name: str

    def create(self, location: str) -> Database:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)} LOCATION {_quote_sql_string(location)}"
        )
        return self

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table."""
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def register(
        self,
        table: str,
        location: str,
        schema: StructType,
        description: TableDescription,
    ) -> None:
        """Register an external table at ``location``. It stays queryable unless its schema or comments changed."""
        catalog = self.spark.catalog
        name = self.qualified(table)
        commented_schema = StructType(
            [
                StructField(
                    f.name, f.dataType, metadata={"comment": description.of(f.name)}
                )
                for f in schema
            ]
        )
        metadata_matches = (
            self._kind(name) == "EXTERNAL"
            and catalog.getTable(name).description == description.table
        )
        if metadata_matches and self.spark.table(name).schema == commented_schema:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}"
            )
            return
        self._drop(name)
        catalog.createTable(
            name, location, "parquet", commented_schema, description.table
        )

    def register_parts(self, table: str, location: str, schema_ddl: str) -> None:
        """Ensure an external table exists for ``sync_table_parts`` to populate with one partition per folder.

        Partitions are resolved on every query, so new folders are immediately visible to all sessions.
        """
        name = self.qualified(table)
        schema_ddl = f"{schema_ddl}, part string"
        if self._kind(name) != "EXTERNAL" or self.spark.table(
            name
        ).schema != StructType.fromDDL(schema_ddl):
            self._drop(name)
            storage_clauses = (
                f"PARTITIONED BY (part) LOCATION {_quote_sql_string(location)}"
            )
            self.spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) USING parquet {storage_clauses}"
            )

    def register_view(
        self, view: str, query: str, description: TableDescription
    ) -> None:
        """Create or replace a persistent view, with comments on the view and its columns."""
        columns = [
            f"{quote_identifier(name)} COMMENT {_quote_sql_string(description.of(name))}"
            for name in self.spark.sql(query).columns
        ]
        if self._kind(name := self.qualified(view)) != "VIEW":
            self._drop(name)
        view_comment = _quote_sql_string(description.table)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({', '.join(columns)}) COMMENT {view_comment} AS {query}"
        )

    def _kind(self, name: str) -> str | None:
        return (
            self.spark.catalog.getTable(name).tableType
            if self.spark.catalog.tableExists(name)
            else None
        )

    def _drop(self, name: str) -> None:
        """Drop a view or external table if it exists. Reject managed tables, whose data would be deleted."""
        table_type = self._kind(name)
        if table_type not in (None, "VIEW", "EXTERNAL"):
            raise ValueError(
                f"{name} exists and owns its data; it will not be replaced"
            )
        self.spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IF EXISTS {name}"
        )

    def columns(self, tables: Iterable[str]) -> DataFrame:
        """Return catalog metadata for the given tables, one row per column."""
        rows = []
        for table in tables:
            table_comment = self.spark.catalog.getTable(
                self.qualified(table)
            ).description
            for position, column in enumerate(
                self.spark.table(self.qualified(table)).schema, start=1
            ):
                data_type = column.dataType.simpleString()
                column_comment = column.metadata.get("comment")
                rows.append(
                    (
                        table,
                        column.name,
                        position,
                        data_type,
                        column_comment,
                        table_comment,
                    )
                )
        schema = (
            "table_name string, column_name string, ordinal_position int, data_type string, "
            "column_comment string, table_comment string"
        )
        return create_small_df(self.spark, rows, schema)


def sync_table_parts(spark: SparkSession, name: str, parts: Iterable[str]) -> None:
    """Sync the partitions of a ``register_parts`` table, if it exists, to match ``parts``. Only metadata changes."""
    if (
        not spark.catalog.tableExists(name)
        or spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        return
    paths_by_key = {md5(path.encode()).hexdigest(): path for path in parts}
    existing_keys = {
        spec.removeprefix("part=")
        for (spec,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    if to_add := [
        f"PARTITION (part = '{key}') LOCATION {_quote_sql_string(paths_by_key[key])}"
        for key in paths_by_key.keys() - existing_keys
    ]:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(to_add)}")
    if to_drop := [
        f"PARTITION (part = {_quote_sql_string(key)})"
        for key in existing_keys - paths_by_key.keys()
    ]:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(to_drop)}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
