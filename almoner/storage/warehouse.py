"""Warehouse layout: each table is stored under ``<root>/<zone>/<table>``."""

from __future__ import annotations

from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from almoner.entities import ENTITIES
from almoner.storage.files import Folder, ManagedFolder
from almoner.storage.manifests import CommitLog
from almoner.storage.partitions import by_day
from almoner.storage.scratch import ScratchFolder
from almoner.storage.table import SPLIT_BYTES, Table

# Zone-wide settings. Gold tables share a commit log so that they can be released atomically.
_ZONE_LOGS = {"gold": "releases"}
_ZONE_PARTITIONS = {"bronze": by_day("_ingested_at")}


class Warehouse:
    """Provides access to warehouse tables by zone and name.

    ``bronze`` holds raw data, ``silver`` standardised rows and ``gold`` analyst-facing tables.
    ``quarantine`` holds rejected input, ``failures`` rows that failed a quality check, ``audit``
    logs, ``history`` versioned tables, ``live`` streaming outputs and ``learned`` fitted models.
    """

    def __init__(
        self, spark: SparkSession, root: str, split_bytes: int = SPLIT_BYTES
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self._split_bytes = split_bytes
        self._written: list[ManagedFolder] = []

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, deleted when the Python process exits."""
        return cls(spark, ScratchFolder(spark).new_path())

    def table(
        self,
        zone: str,
        name: str,
        partition_by: str | None = None,
        log: str | None = None,
    ) -> Table:
        """Return a handle to a table, which need not exist yet.

        The first write fixes ``partition_by``. Tables in a zone that share a ``log`` can be committed atomically.
        """
        folder = Folder(self.spark, f"{self.root}/{zone}/{name}")
        partition_by = _ZONE_PARTITIONS.get(zone, partition_by)
        return Table(
            self.spark,
            folder,
            self._log(zone, log or name),
            partition_by,
            self._split_bytes,
            self._written,
        )

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all existing tables, keyed by zone and name."""
        logs = [
            path.split("/")[-3:-1]
            for path in Folder(self.spark, self.root).glob("*/*/manifests")
        ]
        table_refs = [
            (zone, name, log)
            for zone, log in logs
            for name in self._log(zone, log).latest()
        ]
        return {
            (zone, name): self.table(zone, name, log=log)
            for zone, name, log in table_refs
        }

    def bronze(self, name: str) -> DataFrame:
        """Read the declared columns of a bronze table."""
        return self.table("bronze", name).read().select(*ENTITIES[name].bronze_columns)

    def gold(self) -> dict[str, DataFrame]:
        """Read a consistent snapshot of all gold tables from the latest release."""
        manifests = self._log("gold", _ZONE_LOGS["gold"]).latest()
        return {
            name: self.table("gold", name).scan(manifest)
            for name, manifest in manifests.items()
        }

    def store(self, zone: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(zone, name)
        table.replace(df)
        return table.read()

    def retired_parts(self) -> list[str]:
        """List the folders that are no longer referenced by any table."""
        return [
            path for table in self.tables().values() for path in table.retired_parts()
        ]

    def expire(self) -> list[str]:
        """Delete unreferenced folders written by this instance, and return those left by earlier runs.

        Do not call while this instance has writes in progress. DataFrames of older versions become unreadable.
        """
        owned_parts = {part.path: part for part in self._written}
        remaining_paths = []
        for path in self.retired_parts():
            if part := owned_parts.get(path) or owned_parts.get(dirname(path)):
                part.remove(path.removeprefix(part.path))
            else:
                remaining_paths.append(path)
        return remaining_paths

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _log(self, zone: str, name: str) -> CommitLog:
        return CommitLog(
            Folder(self.spark, f"{self.root}/{zone}/{_ZONE_LOGS.get(zone, name)}")
        )
