"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes readers to partial writes and loses the table if the job fails. Instead,
every write goes to a new folder, and a small manifest then lists the folders (the *parts*) that make up the table.
A job that fails before committing its manifest leaves the table unchanged. Reads are always plain Parquet scans.

An append adds a part. Any other change is copy-on-write and replaces only the parts of the affected partitions.
Partitioning a table requires a full shuffle, so it is deferred until a rewrite shows that pruning would help.

A manifest also stores *marks*: commit metadata such as a load cursor or the last micro-batch. Marks are committed
atomically with the rows they describe, so jobs can restart without losing or duplicating data.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, regexp_replace, xxhash64
from pyspark.sql.types import StructType

from almoner.functions.keys import quote_identifier
from almoner.functions.values import null_to_false
from almoner.operators.frames import create_small_df
from almoner.operators.joins import semi_join, anti_join
from almoner.operators.upserts import MergeRule
from almoner.storage.catalog import CATALOG_MARK, sync_table_parts
from almoner.storage.files import Folder, ManagedFolder, uri_to_path, write_parquet
from almoner.storage.manifests import CommitLog, ConcurrentWriteError, Manifest, Marks
from almoner.storage.scratch import ScratchFolder

# Tables below this size are rewritten as a single part, since partitioning would produce small files.
SPLIT_BYTES = 2**27

_PARTITION_COLUMN = "partition_value"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StagedWrite:
    """Rows staged against the ``base`` version of a table. They are invisible to its readers until committed."""

    rows: DataFrame
    folder: ManagedFolder
    base: Manifest

    def discard(self) -> None:
        """Delete the staged rows without committing them."""
        self.folder.remove()


@dataclass(frozen=True)
class PendingVersion:
    """The next version of a table, written but not yet committed. Its manifest still has the base version number."""

    table: Table
    manifest: Manifest

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the rows that ``Table.read`` will return after the commit."""
        return self.table.scan(self.manifest, near)


def commit(
    pending_versions: Sequence[PendingVersion], marks: Marks | None = None
) -> None:
    """Atomically commit pending versions of tables that share a commit log."""
    if len({pending.table.log.folder.path for pending in pending_versions}) != 1:
        raise ValueError("only tables that share a commit log can change together")
    new_manifests = {
        pending.table.name: replace(
            staged := pending.manifest,
            version=staged.version + 1,
            marks={**staged.marks, **(marks or {})},
        )
        for pending in pending_versions
    }
    pending_versions[0].table.log.commit(new_manifests)
    for manifest in new_manifests.values():
        if CATALOG_MARK in manifest.marks:
            sync_table_parts(
                pending_versions[0].table.spark,
                manifest.marks[CATALOG_MARK],
                manifest.parts,
            )


@dataclass(frozen=True)
class Table:
    """A table that supports concurrent reads and appends. Other writes fail if another commit happens first.

    Writes with ``marks`` are skipped if the table already has those marks. ``written`` tracks every folder written.
    """

    spark: SparkSession
    folder: Folder
    log: CommitLog
    partition_by: str | None = None
    split_bytes: int = SPLIT_BYTES
    written: list[ManagedFolder] = field(default_factory=list)

    @property
    def path(self) -> str:
        """The root path under which the table writes its parts."""
        return self.folder.path

    @property
    def name(self) -> str:
        """The table's name within its zone."""
        return self.path.rpartition("/")[2]

    def manifest(self) -> Manifest:
        """Return the latest committed manifest, or an empty one if the table does not exist."""
        return self.log.latest().get(
            self.name, Manifest(partition_by=self.partition_by)
        )

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self.manifest().version

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def marks(self) -> Marks:
        """Return the latest value of every mark."""
        return self.manifest().marks

    def has(self, marks: Marks | None) -> bool:
        """Return whether the write with these marks is already committed."""
        return bool(marks) and marks.items() <= self.marks().items()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot. If ``near`` is given, prune to the partitions its rows map to."""
        return self.scan(self.manifest(), near)

    def scan(self, manifest: Manifest, near: DataFrame | None = None) -> DataFrame:
        """Read the snapshot described by ``manifest``, with the same pruning as ``read``."""
        if not manifest.schema:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._scan(
            manifest.parts if near is None else _prune_parts(manifest, near),
            manifest.schema,
        )

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write rows without committing them, so that they can be audited first."""
        base, part = self.manifest(), self._new_part()
        write_parquet(df, part.path)
        return StagedWrite(self._scan([part.path], df.schema), part, base)

    def adopt(self, path: str, schema: str) -> None:
        """Create the table as a shallow clone of existing Parquet data, which is never copied or modified."""
        source = Folder(self.spark, path)
        if source.glob("*=*"):
            raise ValueError(
                f"{path} keeps columns in folder names; read it and replace the table instead"
            )
        commit(
            [
                PendingVersion(
                    self,
                    Manifest(
                        0,
                        {source.path: None},
                        StructType.fromDDL(schema),
                        {},
                        self.partition_by,
                    ),
                )
            ]
        )

    def replacement(self, data: DataFrame | StagedWrite) -> PendingVersion:
        """Return a pending version that overwrites the table with ``data``."""
        staged = self._staged(data)
        parts = {staged.folder.path: None}
        return PendingVersion(
            self,
            replace(
                staged.base, parts=parts, schema=staged.rows.schema, wasted_bytes=0
            ),
        )

    def rewrite(self, near: DataFrame, transform: Transform) -> PendingVersion:
        """Return a pending version with ``transform`` applied to ``read(near)``. No other partition is accessed."""
        base = self.manifest()
        return self._rewritten(base, _prune_parts(base, near), transform, near)

    def replace(
        self, data: DataFrame | StagedWrite, marks: Marks | None = None
    ) -> None:
        """Atomically overwrite the table with ``data``."""
        if not self.has(marks):
            commit([self.replacement(data)], marks)

    def append(self, data: DataFrame | StagedWrite, marks: Marks | None = None) -> None:
        """Append ``data``, creating the table if needed. Columns may be added or omitted, but cannot change type."""
        if self.has(marks):
            return
        staged = self._staged(data)
        while _has_only_compatible_appends(
            staged.base, latest := self.manifest(), marks or {}
        ):
            with suppress(ConcurrentWriteError):
                return commit(
                    [PendingVersion(self, _extend_manifest(latest, staged))], marks
                )
        raise ConcurrentWriteError(self.path)

    def merge(self, source_df: DataFrame, rule: MergeRule) -> PendingVersion:
        """Return a pending version that upserts ``source_df``, which must be unique by key and is read repeatedly."""
        return (
            self.rewrite(source_df, lambda target_df: rule.merge(target_df, source_df))
            if self.exists()
            else self.replacement(source_df)
        )

    def upsert(
        self, source_df: DataFrame, rule: MergeRule, marks: Marks | None = None
    ) -> None:
        """Run ``merge`` and commit the result. The merge keys must determine the partition."""
        if not self.has(marks):
            with ScratchFolder(self.spark) as scratch:
                commit(
                    [
                        self.merge(
                            (
                                scratch.materialise(source_df)
                                if self.exists()
                                else source_df
                            ),
                            rule,
                        )
                    ],
                    marks,
                )

    def delete_where(self, condition: Column) -> None:
        """Delete the rows that match ``condition``."""
        self._delete(
            lambda df: df.where(condition),
            lambda df: df.where(~null_to_false(condition)),
        )

    def delete_keys(self, keys_df: DataFrame) -> None:
        """Delete the rows that match a key in ``keys_df``."""
        self._delete(
            lambda df: semi_join(df, keys_df), lambda df: anti_join(df, keys_df)
        )

    def compact(self) -> None:
        """Rewrite appended parts into partitions and compact each partition that has multiple parts."""
        base = self.manifest()
        part_counts = Counter(base.parts.values())
        if fragmented_parts := [
            path for path, partition in base.parts.items() if part_counts[partition] > 1
        ]:
            commit([self._rewritten(base, fragmented_parts, lambda df: df)])

    def retired_parts(self) -> list[str]:
        """List the folders the table no longer references. They are retained for active readers until expired."""
        active_parts = set(self.manifest().parts)
        active_parents = set(map(dirname, active_parts))
        unreferenced = []
        for part in self.folder.glob("rows-*"):
            paths = (
                Folder(self.spark, part).glob(f"{_PARTITION_COLUMN}=*")
                if part in active_parents
                else [part]
            )
            unreferenced += [path for path in paths if path not in active_parts]
        return sorted(unreferenced)

    def _delete(self, find: Transform, drop_matches: Transform) -> None:
        """Rewrite the parts that contain rows matched by ``find``. A part from ``adopt`` may be a single file."""
        base = self.manifest()
        folder_col = regexp_replace("_metadata.file_path", "/[^/]*$", "")
        folders_df = (
            find(self._scan(base.parts, base.schema).withColumn("_folder", folder_col))
            .select("_folder")
            .distinct()
        )
        matched_folders = {uri_to_path(path) for (path,) in folders_df.collect()}
        if affected_parts := [
            path
            for path in base.parts
            if path in matched_folders or dirname(path) in matched_folders
        ]:
            commit(
                [
                    self._rewritten(
                        base,
                        affected_parts,
                        drop_matches,
                        find(self._scan(affected_parts, base.schema)),
                    )
                ]
            )

    def _rewritten(
        self,
        base: Manifest,
        affected_parts: Collection[str],
        transform: Transform,
        near: DataFrame | None = None,
    ) -> PendingVersion:
        """Rewrite parts with ``transform``. ``near`` identifies the changed partitions; ``None`` means compaction."""
        existing_df = self._scan(affected_parts, base.schema)
        result_df = transform(existing_df)
        part = self._new_part()
        parts = {
            path: base.parts[path]
            for path in sorted(base.parts.keys() - set(affected_parts))
        }
        is_partitioned = any(base.parts.values())
        can_partition = base.partition_by and (
            is_partitioned or self._size(affected_parts) >= self.split_bytes
        )
        if can_partition and (
            is_partitioned or near is None or base.wasted_bytes >= self.split_bytes
        ):
            # Range partitioning spreads a large partition across many tasks and keeps a small one in a single file.
            partitioned_df = result_df.withColumn(
                _PARTITION_COLUMN, _partition_expr(base)
            )
            row_hash = xxhash64(
                *[
                    quote_identifier(name)
                    for name, data_type in partitioned_df.dtypes
                    if "map<" not in data_type
                ]
            )
            write_parquet(
                partitioned_df.repartitionByRange(_PARTITION_COLUMN, row_hash),
                part.path,
                _PARTITION_COLUMN,
            )
            parts |= {
                path: path.rpartition("=")[2]
                for path in Folder(self.spark, part.path).glob(f"{_PARTITION_COLUMN}=*")
            }
        else:
            write_parquet(result_df, part.path)
            parts[part.path] = None
            if can_partition and _prunes_most_rows(base, existing_df, near):
                base = replace(base, wasted_bytes=self._size(affected_parts))
        return PendingVersion(
            self,
            replace(base, parts=parts or {part.path: None}, schema=result_df.schema),
        )

    def _new_part(self) -> ManagedFolder:
        self.written.append(part := self.folder.new_subfolder("rows"))
        return part

    def _size(self, parts: Collection[str]) -> int:
        return sum(Folder(self.spark, path).size() for path in parts)

    def _staged(self, data: DataFrame | StagedWrite) -> StagedWrite:
        return data if isinstance(data, StagedWrite) else self.stage(data)

    def _scan(self, parts: Collection[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*parts)
            if parts
            else create_small_df(self.spark, [], schema.toDDL())
        )


def _partition_expr(manifest: Manifest) -> Column:
    return coalesce(expr(manifest.partition_by).cast("string"), lit("none"))


def _count_rows_by_partition(manifest: Manifest, df: DataFrame) -> Counter[str]:
    return Counter(dict(df.groupBy(_partition_expr(manifest)).count().collect()))


def _prunes_most_rows(
    manifest: Manifest, existing_df: DataFrame, near: DataFrame
) -> bool:
    row_counts = _count_rows_by_partition(manifest, existing_df)
    return (
        2
        * sum(
            row_counts[partition]
            for partition in _count_rows_by_partition(manifest, near)
        )
        < row_counts.total()
    )


def _prune_parts(manifest: Manifest, df: DataFrame) -> list[str]:
    if not any(manifest.parts.values()):
        return list(manifest.parts)
    affected_partitions = _count_rows_by_partition(manifest, df)
    return [
        path
        for path, partition in manifest.parts.items()
        if partition is None or partition in affected_partitions
    ]


def _extend_manifest(manifest: Manifest, staged: StagedWrite) -> Manifest:
    columns = {column.name: column for column in manifest.schema}
    for column in staged.rows.schema:
        if columns.setdefault(column.name, column).dataType != column.dataType:
            raise TypeError(
                f"column {column.name} cannot become {column.dataType} in {staged.folder.path}"
            )
    parts = {**manifest.parts, staged.folder.path: None}
    return replace(manifest, parts=parts, schema=StructType(list(columns.values())))


def _has_only_compatible_appends(
    before: Manifest, after: Manifest, marks: Marks
) -> bool:
    """Return False if an intervening commit rewrote parts (possibly an erasure) or updated the same marks."""
    return set(before.parts) <= set(after.parts) and all(
        before.marks.get(m) == after.marks.get(m) for m in marks
    )
