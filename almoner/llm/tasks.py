"""Helpers for running vectorised code in Spark tasks: batch sizing, packed shuffles, materialisation and file I/O."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, nullif, octet_length

from almoner.llm.arrays import chunk_by_size, run_offsets
from almoner.storage.files import Folder
from almoner.storage.scratch import ScratchFolder

Batches = Iterable[pa.RecordBatch]

# Vectorised code uses tens of bytes of memory per byte of text, so text is processed in slices of this size.
SLICE_BYTES = 2**20

# A batch sent to Python has several off-heap copies, which makes Spark's default of 64 MB too large.
BATCH_BYTES = 2**21

# Sentinel for a null id wherever ids are non-nullable integers. It must not be used as a real id.
NULL_ID = 2**63 - 1

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONTEXTS_WITH_LIBRARY = WeakSet()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def sortable_id(col_name: str = "doc_id") -> Column:
    """Replace null ids with ``NULL_ID`` so that they sort last."""
    return coalesce(col(col_name).cast("long"), lit(NULL_ID))


def original_id(col_name: str = "doc_id") -> Column:
    """Convert ``NULL_ID`` back to null, reversing ``sortable_id``."""
    return nullif(col(col_name), lit(NULL_ID))


def text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose their task count."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return the task count needed to process ``amount`` at ``per_task`` each, but at least the default parallelism."""
    return max(-(-amount // per_task), spark.sparkContext.defaultParallelism)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this library with ``mapInArrow``."""

    def wrapper(batches):
        yield from function(batches)
        _release_memory()

    _prepare_session(rows.sparkSession)
    return rows.mapInArrow(wrapper, schema)


def map_column(
    spark: SparkSession,
    column: Column,
    function: Callable[[pa.Array], pa.Array],
    kind: str,
) -> Column:
    """Apply a function from this library to ``column`` as an Arrow UDF. Other columns stay in the JVM."""

    def wrapper(values):
        results = function(values)
        _release_memory()
        return results

    _prepare_session(spark)
    # Mark as nondeterministic so that Catalyst evaluates it once instead of inlining it into every filter on its result.
    return arrow_udf(wrapper, kind).asNondeterministic()(column)


def split_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``limit`` bytes of ``column``, or a single row.

    Arrow's pool retains freed memory, which NumPy cannot reuse, so it is released after each slice.
    """
    for batch in batches:
        for rows in chunk_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[rows]
            pa.default_memory_pool().release_unused()


def coalesce_batches(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def iter_groups(
    batches: Batches, column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream the groups of a partition that is sorted by an integer ``column``."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[column].to_numpy()
            for start, stop in pairwise(run_offsets(keys)):
                yield int(keys[start]), batch[start:stop]

    for key, runs in groupby(iter_runs(), itemgetter(0)):
        yield key, map(itemgetter(1), runs)


def store(rows: DataFrame, scratch: ScratchFolder | None = None) -> DataFrame:
    """Materialise a DataFrame in shared scratch storage and clean up its shuffle files, which are no longer needed.

    If ``scratch`` is omitted, the result is kept for the lifetime of the Python process.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return (scratch or ScratchFolder(rows.sparkSession)).materialise(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified output path. A non-empty folder raises ``FileExistsError`` and is never cleared."""
    folder = Folder(spark, path)
    if folder.glob("*"):
        raise FileExistsError(f"{folder.path} is not empty")
    return folder.path


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so that a failed task never exposes a partial file."""
    fs, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _release_memory() -> None:
    """Release unused Arrow memory. Spark reuses workers, which would otherwise stay at peak memory usage while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit, unless it is already configured, and ship this library to the executors."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library's modules to the executors once per SparkContext, so that it need not be installed there."""
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
        return
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for name, module in _modules(resources.files(package), package):
            archive.writestr(name, module.read_bytes())
    folder = Folder(spark, ScratchFolder(spark).new_path())
    folder.create(f"{package}-modules.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{package}-modules.zip")
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def _modules(folder: Traversable, prefix: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
