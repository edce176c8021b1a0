"""Batched shuffle of many small records into numbered buckets, with thousands of records per row.

A Spark shuffle costs tens of bytes and a JVM round trip per row, which dwarfs a record as small as a posting. Tasks
therefore pack their records into one compressed row, a *parcel*, per destination. When there are too many buckets
for a task's buffer to fill a parcel for each, records are first routed to a bucket range and repacked there. This
keeps parcels large and buckets small at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from almoner.llm import tasks
from almoner.llm.arrays import run_offsets
from almoner.llm.tasks import Batches

PARCEL_SCHEMA = "target int, parcel binary"

# Tasks aggregate records in buffers of this size. At least half a buffer is split into at most FAN_OUT parcels.
BUFFER_BYTES = 2**24
FAN_OUT = 2**12


@dataclass(frozen=True)
class Exchange:
    """A multi-stage shuffle of records whose ``schema`` includes an int32 ``bucket`` in ``[0, buckets)``.

    Parcels are routed to ranges of ``widths[0]`` buckets, then to each narrower width, and finally to a single bucket.
    """

    schema: pa.Schema
    buckets: int
    widths: tuple[int, ...]

    @classmethod
    def of(cls, n_buckets: int, **fields: pa.DataType) -> Exchange:
        """Create an exchange with the fewest shuffle stages needed for ``n_buckets``."""
        widths = [1]
        while widths[0] * FAN_OUT < n_buckets:
            widths.insert(0, widths[0] * FAN_OUT)
        return cls(
            pa.schema({"bucket": pa.int32(), **fields}), n_buckets, tuple(widths)
        )

    def records(
        self, bucket_ids: np.ndarray, *fields: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Build a record batch from destination bucket ids and field values. Runs on executors."""
        return pa.record_batch([bucket_ids.astype(np.int32), *fields], self.schema)

    def send(self, records: Batches) -> Batches:
        """Pack records into rows of ``PARCEL_SCHEMA``. Runs on executors."""
        return self._pack(records, self.widths[0])

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Shuffle so that each bucket's parcels are contiguous within a single partition."""
        spark = parcels.sparkSession
        n_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        for width, next_width in pairwise(self.widths):
            n_ranges = -(-self.buckets // width)
            n_salts = -(-n_partitions // n_ranges)
            salted_key = col("target") * n_salts + spark_partition_id() % n_salts
            shuffled = (
                parcels.withColumn("relay", salted_key)
                .repartitionById(n_ranges * n_salts, "relay")
                .select("parcel")
            )
            parcels = tasks.map_batches(
                shuffled, partial(self._repack, width=next_width), PARCEL_SCHEMA
            )
        return parcels.repartitionById(
            min(n_partitions, self.buckets), "target"
        ).sortWithinPartitions("target")

    def receive(self, parcels: Batches) -> Iterator[tuple[int, Batches]]:
        """Yield each bucket id in a shuffled partition with an iterator over its records. Runs on executors."""
        return (
            (bucket_id, self._unpack(group))
            for bucket_id, group in tasks.iter_groups(parcels, "target")
        )

    def _pack(self, records: Batches, width: int) -> Batches:
        compressor = zstandard.ZstdCompressor(level=1)
        for buffer in tasks.coalesce_batches(records, BUFFER_BYTES // 2):
            targets = buffer["bucket"].to_numpy() // width
            # Downcast because NumPy uses radix sort for 16-bit integers, which is several times faster.
            order = np.argsort(
                targets.astype(np.min_scalar_type(self.buckets // width)), kind="stable"
            )
            buffer, offsets = buffer.take(order), run_offsets(targets[order])
            payloads = [
                compressor.compress(buffer[start:stop].serialize())
                for start, stop in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "target": targets[order[offsets[:-1]]],
                    "parcel": pa.array(payloads, pa.binary()),
                }
            )

    def _unpack(self, parcels: Batches) -> Batches:
        decompressor = zstandard.ZstdDecompressor()
        for batch in parcels:
            for payload in batch["parcel"]:
                yield pa.ipc.read_record_batch(
                    pa.py_buffer(decompressor.decompress(payload.as_buffer())),
                    self.schema,
                )

    def _repack(self, parcels: Batches, width: int) -> Batches:
        return self._pack(self._unpack(parcels), width)
