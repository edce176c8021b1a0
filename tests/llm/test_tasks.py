import pyarrow as pa

from almoner.llm import tasks


def test_map_batches_limits_batch_bytes_and_preserves_row_count(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    texts_df = spark.range(400, numPartitions=1).selectExpr(
        "concat(id, repeat('x', 50000)) AS text"
    )
    batch_sizes = tasks.map_batches(
        texts_df, get_batch_sizes, "n_rows bigint, n_bytes bigint"
    ).collect()
    assert sum(size.n_rows for size in batch_sizes) == 400
    assert max(size.n_bytes for size in batch_sizes) < 1.1 * tasks.BATCH_BYTES
