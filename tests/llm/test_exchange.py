import pyarrow as pa
import pytest

from almoner.llm.exchange import PARCEL_SCHEMA, Exchange
from almoner.llm.tasks import map_batches
from tests.support import to_multiset


@pytest.mark.parametrize(("fan_out", "hops"), [(64, 1), (4, 3)])
def test_routes_records_to_buckets_in_single_and_multi_hop_shuffles(
    spark, monkeypatch, fan_out, hops
):
    monkeypatch.setattr("almoner.llm.exchange.FAN_OUT", fan_out)
    exchange = Exchange.of(50, value=pa.int64())

    def send(batches):
        return exchange.send(
            exchange.records(batch["id"].to_numpy() % 50, batch["id"])
            for batch in batches
        )

    def sum_by_bucket(batches):
        for bucket, records in exchange.receive(batches):
            yield pa.record_batch(
                {
                    "bucket": [bucket],
                    "sum": [sum(sum(part["value"].to_numpy()) for part in records)],
                }
            )

    sent_df = map_batches(spark.range(5000, numPartitions=3), send, PARCEL_SCHEMA)
    sums_df = map_batches(
        exchange.deliver(sent_df), sum_by_bucket, "bucket bigint, sum bigint"
    )
    assert to_multiset(sums_df) == to_multiset(
        (bucket, sum(range(bucket, 5000, 50))) for bucket in range(50)
    )
    assert len(exchange.widths) == hops and sent_df.count() <= 3 * fan_out
