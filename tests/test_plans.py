"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64

from almoner.entities import ENTITIES, PAYMENT
from almoner.jobs.context import open_models
from almoner.jobs.streams import stream_erasure_filter
from almoner.operators.joins import join_aggregate
from almoner.operators.salting import KeySalter
from almoner.operators.timeline import SkewConfig
from almoner.plans.models import (
    FACTS,
    MODELS,
    MONTHLY_PAYMENTS,
    PAYMENTS,
    PERSONS,
    REGISTERS,
)
from almoner.reports import anomalies, audit, population, spending
from almoner.sources.change_feed import decode_topics
from almoner.sources.dataset import Dataset
from tests.support import configured

# Lower the AQE thresholds so that kilobytes of test data behave like gigabytes on a cluster.
SMALL_DATA_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def models(spark, data_root):
    """Yield models with auto-broadcast disabled, as on a cluster where no table is small enough to broadcast."""
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield open_models(spark, str(data_root / "sf0.01"))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(models):
    reports = [
        anomalies.anomaly_counts,
        audit.ghost_rents,
        population.caseload,
        spending.accrued_cost,
        spending.rollup,
    ]
    for df in [
        *(models[name] for name in MODELS),
        *(report(models) for report in reports),
    ]:
        assert not re.search(
            "Python|Pandas|CartesianProduct|NestedLoopJoin|SinglePartition",
            get_executed_plan(df),
        )


def test_payments_are_partially_deduplicated_before_shuffle(models):
    _, pre_shuffle_plan = get_executed_plan(models[PAYMENTS]).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_fact_table_shuffles_payments_twice_and_reuses_materialised_timeline(models):
    plan = get_executed_plan(models[FACTS])
    assert (plan.count("FileScan"), plan.count("Join"), plan.count("Exchange")) == (
        2,
        1,
        3,
    )
    copy = models.using({MONTHLY_PAYMENTS: models[MONTHLY_PAYMENTS]})
    assert (
        copy.standing(*REGISTERS) is models.standing(*REGISTERS)
        and copy.payee_spread is models.payee_spread
    )


def test_small_timeline_is_broadcast(spark, data_root):
    assert "BroadcastHashJoin" in get_executed_plan(
        open_models(spark, str(data_root / "sf0.001"))[FACTS]
    )


def test_erasure_verification_join_supports_skew_splitting(spark, models, data_root):
    plan = get_executed_plan(stream_erasure_filter(spark, str(data_root / "sf0.001")))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(coalesce\(numero_individu", plan))
        == 2
    )


def test_monthly_totals_shuffle_once_after_deduplication_and_prune_columns(models):
    plan = get_executed_plan(models[MONTHLY_PAYMENTS])
    assert plan.count("Exchange") == 2
    assert "date_fin_prestation" not in plan


def test_masked_columns_are_not_read(models):
    (read_schema,) = re.findall("ReadSchema: (.*)", get_executed_plan(models[PERSONS]))
    assert not re.search("nom:|email:", read_schema)


def add_payee_skew(models):
    """Skew the data by assigning a third of the payments to a single payee and date."""
    hot_key_values = {
        "numero_individu": "IND-0000000001",
        "date_prestation": lit("2025-01-01").cast("date"),
    }
    is_hot = pmod(xxhash64("id"), lit(3)) == 0
    skewed_df = models[PAYMENT.name].withColumns(
        {
            name: when(is_hot, value).otherwise(col(name))
            for name, value in hot_key_values.items()
        }
    )
    return models.using({PAYMENT.name: skewed_df})


def test_skewed_payee_join_is_spread_across_partitions_without_aqe(spark, models):
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        sizes = [
            size
            for _, size in add_payee_skew(models)[FACTS]
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert max(sizes) < sum(sizes) / 10


def test_aqe_splits_unsalted_skewed_payee_join(spark, models):
    unsalted_config = SkewConfig(models.calendar_span, KeySalter("id", hot_hashes=[]))
    joined_df = models.standing(*REGISTERS).judge(
        add_payee_skew(models)[PAYMENTS], unsalted_config
    )
    with configured(spark, SMALL_DATA_CONF):
        assert len(joined_df.collect()) == models[PAYMENTS].count()
        assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)


def test_aqe_splits_hot_key_in_join_aggregate(spark, models):
    key = when(pmod(xxhash64("id"), lit(3)) == 0, "hot").otherwise(col("id"))
    skewed_df = models[PAYMENT.name].repartition(8).withColumn("key", key)
    with configured(spark, SMALL_DATA_CONF):
        joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == skewed_df.count()
        assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)


def test_codegen_methods_stay_below_jit_size_limit(spark, models, data_root, capsys):
    dataset = Dataset(spark, str(data_root / "sf0.01"))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        decoded_df = decode_topics(dataset.messages(), ENTITIES.values())
        for df in (
            models[FACTS],
            audit.flagged_payments(models),
            anomalies.anomaly_counts(models),
            decoded_df,
        ):
            df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
