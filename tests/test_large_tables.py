"""Check that large tables avoid needless shuffles, sorts and broadcasts, using small tables planned as large ones."""

from datetime import timedelta
from decimal import Decimal
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from almoner import ContractError, Warehouse
from almoner.entities import PAYMENT, PERSON_NO, TIE_BREAK
from almoner.functions.money import daily_cost, period_days
from almoner.operators import sieve
from almoner.operators.dedup import find_duplicate_keys
from almoner.operators.frames import create_small_df
from almoner.operators.joins import (
    join_label,
    diff_tables,
    net_moves,
    find_orphan_keys,
    semi_join,
    anti_join,
)
from almoner.plans.build import build
from almoner.plans.models import CALENDAR, FACTS, PAYMENTS, PAYEE_TALLIES
from almoner.plans.publish import publish_table, publish_view, require_key
from almoner.plans.silver import get_current_rows
from almoner.quality import checks, suites
from almoner.quality.catalog import detect_schema_drift
from almoner.quality.findings import repeated_allowances
from almoner.runs import Run
from almoner.sources.dataset import SCHEMAS
from almoner.storage import changes
from almoner.storage.scratch import ScratchFolder
from tests.support import (
    CONTRACT,
    NOW,
    to_multiset,
    make_bronze_df,
    index_by_key,
    configured,
    make_models,
    make_payment,
)


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(sieve, "SIFT_BYTES", 0)
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def things(spark):
    """Return 1,000 rows with distinct keys, the first of which is null."""
    return spark.range(1000, numPartitions=2).selectExpr(
        "string(nullif(id, 0)) AS key", "id AS n"
    )


def iter_plan_nodes(df):
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        stack += [node.children().apply(i) for i in range(node.children().size())]


def count_shuffled_values(df, column):
    """Return the number of values of ``column`` that were shuffled when ``df`` was collected."""
    exchanges = [node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange"]
    matching_exchanges = [
        node for node in exchanges if column in node.schema().fieldNames()
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_exchanges
    )


def test_semi_and_anti_joins_shuffle_only_matching_rows(spark, things):
    keys_df = create_small_df(
        spark, [("7",), ("7",), (None,), ("absent",)], "key string"
    )
    matched_df = semi_join(things, keys_df)
    unmatched_df = anti_join(things, keys_df)
    assert to_multiset(matched_df) == to_multiset(
        [("7", 7), (None, 0)]
    ) and to_multiset(unmatched_df) == to_multiset(things.where("n NOT IN (0, 7)"))
    assert (
        count_shuffled_values(matched_df, "n")
        == count_shuffled_values(unmatched_df, "n")
        == 2
    )


def test_joins_handle_key_filter_false_positives_and_mismatched_key_types(
    things, monkeypatch
):
    subset_df = things.where("n < 3")
    assert to_multiset(
        semi_join(things, subset_df.selectExpr("int(n) AS n"))
    ) == to_multiset(subset_df)
    monkeypatch.setattr(
        sieve, "fingerprint", lambda columns: xxhash64(*columns).bitwiseAND(3)
    )
    assert to_multiset(semi_join(things, subset_df.select("key"))) == to_multiset(
        subset_df
    )
    assert to_multiset(anti_join(things, subset_df.select("key"))) == to_multiset(
        things
    ) - to_multiset(subset_df)


def test_table_is_partitioned_only_after_a_change_that_would_benefit(
    spark, things, tmp_path
):
    table = Warehouse(spark, str(tmp_path), split_bytes=1).table(
        "zone", "things", "n div 250"
    )
    table.append(things)
    for predicate, expected_partitions in [
        ("n % 100 = 0", 1),
        ("n % 100 = 1", 1),
        ("n = 2", 1),
        ("n = 3", 4),
    ]:
        table.delete_where(expr(predicate))
        assert len(table.manifest().parts) == expected_partitions
    assert to_multiset(table.read()) == to_multiset(
        things.where("n % 100 > 1 AND n > 3")
    )


def test_version_diff_compares_rows_only_in_changed_partitions(
    spark, warehouse, things, monkeypatch
):
    table = warehouse.table("zone", "things", "n div 10")
    compared_dfs = []
    table.replace(things.selectExpr("n", "1 AS x", "int(NULL) AS y"))
    table.replace(
        things.selectExpr("n", "if(n = 5, NULL, 1) AS x", "if(n = 5, 1, NULL) AS y")
    )
    monkeypatch.setattr(
        changes,
        "net_moves",
        lambda old, new: compared_dfs.append(old) or net_moves(old, new),
    )
    assert to_multiset(
        changes.get_changes_since(table, 1, ScratchFolder(spark)).touched
    ) == to_multiset([(5, 1, None), (5, None, 1)])
    assert compared_dfs[-1].count() == 10


@pytest.fixture
def deliveries():
    """Return 50 payments, plus a duplicate of one and a later correction of another."""
    payments = [
        make_payment(str(n), "payee", "LOYER", 1, "2025-01-01") for n in range(50)
    ]
    return [
        *payments,
        payments[1],
        make_payment("0", "payee", "LOYER", -2, "2025-01-01", at="2026-10-01"),
    ]


def test_get_current_rows_shuffles_only_duplicate_payment_ids(spark, deliveries):
    current_df = get_current_rows(
        make_bronze_df(spark, PAYMENT, deliveries), PAYMENT
    ).select("id", "montant_prestation")
    assert to_multiset(current_df) == to_multiset(
        [("0", -2), *((str(n), 1) for n in range(1, 50))]
    )
    assert count_shuffled_values(current_df, "id") <= 4


def test_key_validation_shuffles_only_duplicate_keys(things):
    duplicates_df = find_duplicate_keys(things.union(things.where("n < 2")), ["key"])
    assert (
        to_multiset(duplicates_df) == to_multiset([(None, 2), ("1", 2)])
        and count_shuffled_values(duplicates_df, "key") == 4
    )
    facts_df = things.withColumnRenamed("key", "pk_prestation")
    require_key(FACTS, facts_df.dropna())
    with pytest.raises(ContractError, match="has 2 repeated or null"):
        require_key(FACTS, facts_df.union(facts_df.where("n = 1")))


def test_skewed_partition_is_written_by_multiple_tasks(warehouse, things):
    table = warehouse.table("zone", "things", "n < 990")
    table.append(things)
    table.delete_where(col("n") == 999)
    assert to_multiset(table.read()) == to_multiset(things.where("n < 999"))
    assert (
        max(
            row_count
            for _, row_count in table.read()
            .groupBy("_metadata.file_path")
            .count()
            .collect()
        )
        < 250
    )


def test_catalog_is_not_broadcast_despite_small_size_estimate(spark, tmp_path):
    catalog_rows = [
        ("main", NOW + timedelta(n), "bronze", "t", "c", 1, data_type)
        for n, data_type in enumerate(["text", "date"])
    ]
    create_small_df(spark, catalog_rows, SCHEMAS["catalog_columns"]).write.parquet(
        path := str(tmp_path / "catalog")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        drift_df = detect_schema_drift(spark.read.parquet(path), "bronze")
        assert [row.change_kind for row in drift_df.collect()] == ["retyped"]
    broadcasts = [
        node
        for node in iter_plan_nodes(drift_df)
        if node.nodeName() == "BroadcastExchange"
    ]
    assert not any("column_name" in node.schema().fieldNames() for node in broadcasts)


def test_diff_tables_shuffles_only_differing_rows(things):
    old_df = things.where("n > 1").selectExpr("key", "1 AS x", "int(NULL) AS y")
    new_df = things.where("n NOT IN (0, 2)").selectExpr(
        "key", "if(n = 3, NULL, 1) AS x", "if(n = 3, 1, NULL) AS y"
    )
    diff_df = diff_tables(old_df, new_df, "key", ["x", "y"]).drop("old", "new")
    assert to_multiset(diff_df) == to_multiset(
        [("1", "added", None), ("2", "removed", None), ("3", "changed", "x,y")]
    )
    assert count_shuffled_values(diff_df, "key") == 4


def test_daily_cost_matches_decimal_division_without_using_it(spark):
    amounts = [
        (Decimal(cents) / 100,) for cents in (*range(-60, 61), 10**12 - 1, 1 - 10**12)
    ]
    periods_df = spark.range(-1, 32).selectExpr(
        "date'2025-01-01' AS first", "date_add(first, int(id)) AS last"
    )
    cases_df = create_small_df(spark, amounts, "amount decimal(12,2)").crossJoin(
        broadcast(periods_df)
    )
    amount, start, end = map(col, cases_df.columns)
    costs_df = cases_df.select("*", daily_cost(amount, start, end))
    assert to_multiset(costs_df) == to_multiset(
        cases_df.select("*", F.round(amount / period_days(start, end), 2))
    )
    assert " / " not in next(iter_plan_nodes(costs_df)).toString()


def get_compression_codecs(df):
    footers = [pq.read_metadata(urlparse(file).path) for file in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_published_table_uses_zstd_regardless_of_session_codec(spark, warehouse):
    with configured(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert get_compression_codecs(
            publish_table(make_models(spark), CALENDAR, warehouse)
        ) == {"ZSTD"}


def test_channel_priority_breaks_ties_and_shuffles_only_duplicate_ids(
    spark, deliveries
):
    conflicting_payment = make_payment(
        "2", "payee", "LOYER", 7, "2025-01-01", _batch_id="a"
    )
    ranked_df = make_bronze_df(
        spark, PAYMENT, [*deliveries, conflicting_payment]
    ).withColumn(TIE_BREAK, struct("montant_prestation"))
    current_df = get_current_rows(ranked_df, PAYMENT).select("id", "montant_prestation")
    assert (
        dict(current_df.collect())["2"] == 7
        and count_shuffled_values(current_df, "id") <= 6
    )


def test_uniqueness_checks_shuffle_only_duplicate_values(things):
    tables = {"things": things.union(things.where("n < 2"))}
    single_key_df = checks.unique("things", "key").failing_rows(tables)
    composite_key_df = checks.unique_combination("things", "key", "n").failing_rows(
        tables
    )
    assert to_multiset(single_key_df) == to_multiset([("1", 2)]) and to_multiset(
        composite_key_df
    ) == to_multiset([(None, 0, 2), ("1", 1, 2)])
    assert (
        count_shuffled_values(single_key_df, "key"),
        count_shuffled_values(composite_key_df, "key"),
    ) == (2, 4)


def test_find_orphan_keys_aggregates_child_rows_before_shuffle(spark, things):
    child_df = things.selectExpr("if(n < 2, key, 'busy') AS key")
    orphans_df = find_orphan_keys(
        child_df, create_small_df(spark, [("1",), ("1",), (None,)], "key string"), "key"
    )
    assert (
        to_multiset(orphans_df) == to_multiset([("busy", 998), (None, 1)])
        and count_shuffled_values(orphans_df, "key") < 10
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        node_names = [
            node.nodeName()
            for node in iter_plan_nodes(find_orphan_keys(child_df, things, "key"))
        ]
    assert node_names.index("BroadcastHashJoin") < node_names.index("HashAggregate")


def test_intermediate_results_use_zstd_regardless_of_session_codec(spark, things):
    with configured(
        spark, {"spark.sql.parquet.compression.codec": "snappy"}
    ), ScratchFolder(spark) as scratch:
        assert get_compression_codecs(scratch.materialise(things)) == {"ZSTD"}


def test_published_payments_view_sorts_only_duplicate_ids(spark, deliveries):
    view_df = publish_view(make_models(spark, prestation=deliveries), PAYMENTS)
    assert len(view_df.collect()) == 50 and count_shuffled_values(view_df, "id") <= 4
    assert index_by_key(view_df, "id", "montant_prestation")["0"] == -2


def test_blocking_rule_checks_corrections_without_sorting_all_payments(
    spark, deliveries
):
    (positive_amount_check,) = suites.rules(CONTRACT, ["RG_14"])
    failing_df = positive_amount_check.failing_rows(
        make_models(spark, prestation=deliveries)
    )
    assert [row.id for row in failing_df.collect()] == ["0"] and count_shuffled_values(
        failing_df, "id"
    ) <= 4


def test_join_label_shuffles_only_rows_with_non_default_labels(things):
    df = things.dropna()
    labelled_df = df.withColumn(
        "label", expr("CASE WHEN n = 1 THEN 'rare' WHEN n > 2 THEN 'common' END")
    )
    for default_label, expected_shuffled in [
        ("common", 2),
        (None, 998),
        ("absent", 999),
    ]:
        joined_df = join_label(df, labelled_df.drop("n"), "key", default_label)
        assert (
            to_multiset(joined_df) == to_multiset(labelled_df)
            and count_shuffled_values(joined_df, "n") == expected_shuffled
        )


def test_view_is_materialized_for_checks_without_derived_surrogate_key(
    spark, warehouse, deliveries
):
    def get_rows_and_stored_columns(published):
        files = published[PAYMENTS].inputFiles()
        return to_multiset(published[PAYMENTS]), {
            name for file in files for name in pq.read_schema(urlparse(file).path).names
        }

    models = make_models(spark, prestation=deliveries)
    quality_checks = [checks.unique(PAYMENTS, "sk_id")]
    outcome = build(
        models,
        warehouse,
        Run("build", NOW),
        quality_checks,
        only=[PAYMENTS],
        measure=get_rows_and_stored_columns,
    )
    rows, columns = outcome.measured
    assert rows == to_multiset(models[PAYMENTS]) and columns == set(
        models[PAYMENTS].columns
    ) - {"sk_id"}
    assert [result.n_failures for result in outcome.results] == [0]


def test_fingerprint_count_skips_map_side_aggregation_and_scales_partitions_with_input(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "COUNT_BYTES", 1)
    for num_partitions in (
        spark.sparkContext.defaultParallelism * factor for factor in (2, 3)
    ):
        monkeypatch.setattr(
            sieve, "_file_sizes", lambda _df, size=num_partitions: [size]
        )
        nodes = list(
            iter_plan_nodes(sieve.KeyFilter.of_repeats(spark.range(100), ["id"]).blocks)
        )
        (exchange,) = [
            node
            for node in nodes
            if node.nodeName() == "Exchange" and "_salt" in node.schema().fieldNames()
        ]
        assert exchange.numPartitions() == num_partitions and list(
            exchange.schema().fieldNames()
        ) == [sieve.FINGERPRINT_COLUMN, "_salt"]


def test_hot_key_fingerprints_are_salted_and_still_detected_as_duplicates(spark):
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, NULL, id % 39998) AS key"
    )
    assert to_multiset(find_duplicate_keys(df, ["key"])) == to_multiset(
        [(None, 20_000), (1, 2)]
    )
    salt_counts_df = (
        sieve._compute_salted_fingerprints(df, ["key"]).groupBy("_salt").count()
    )
    assert to_multiset(salt_counts_df) == to_multiset(
        [(None, 20_000), *((partition_id, 5000) for partition_id in range(4))]
    )


def test_repeated_allowances_aggregates_only_months_with_multiple_allowances(spark):
    payments = [
        make_payment(str(n), str(n % 49), CONTRACT.allowance_type, 1, "2025-01-01")
        for n in range(50)
    ]
    models = make_models(spark, prestation=payments)
    monthly_counts_df = (
        models.payee_tallies()
        .groupBy(PERSON_NO, "mois")
        .agg(F.sum("nb_forfaits").alias("nb_forfaits"))
    )
    for input_models in (
        models,
        models.using(
            {PAYEE_TALLIES: ScratchFolder(spark).materialise(monthly_counts_df)}
        ),
    ):
        result_df = repeated_allowances(input_models).drop("mois")
        assert (
            to_multiset(result_df) == to_multiset([("0", 2)])
            and count_shuffled_values(result_df, "mois") <= 2
        )
