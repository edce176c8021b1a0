from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from almoner import Warehouse
from almoner.operators.frames import create_small_df
from almoner.operators.upserts import MergeRule
from almoner.storage.changes import get_changes_since
from almoner.storage.partitions import by_key_range
from almoner.storage.scratch import ScratchFolder, get_checkpoint_dir
from almoner.storage.table import commit
from tests.support import to_multiset

SCHEMA = "key string, n int"


@pytest.fixture
def table(warehouse):
    return warehouse.table("zone", "things")


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


def local(path: str) -> Path:
    return Path(urlparse(path).path)


def test_table_exists_only_after_first_commit(warehouse, table, rows):
    staged = table.stage(rows(("a", 1)))
    assert warehouse.tables() == {}
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(staged)
    assert list(warehouse.tables()) == [("zone", "things")]


def test_append_with_same_commit_markers_is_idempotent(table, rows):
    for batch_id in "11223":
        table.append(rows((batch_id, 0)), {"batch": batch_id})
    assert to_multiset(table.read()) == to_multiset([("1", 0), ("2", 0), ("3", 0)])
    assert (table.version(), table.marks()) == (3, {"batch": "3"})


def test_append_allows_new_columns_but_rejects_type_changes(table, rows):
    table.append(rows(("a", 1)))
    table.append(rows(("b", 2)).withColumn("extra", lit(True)))
    with pytest.raises(TypeError, match="column n"):
        table.append(rows(("c", 3)).withColumn("n", lit("three")))
    assert to_multiset(table.read()) == to_multiset([("a", 1, None), ("b", 2, True)])


@pytest.mark.parametrize(
    ("rule", "a", "null"),
    [
        (MergeRule(["key"]), 2, 4),
        (MergeRule(["key"], ["n"]), 3, 5),
        (MergeRule(["key"], ["n"], True), 1, 4),
    ],
)
def test_upsert_resolves_conflicts_by_merge_rule(warehouse, rows, rule, a, null):
    for table in (
        warehouse.table("zone", "whole"),
        warehouse.table("zone", "split", partition_by="key"),
    ):
        for batch in (
            [("a", 3), (None, 5), ("untouched", 0)],
            [("a", 1), (None, 4)],
            [],
            [("a", 2), ("new", 9)],
        ):
            table.upsert(rows(*batch), rule)
        assert to_multiset(table.read()) == to_multiset(
            [("a", a), (None, null), ("untouched", 0), ("new", 9)]
        )


def test_small_upserts_do_not_read_or_rewrite_unaffected_partitions(warehouse, rows):
    table = warehouse.table("zone", "things", by_key_range("key"))
    rule = MergeRule(["key"])
    existing_rows = [(f"P-{million}000000", 0) for million in range(1, 6)]
    for batch in (existing_rows[:4], existing_rows[4:]):
        table.upsert(rows(*batch), rule)
    original_files = {
        local(file): local(file).read_bytes() for file in table.read().inputFiles()
    }
    # Temporarily corrupt these files so that any job that opens one fails.
    for file in original_files:
        file.write_bytes(b"not Parquet")

    for n in range(40):
        table.upsert(rows((f"P-9{n % 30:06d}", n)), rule, {"batch": str(n)})

    for file, content in original_files.items():
        file.write_bytes(content)
    assert (
        original_files.keys() < set(map(local, table.read().inputFiles()))
        and len(table.manifest().parts) == 6
    )
    assert to_multiset(table.read()) == to_multiset(
        [*existing_rows, *((f"P-9{n % 30:06d}", n) for n in range(10, 40))]
    )


def test_small_table_stays_unpartitioned(spark, rows, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("zone", "things", partition_by="key")
    for key in "abc":
        table.upsert(rows((key, 1)), MergeRule(["key"]))
    assert list(table.manifest().parts.values()) == [None]


def test_get_changes_since_returns_added_and_removed_rows_until_history_expires(
    spark, warehouse, table, rows
):
    for batch in ([("a", 1), ("b", 2)], [("c", 3)], [("d", None)]):
        table.append(rows(*batch))
    changes = get_changes_since(table, 1, ScratchFolder(spark))
    assert (to_multiset(changes.touched), changes.has_removals) == (
        to_multiset([("c", 3), ("d", None)]),
        False,
    )
    table.compact()
    table.delete_where(col("n") == 1)
    assert to_multiset(
        get_changes_since(table, 2, ScratchFolder(spark)).touched
    ) == to_multiset([("a", 1), ("d", None)])

    assert (
        len(Warehouse(spark, warehouse.root).expire())
        == len(table.retired_parts())
        == 4
    )
    assert warehouse.expire() == table.retired_parts() == []
    assert (
        get_changes_since(table, 2, ScratchFolder(spark)).touched is None
        and table.read().count() == 3
    )


def test_deleting_upserted_row_does_not_restore_previous_version(table, rows):
    table.upsert(rows(("a", 1), ("b", 1)), MergeRule(["key"]))
    table.upsert(rows(("a", 2)), MergeRule(["key"]))
    table.delete_where(col("n") == 2)
    assert to_multiset(table.read()) == to_multiset([("b", 1)])


def test_delete_rewrites_only_affected_parts_and_preserves_external_files(
    spark, table, rows, tmp_path
):
    external_path = str(tmp_path / "original")
    rows(("a", 1), ("b", None)).write.parquet(external_path)
    table.adopt(external_path, SCHEMA)
    table.append(rows(("c", 3), ("d", 4)))

    table.delete_where(col("n") == 3)
    assert any("/original/" in file for file in table.read().inputFiles())
    table.delete_where(col("n") == 1)
    version = table.version()
    table.delete_where(col("n") == 1)

    assert table.version() == version
    assert to_multiset(table.read()) == to_multiset([("b", None), ("d", 4)])
    assert to_multiset(spark.read.parquet(external_path)) == to_multiset(
        [("a", 1), ("b", None)]
    )


def test_delete_replaces_only_affected_partitions(spark, rows, tmp_path):
    table = Warehouse(spark, str(tmp_path / "café 100%"), split_bytes=0).table(
        "zone", "things", "n div 3"
    )
    table.append(rows(*[(str(n), n) for n in range(9)]))
    table.delete_where(col("n") == 0)
    parts_before = table.manifest().parts
    table.delete_where(col("n") == 8)

    assert to_multiset(table.read().select("n")) == to_multiset(zip(range(1, 8)))
    assert sorted(
        parts_before[path]
        for path in parts_before.keys() & table.manifest().parts.keys()
    ) == ["0", "1"]
    assert to_multiset(
        spark.read.parquet(*table.retired_parts()).select("n")
    ) == to_multiset(zip([*range(9), 6, 7, 8]))
    table.delete_where(lit(True))
    assert table.read().isEmpty()


def test_scratch_folder_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, rows
):
    with ScratchFolder(spark) as outer_scratch:
        outer_df = outer_scratch.materialise(rows(("kept", 1)))
        with ScratchFolder(spark) as inner_scratch:
            inner_file = local(
                inner_scratch.materialise(rows(("gone", 2))).inputFiles()[0]
            )
            assert inner_file.is_relative_to(local(get_checkpoint_dir(spark)))
        assert not inner_file.exists()
        assert to_multiset(outer_df) == to_multiset([("kept", 1)])


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
