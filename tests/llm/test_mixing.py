import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from almoner.llm.mixing import Mixture, mix_documents, plan_mixture
from almoner.llm.splitting_tree import assign_blocks_to_shards
from almoner.operators.frames import create_small_df
from tests.llm.support import make_corpus_df, check_and_drop_conflicting_columns
from tests.support import to_multiset

SCHEMA = "doc_id bigint, text string, source string"


def test_assigns_each_block_once_with_random_shuffle_distribution(spark):
    quotas = {0: 12_000, 1: 5999, 2: 1, 3: 0}
    num_shards = 300
    assignments = assign_blocks_to_shards(
        create_small_df(spark, quotas.items(), "source_no bigint, quota bigint"),
        num_shards,
        seed=1,
    ).collect()
    assert to_multiset(row[:2] for row in assignments) == to_multiset(
        (source, n) for source, quota in quotas.items() for n in range(quota)
    )
    assert Counter(row.shard for row in assignments) == dict.fromkeys(
        range(num_shards), 60
    )
    hypergeometric_variance = 60 * (2 / 3) * (1 / 3)
    first_source_counts = np.bincount(
        [row.shard for row in assignments if row.source_no == 0]
    )
    assert first_source_counts.var() == pytest.approx(hypergeometric_variance, rel=0.3)


def test_redistributes_budget_until_no_source_exceeds_capacity(spark):
    sizes = {"B": 10, "a": 200, "b": 700, "é": 0, None: 90}
    docs = make_corpus_df(
        spark, [(size, "w " * size, source) for source, size in sizes.items()], SCHEMA
    )
    plan = plan_mixture(docs, Mixture((5, 2, 1), budget=1.5)).select(
        "source_size", "target", "taken"
    )
    assert to_multiset(plan) == to_multiset(
        [(10, 20, 20), (200, 400, 400), (700, 900, 700), (0, 0, 0), (90, 180, 180)]
    )


def test_mixing_approximates_source_targets_and_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr("almoner.llm.splitting_tree.SOURCES_PER_TREE", 2)
    rng = random.Random(10)
    sources = ["hot"] * 4 + ["small", "unwanted", None]
    rows = [
        (doc_id, "w " * rng.randint(1, 60), rng.choice(sources))
        for doc_id in range(1400)
    ]
    rows += [
        *rows[:40],
        (None, "no id", "small"),
        (7, None, "small"),
        (8, "w " * 20_000, "hot"),
    ]
    docs = make_corpus_df(spark, rows, SCHEMA)
    mixture = Mixture(
        {"hot": 3, "small": 5, None: 0.4}, block_words=100, shard_words=3000
    )

    plan = plan_mixture(docs, mixture).collect()
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.source_size, row.target] += row.taken
        assert not row.size or row.target // row.source_size <= len(row.shards) <= -(
            -row.target // row.source_size
        )
    assert len(plan) == len(rows) and len(sampled_words) == 4
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(size for size, _ in sampled_words)
    )
    assert all(
        abs(word_count - target) <= 30
        for (_, target), word_count in sampled_words.items()
    )
    assert sorted(
        map(str, plan_mixture(docs.repartition(5, "source"), mixture).collect())
    ) == sorted(map(str, plan))

    mixed_rows = check_and_drop_conflicting_columns(
        mix_documents(docs, mixture)
    ).collect()
    assert set(map(tuple, mixed_rows)) <= set(rows)
    assert to_multiset(
        (row.doc_id, len(row.text.split())) for row in mixed_rows
    ) == to_multiset(r[:2] for r in plan for _ in r.shards)
    first_shard_counts = Counter(
        row.doc_id for row in plan for shard in row.shards if shard == 0
    )
    assert (
        Counter(row.doc_id for row in mixed_rows[: first_shard_counts.total()])
        == first_shard_counts
    )


def test_sources_reach_targets_despite_very_long_documents(spark):
    sizes = [1500, 400, *[2] * 1000]
    rows = [
        (10_000 * source + n, "w " * size, str(source))
        for source in range(12)
        for n, size in enumerate(sizes)
    ]
    plan = plan_mixture(
        make_corpus_df(spark, rows, SCHEMA),
        Mixture((11, 13, 15, 17, 19, 15), budget=1.5),
    )
    totals = (
        plan.groupBy(expr("doc_id div 10000"), "target").agg(F.sum("taken")).collect()
    )
    assert (
        len(totals) == 12
        and max(abs(sampled_words - target) for _, target, sampled_words in totals) <= 1
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_output(spark, rows):
    assert (
        mix_documents(make_corpus_df(spark, rows, SCHEMA), Mixture([1])).collect() == []
    )
