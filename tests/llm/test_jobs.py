"""Integration tests for the corpus jobs and pipeline, using the sample tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from almoner.llm import jobs, sql
from almoner.llm.tasks import store
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df
from tests.support import to_multiset, connect_duckdb

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.mark.parametrize("name", sql.list_sql_jobs())
def test_job_matches_reference_sql(spark, sample, name):
    actual = getattr(jobs, name)(spark, str(sample))
    expected = connect_duckdb(sample).sql(sql.load_sql(name))
    assert actual.columns == expected.columns
    assert to_multiset(actual) == to_multiset(expected.fetchall())


def test_language_id_has_high_accuracy_and_low_rejection_rate_on_held_out_docs(
    spark, sample
):
    predictions = jobs.document_languages(spark, str(sample)).where("held_out")
    labelled_df = predictions.join(jobs.read_table(spark, str(sample)), "doc_id")
    accuracy, rejection_rate = labelled_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy >= 0.98 and rejection_rate <= 0.02


def test_repetition_rules_keep_high_quality_and_drop_low_quality_docs(spark, sample):
    labelled_df = jobs.repetition_quality(spark, str(sample)).join(
        jobs.read_table(spark, str(sample), "labels"), "doc_id"
    )
    eval_df = labelled_df.where("NOT base_failed OR quality = 0")
    pass_rates = dict(eval_df.groupBy("quality").agg(expr("avg(int(kept))")).collect())
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.3


def test_each_pipeline_stage_transforms_previous_output(spark, sample):
    rows = list(map(tuple, jobs.read_table(spark, str(sample)).collect()))
    longest = max(rows, key=lambda row: row[4])
    null_id_row = (None, " ".join(reversed(longest[1].split())), None, None, None)
    rows += [
        *rows[:5],
        null_id_row,
        *((-1, text, None, None, None) for text in EDGE_CASE_TEXTS),
    ]
    rows += [
        (10**6, longest[1].replace(" ", "\t"), *longest[2:]),
        (10**6 + 1, longest[1] + " the end", *longest[2:]),
    ]
    docs, id_counts = make_corpus_df(spark, rows, SCHEMA), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, str(sample)))
        id_counts[name] = Counter(
            row.doc_id
            for row in (
                docs.where("piece = 0") if name == "packing" else docs
            ).collect()
        )

    assert id_counts["language_id"].total() >= 0.97 * len(rows) and id_counts[
        "language_id"
    ][-1] < len(EDGE_CASE_TEXTS)
    assert (
        id_counts["jaccard_join"] < id_counts["exact_dedup"] < id_counts["language_id"]
    )
    assert [10**6 in id_counts[name] for name in ("language_id", "exact_dedup")] == [
        True,
        False,
    ]
    assert [
        10**6 + 1 in id_counts[name] for name in ("exact_dedup", "jaccard_join")
    ] == [True, False]
    assert (
        id_counts["jaccard_join"][None] == 1
        and id_counts["source_mixing"].keys() <= id_counts["jaccard_join"].keys()
    )
    assert id_counts["source_mixing"].total() == pytest.approx(
        1.5 * id_counts["jaccard_join"].total(), rel=0.1
    )
    assert id_counts["packing"] == id_counts["source_mixing"]


def test_pipeline_returns_empty_output_for_empty_input(spark, tmp_path):
    make_corpus_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
