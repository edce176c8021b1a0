from pathlib import Path

import pytest
from pyspark.sql.functions import col

from almoner.llm.stages import run_in_scratch, run_with_checkpoints
from almoner.storage.files import Folder, uri_to_path
from tests.llm.support import make_corpus_df, check_and_drop_conflicting_columns
from tests.support import to_multiset


@pytest.fixture
def data_dir(spark, tmp_path):
    make_corpus_df(spark, enumerate("abcd")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def make_drop_stage(doc_id, input_paths):
    """Build a stage that drops one document and appends one of its input files to ``input_paths``."""

    def stage(spark, docs_df, data_dir):
        input_paths.append(uri_to_path(docs_df.inputFiles()[0]))
        return docs_df.where(col("doc_id") != doc_id)

    return f"without_{doc_id}", stage


def test_scratch_run_deletes_intermediate_results_and_preserves_input(spark, data_dir):
    input_paths = []
    result_df = run_in_scratch(
        spark, [make_drop_stage(doc_id, input_paths) for doc_id in range(3)], data_dir
    )
    assert to_multiset(check_and_drop_conflicting_columns(result_df)) == to_multiset(
        [(3, "d")]
    )
    assert [Folder(spark, path).exists() for path in input_paths] == [
        True,
        False,
        False,
    ]


def test_resumes_from_last_checkpoint_after_write_failure(spark, data_dir):
    input_paths = []
    output_dir = f"{data_dir}/prepared"
    stages = [make_drop_stage(doc_id, input_paths) for doc_id in range(4)]
    failing_stage = stages[1][0], lambda spark, docs_df, data_dir: docs_df.where(
        "assert_true(doc_id < 3, 'stopped') IS NULL"
    )
    with pytest.raises(Exception, match="stopped"):
        run_with_checkpoints(spark, [stages[0], failing_stage], data_dir, output_dir)

    checkpoints = run_with_checkpoints(spark, stages, data_dir, output_dir)
    assert [checkpoint.n_rows for checkpoint in checkpoints] == [3, 2, 1, 0]
    assert to_multiset(
        check_and_drop_conflicting_columns(spark.read.parquet(checkpoints[2].result))
    ) == to_multiset([(3, "d")])
    assert run_with_checkpoints(
        spark, stages, data_dir, output_dir
    ) == checkpoints and len(input_paths) == len(stages)


def test_rejects_checkpoints_from_different_input_or_stage_order(spark, data_dir):
    stages = [make_drop_stage(0, []), make_drop_stage(1, [])]
    output_dir = f"{data_dir}/prepared"
    run_with_checkpoints(spark, stages, data_dir, output_dir)
    for ordered_stages, input_dir in [
        (stages[::-1], data_dir),
        (stages, str(Path(data_dir).parent)),
    ]:
        with pytest.raises(ValueError, match="was made from"):
            run_with_checkpoints(spark, ordered_stages, input_dir, output_dir)
