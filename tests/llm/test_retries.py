"""A task that dies after doing all its work is run again. That must neither double nor lose a row or a file."""

import pytest
from pyspark import TaskContext

from almoner.llm import jobs, tasks
from tests.support import to_multiset


@pytest.mark.parametrize(
    "job",
    [
        jobs.token_file_round_trip,
        jobs.archive_round_trip,
        jobs.packed_sequences,
        jobs.repeated_passages,
    ],
    ids=lambda job: job.__name__,
)
def test_a_job_gives_the_same_rows_when_a_task_of_each_step_fails_once(
    spark, data_root, monkeypatch, job
):
    sample = str(data_root / "sf0.001")
    map_batches = tasks.map_batches
    retries = spark.sparkContext.accumulator(0)

    def failing_once(rows, function, schema):
        def attempt(batches):
            yield from function(batches)
            task = TaskContext.get()
            if task.partitionId() == 0 and task.attemptNumber() == 0:
                raise OSError("a failure that is made up for the test")
            retries.add(task.attemptNumber())

        return map_batches(rows, attempt, schema)

    undisturbed = to_multiset(job(spark, sample))
    monkeypatch.setattr(tasks, "map_batches", failing_once)
    assert to_multiset(job(spark, sample)) == undisturbed
    assert retries.value >= 2
