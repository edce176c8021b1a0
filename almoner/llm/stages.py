"""Run pipeline stages in order, each reading the materialised output of the previous stage."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from almoner.llm import tasks
from almoner.storage.files import Folder
from almoner.storage.scratch import ScratchFolder

Stages = Sequence[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]


@dataclass(frozen=True)
class StageCheckpoint:
    """Completion record for a ``stage``: its input path, output path and output row count."""

    stage: str
    source: str
    result: str
    n_rows: int


def run_in_scratch(spark: SparkSession, stages: Stages, data_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table in ``data_dir`` and return the final output.

    Each intermediate output is deleted once the next one is materialised.
    """
    docs = spark.read.parquet(_documents_path(spark, data_dir))
    previous_scratch = None
    for _, stage in stages:
        scratch = ScratchFolder(spark)
        docs = tasks.store(stage(spark, docs, data_dir), scratch)
        if previous_scratch:
            previous_scratch.close()
        previous_scratch = scratch
    return docs


def run_with_checkpoints(
    spark: SparkSession, stages: Stages, data_dir: str, output_dir: str
) -> list[StageCheckpoint]:
    """Checkpoint each stage's output in ``output_dir``, skipping stages that a previous run completed there.

    Each attempt writes to a new subfolder and then creates the checkpoint file ``<stage>.json``, so partial output is
    never read and nothing is overwritten. Raises ``ValueError`` if existing checkpoints came from a different input
    path or stage order. Changes to settings or to data at the same path are not detected; use a new folder for those.
    """
    folder = Folder(spark, output_dir)
    source_path = _documents_path(spark, data_dir)
    checkpoints = []
    for name, stage in stages:
        if not folder.has(f"{name}.json"):
            result_path = folder.new_subfolder(name).path
            stage(spark, spark.read.parquet(source_path), data_dir).write.parquet(
                result_path
            )
            new_checkpoint = StageCheckpoint(
                name, source_path, result_path, spark.read.parquet(result_path).count()
            )
            folder.create(f"{name}.json", json.dumps(asdict(new_checkpoint)).encode())
        checkpoint = StageCheckpoint(**json.loads(folder.read_text(f"{name}.json")))
        if checkpoint.source != source_path:
            raise ValueError(
                f"{name} in {folder.path} was made from {checkpoint.source}, not from {source_path}"
            )
        checkpoints.append(checkpoint)
        source_path = checkpoint.result
    return checkpoints


def _documents_path(spark: SparkSession, data_dir: str) -> str:
    return Folder(spark, f"{data_dir}/documents.parquet").path
