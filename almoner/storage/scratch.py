"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from contextlib import suppress
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from almoner.storage.files import Folder, write_parquet


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="almoner-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A private subfolder of the checkpoint directory, deleted on ``close`` or at interpreter exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Folder(spark, get_checkpoint_dir(spark)).new_subfolder("almoner")
        atexit.register(self._close_quietly)

    def new_path(self) -> str:
        """Return a unique path inside the scratch folder."""
        return f"{self._folder.path}/{uuid4().hex}"

    def materialise(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back to truncate lineage, enable column pruning and provide size statistics."""
        path = self.new_path()
        write_parquet(df, path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Delete the folder. DataFrames that read from it can no longer be used."""
        atexit.unregister(self._close_quietly)
        self._folder.remove()

    def _close_quietly(self) -> None:
        with suppress(Py4JError, OSError):
            self._folder.remove()

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.close()


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back. The files are kept until the Python process exits."""
    return ScratchFolder(df.sparkSession).materialise(df)
