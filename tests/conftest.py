from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from almoner import Warehouse, get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session with two attempts per task. Uses a DST time zone to expose zone-dependent results."""
    session = get_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Zurich",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Create a warehouse that partitions small test tables the same way as large ones."""
    return Warehouse(spark, str(tmp_path / "warehouse"), split_bytes=0)
