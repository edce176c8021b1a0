"""Shared job context: the default contract and the reporting period dates."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from almoner.contract import Contract
from almoner.functions.dates import timestamp_ntz_lit
from almoner.plans.models import Models
from almoner.sources.dataset import Dataset

# End of the reporting period. Jobs never read the system clock, so their results are reproducible.
RUN_AT = datetime(2026, 10, 1)
AS_OF = RUN_AT.date()

# End of the previous reporting period. Data ingested up to this point is already in production.
LAST_RELEASE_AT = datetime(2026, 7, 1)

# Permit snapshot timestamps.
SNAPSHOTS = (
    datetime(2024, 1, 1),
    datetime(2025, 1, 1),
    datetime(2026, 1, 1),
    LAST_RELEASE_AT,
    RUN_AT,
)

# Extraction time of the source tables, and the date whose batches dropped the cents from some amounts.
BATCH_LOAD_AT = datetime(2026, 11, 1)
FAULTY_DAY = date(2026, 2, 10)


def open_models(
    spark: SparkSession,
    data_dir: str,
    role: str | None = None,
    ingested_before: datetime | None = None,
) -> Models:
    """Return the models backed by the bronze tables in ``data_dir``, optionally as of an earlier ingestion time."""
    dataset = Dataset(spark, data_dir)

    def read_bronze(name: str) -> DataFrame:
        df = dataset.read(name)
        return (
            df
            if ingested_before is None
            else df.where(col("_ingested_at") < timestamp_ntz_lit(ingested_before))
        )

    return Models(spark, read_bronze, Contract.load(), AS_OF, role)
