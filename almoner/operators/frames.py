"""Shared helpers for creating, unioning and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode_outer, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few configuration or log rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs_by_label: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Union DataFrames, prepending a ``column`` with each row's source label."""
    return union_all(
        df.select(lit(label).alias(column), "*") for label, df in dfs_by_label.items()
    )


def label_matches(
    rows: DataFrame, conditions: Mapping[str, Column], column: str
) -> DataFrame:
    """Return each row once per matching condition, with that condition's label in ``column``.

    This evaluates many rules in one scan and avoids the per-row allocation of exploding an array.
    """
    match_flags = [condition.alias(label) for label, condition in conditions.items()]
    return (
        rows.unpivot(rows.columns, match_flags, column, "_is_met")
        .where("_is_met")
        .drop("_is_met")
    )


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    Catalyst inlines a column's expression into every filter that references it, which can run a parser
    dozens of times. The explode acts as an optimisation barrier.
    """
    return rows.withColumn(name, array(value)).withColumn(name, explode_outer(name))


def get_projection_sql(projection: DataFrame) -> list[str]:
    """Return the SQL that Spark generates for each column of a DataFrame's last ``select``."""
    expressions = projection._jdf.queryExecution().analyzed().projectList()
    return [expressions.apply(index).sql() for index in range(expressions.size())]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Partitions are recomputed if their executor is lost."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
