"""Small helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from benchlake.functions.json_text import build_struct


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that they are evaluated only once per row.

    The optimizer inlines a projected expression into every downstream filter, which would parse each document
    again. It does not inline the output of a generator.
    """
    return rows.select("*", inline(array(build_struct(**columns))))


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, for inputs too small to be split by size but expensive per row."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND; true if there are none."""
    return reduce(lambda left, right: left & right, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; false if there are none."""
    return reduce(lambda left, right: left | right, conditions, lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the `conditions` that are true for each row."""
    return sum(when(condition, 1).otherwise(0) for condition in conditions)
