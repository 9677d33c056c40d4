"""Corpus table definitions and helpers for applying Python functions to texts in small batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    sha2,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from benchlake.llm.texts import Texts, iter_chunk_ranges
from benchlake.sources.tables import resolve_table_location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

Columns = Mapping[str, Sequence | np.ndarray]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `SCHEMAS`, using the schema stored in its Parquet files."""
    return spark.read.parquet(resolve_table_location(spark, data_dir, name))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def content_hash() -> Column:
    """Return the 32-byte SHA-256 digest of each row's text."""
    return unhex(sha2(text_or_empty(), 256))


def is_held_out() -> Column:
    """Return a predicate for the holdout split: one third of documents, excluded from training by doc_id hash."""
    return expr("crc32(string(doc_id)) % 3 <=> 1")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row even if `body` or a nested lambda reuses it."""
    return transform(array(value), body)[0]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    docs: DataFrame,
    func: Callable[[Texts], Columns],
    ddl: str,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply `func` to `text` in batches, returning `keep_cols` and the columns declared in `ddl` for each input row."""
    keep_cols, result_schema = list(keep_cols), arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for start, end in iter_chunk_ranges(
                np.concatenate([[0], np.cumsum(sizes)]), CHUNK_BYTES
            ):
                chunk = batch.slice(start, end - start)
                result = pa.record_batch(
                    dict(func(Texts.of(chunk["text"]))), result_schema
                )
                yield pa.record_batch(
                    chunk.select(keep_cols).columns + result.columns,
                    keep_cols + result_schema.names,
                )

    df = docs.select(
        *(name for name in keep_cols if name != "text"),
        col("text").cast("string").alias("text")
    )
    return df.mapInArrow(
        map_batches,
        StructType(
            [*(df.schema[name] for name in keep_cols), *StructType.fromDDL(ddl)]
        ),
    )
