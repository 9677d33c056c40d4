"""Run a benchmark suite sequentially, timing each query's full execution and discarding its result."""

import secrets
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from benchlake.catalog import Query
from benchlake.operators.frames import create_literal_df, union_all
from benchlake.operators.statistics import profile_columns
from benchlake.session import run_concurrently
from benchlake.sources.layout import bloom_filter_options, cluster_by_range
from benchlake.sources.snapshots import publish
from benchlake.sources.tables import read_table, table_path
from benchlake.timings.collect import TIMING_SCHEMA, append_timings

REPORT_SCHEMA = "query_no int, query_name string, revision string, scale_gb int, result_rows bigint, elapsed_ms double"

# Each table is clustered by the reports' filter columns first, then by its key.
CLUSTERING_COLUMNS = {
    "channel_sales": ("channel", "sold_date", "order_number", "item_sk"),
    "channel_returns": ("channel", "returned_date", "order_number", "item_sk"),
    "inventory": ("inv_date", "item_sk", "warehouse_sk"),
    "item_dim": ("i_category", "i_item_sk"),
}
LOOKUP_COLUMNS = ("item_sk", "customer_sk")


@dataclass(frozen=True)
class TimingSession:
    """Records a session's timings in the log collector's file format, so both can be analysed the same way."""

    spark: SparkSession
    revision: str
    scale_gb: int
    output: str
    session_id: int = field(default_factory=lambda: secrets.randbits(63))

    def record(
        self,
        name: str,
        query_no: int,
        statement_no: int,
        row_count: int,
        elapsed_ms: float,
    ) -> None:
        """Append one timing. Benchmark runs have no log lines, so `statement_no` is also used as `line_no`."""
        timing = (
            query_no,
            elapsed_ms,
            self.session_id,
            name,
            statement_no,
            statement_no,
            row_count,
        )
        append_timings(
            create_literal_df(
                self.spark, [(*timing, self.revision, self.scale_gb)], TIMING_SCHEMA
            ),
            self.output,
        )


def prepare_tables(spark: SparkSession, source_dir: str, data_dir: str) -> DataFrame:
    """Cluster the retail tables for the reports, publish them to `data_dir` and return their column statistics."""

    def prepare_table(name: str) -> DataFrame:
        clustered_df = cluster_by_range(
            read_table(spark, source_dir, name), CLUSTERING_COLUMNS[name]
        )
        bloom_options = bloom_filter_options(
            column for column in LOOKUP_COLUMNS if column in clustered_df.columns
        )
        published_df = publish(
            clustered_df, table_path(data_dir, name), **bloom_options
        )
        stats_df = publish(
            profile_columns(published_df), table_path(data_dir, f"{name}_statistics")
        )
        return stats_df.select(lit(name).alias("table_name"), "*")

    return union_all(
        run_concurrently(
            spark, *(partial(prepare_table, name) for name in CLUSTERING_COLUMNS)
        )
    )


def execute_and_discard(df: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Fully evaluate `df` using the noop sink. Return the row count as `rows`, along with the requested aggregates."""
    observation = Observation()
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    df.observe(observation, count("*").alias("rows"), *agg_exprs).write.format(
        "noop"
    ).mode("append").save()
    return observation.get


def run_suite(
    spark: SparkSession,
    data_dir: str,
    suite: Mapping[str, Query],
    revision: str,
    scale_gb: int,
    output: str,
) -> DataFrame:
    """Run the suite's queries against `data_dir` in order, numbered from 1, and return their timings.

    Each timing is immediately appended to the CSV file set for the revision and scale in `output`.
    If a query fails, its exception aborts the run and the timings already written are preserved.
    """
    timing_session = TimingSession(spark, revision, scale_gb, output)
    timings = []
    for query_no, (name, query) in enumerate(suite.items(), start=1):
        start_time = time.perf_counter()
        row_count = execute_and_discard(query(spark, data_dir))["rows"]
        elapsed_ms = (time.perf_counter() - start_time) * 1000
        timing_session.record(name, query_no, 1, row_count, elapsed_ms)
        timings.append((query_no, name, revision, scale_gb, row_count, elapsed_ms))
    return create_literal_df(spark, timings, REPORT_SCHEMA)
