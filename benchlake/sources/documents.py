"""Parsing of the JSON result documents of disk benchmark runs.

A document has a `timestamp` and a list of `jobs`, each with a `read` and a `write` block. Parsing
dominates the cost of every query over runs, so callers specify the fields they need and the rest are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    exists,
    from_json,
    inline,
    lit,
    posexplode,
)

from benchlake.functions.json_text import build_struct
from benchlake.functions.numbers import sum_non_null
from benchlake.operators.frames import evaluate_once

DIRECTIONS = ("read", "write")
OUTCOME_COLUMNS = ("timestamp", "bandwidth", "failed", "job_count")

BANDWIDTH_FIELD = "bw: bigint"
BINS_FIELD = "clat_ns: struct<bins: map<string, bigint>>"


def with_jobs(
    df: DataFrame,
    block_fields: str,
    job_fields: str = "error: bigint",
    text: str = "data",
) -> DataFrame:
    """Add the document's `timestamp` (epoch seconds) and `jobs`, parsing only the given fields."""
    blocks_ddl = ", ".join(
        f"{direction}: struct<{block_fields}>" for direction in DIRECTIONS
    )
    document = from_json(
        text, f"timestamp bigint, jobs array<struct<{job_fields}, {blocks_ddl}>>"
    )
    return evaluate_once(df, _document=document).select(
        *df.columns, "_document.timestamp", "_document.jobs"
    )


def block_values(field: str) -> Column:
    """Return an array of the values of `field` across all read and write blocks in `jobs`."""
    return concat(*(col(f"jobs.{direction}.{field}") for direction in DIRECTIONS))


def bandwidth() -> Column:
    """Return the sum of `bw` over all blocks in KiB/s, or null if no block has a value."""
    return sum_non_null(block_values("bw"))


def failed() -> Column:
    """Return whether any job has a non-zero error code. The result is never null."""
    return exists("jobs.error", lambda error: error != 0).eqNullSafe(True)


def with_outcome(df: DataFrame, text: str = "data") -> DataFrame:
    """Add the `timestamp`, `bandwidth`, `failed` and `job_count` columns from the document.

    If `df` already has these columns it is returned unchanged, so multiple analyses can reuse one parse.
    """
    if set(OUTCOME_COLUMNS) <= set(df.columns):
        return df
    return (
        with_jobs(df, BANDWIDTH_FIELD, text=text)
        .withColumns(
            {
                "bandwidth": bandwidth(),
                "failed": failed(),
                "job_count": array_size("jobs"),
            }
        )
        .drop("jobs")
    )


def explode_jobs(df: DataFrame) -> DataFrame:
    """Explode `jobs` into one row per `job`, with its 1-based position as `job_no`."""
    jobs_df = df.select("*", posexplode("jobs").alias("_index", "job"))
    return jobs_df.withColumn("job_no", col("_index") + 1).drop("jobs", "_index")


def explode_latency_blocks(runs: DataFrame) -> DataFrame:
    """Return one row per run, job and `direction` that has latency `bins`, with `job_no` and `jobname`."""
    jobs_df = explode_jobs(with_jobs(runs, BINS_FIELD, "jobname: string"))
    blocks = [
        build_struct(direction=lit(name), bins=col(f"job.{name}.clat_ns.bins"))
        for name in DIRECTIONS
    ]
    return jobs_df.select(
        *runs.columns, "job_no", "job.jobname", inline(array(*blocks))
    ).where("bins IS NOT NULL")
