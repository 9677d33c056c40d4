"""Sessionize each host's landed files into sweeps. A sweep ends when host inactivity exceeds the session gap.

Sweeps only grow: a late file can extend a sweep or merge two, but never split one. Each batch therefore just
appends the changed sweeps to a changelog and marks the superseded versions as retired.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    regexp_replace,
)

from benchlake.operators.frames import union_all
from benchlake.sources.journals import Journal
from benchlake.streaming.runtime import Landing, drain_deduplicated

SWEEP_COLUMNS = ("host_name", "started_at", "ended_at", "files")
LOG_SCHEMA = """host_name string, started_at timestamp_ntz, ended_at timestamp_ntz, files bigint,
    retired boolean, last_day date, batch_id bigint"""


def _sweep_journal(target: str) -> Journal:
    return Journal(f"{target}/sweeps", LOG_SCHEMA, "last_day")


def _get_current_sweeps(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*SWEEP_COLUMNS)
        .agg(bool_or("retired").alias("retired"))
        .where("NOT retired")
        .drop("retired")
    )


def read_sweeps(spark: SparkSession, target: str) -> DataFrame:
    """Read the current sweeps from the changelog in `target`."""
    return _get_current_sweeps(_sweep_journal(target).read(spark))


def compute_sweep_changes(
    sweeps: DataFrame, new_files: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the sweeps that `new_files` start, extend or merge, plus the superseded sweeps marked as `retired`.

    Files in the same `gap_minutes` time bucket always share a sweep, so they are pre-aggregated to one interval per
    host and bucket. This bounds each host's window partition by the time range rather than by the number of files.
    """
    time_bucket = expr(
        f"timestampdiff(MINUTE, timestamp_ntz '0001-01-01 00:00:00', landed_at) div {gap_minutes:d}"
    )
    intervals = new_files.groupBy("host_name", time_bucket.alias("slot")).agg(
        F.min("landed_at").alias("started_at"),
        F.max("landed_at").alias("ended_at"),
        count("*").alias("files"),
    )
    host_window = Window.partitionBy("host_name").orderBy("started_at", desc("files"))
    previous_end = F.max("ended_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_sweep = col("started_at") > previous_end + timedelta(minutes=gap_minutes)
    return (
        intervals.unionByName(sweeps, allowMissingColumns=True)
        .withColumn("opens", is_new_sweep)
        .withColumn("sweep", count_if("opens").over(host_window))
        .groupBy("host_name", "sweep")
        .agg(
            expr(
                "struct(min(started_at) started_at, max(ended_at) ended_at, sum(files) files, false retired) new"
            ),
            expr(
                "array_agg(struct(started_at, ended_at, files, true retired)) FILTER (WHERE slot IS NULL) old"
            ),
            count("slot").alias("new_spans"),
        )
        .where("new_spans > 0")
        .selectExpr("host_name", "inline(concat(array(new), old))")
    )


def track_sweeps(
    spark: SparkSession, sources: Sequence[Landing], target: str, gap_minutes: int = 30
) -> DataFrame:
    """Incrementally update and return the sweeps in `target`. Each batch reads only the sweeps it could affect.

    `sources` must retain their files. If the landing folder is archived, stream from the run and quarantine tables
    it is loaded into instead: together they contain every landed result.
    """
    changelog = _sweep_journal(target)

    def process_batch(new_files: DataFrame, batch_id: int) -> None:
        min_landed_at = new_files.agg(F.min("landed_at")).first()[0]
        if min_landed_at is None:
            return
        recent_entries = changelog.read_since(
            new_files.sparkSession,
            (min_landed_at - timedelta(minutes=gap_minutes)).date(),
        )
        changes = compute_sweep_changes(
            _get_current_sweeps(recent_entries.where(col("batch_id") < batch_id)),
            new_files,
            gap_minutes,
        )
        changelog.append(
            changes.selectExpr(
                "*", "date(ended_at) AS last_day", f"{batch_id}L AS batch_id"
            )
        )

    stream = union_all(
        source.stream(spark, "run_staging") for source in sources
    ).select(
        "landing_id",
        regexp_replace("file_name", r"-[0-9]+\.json\z", "").alias("host_name"),
        "landed_at",
        col("landed_at").cast("date").alias("day"),
    )
    drain_deduplicated(stream, ["landing_id"], target, process_batch)
    return read_sweeps(spark, target)
