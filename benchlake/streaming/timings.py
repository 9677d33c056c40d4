"""Streaming daily totals and slowdown alerts over benchmark timing logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from benchlake.functions.numbers import exceeds
from benchlake.operators.joins import salted_join
from benchlake.operators.quantiles import exact_median
from benchlake.sources.journals import Journal, get_distinct_unseen_rows
from benchlake.sources.logs import LINE_KEY, parse_timing_lines, timings
from benchlake.sources.snapshots import get_current_folder, publish, read_current
from benchlake.streaming.merged import MergedTable
from benchlake.streaming.runtime import Landing, drain, drain_deduplicated
from benchlake.timings.summaries import BASELINE, TEST_KEY

DAILY_SCHEMA = "day date, revision string, scale_gb int, timings bigint, total_ms double, max_ms double"
MEDIAN_SCHEMA = "scale_gb int, query_no int, median double"
ALERT_SCHEMA = """session_id bigint, file_name string, line_no int, revision string, scale_gb int, query_no int,
    elapsed_ms double, baseline_ms double, factor double, day date"""


def _read_timing_stream(spark: SparkSession, landing: Landing) -> DataFrame:
    lines = parse_timing_lines(landing.stream(spark, "timing_logs"))
    return lines.withColumn("day", col("logged_at").cast("date")).drop(
        "host_name", "logged_at"
    )


def _aggregate_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("day", "revision", "scale_gb").agg(
        F.sum("timings").alias("timings"),
        F.sum("total_ms").alias("total_ms"),
        F.max("max_ms").alias("max_ms"),
    )


def daily_totals_table(target: str) -> MergedTable:
    """Return the table that `track_daily_totals` maintains in `target`."""
    return MergedTable(f"{target}/table", DAILY_SCHEMA, _aggregate_daily_totals)


def track_daily_totals(spark: SparkSession, landing: Landing, target: str) -> DataFrame:
    """Incrementally update and return the totals per day, revision and scale. Days are based on event time."""
    table = daily_totals_table(target)

    def process_batch(new_rows: DataFrame, batch_id: int) -> None:
        row_metrics = new_rows.selectExpr(
            "*", "1L AS timings", "micros / 1000 AS total_ms", "micros / 1000 AS max_ms"
        )
        table.upsert(_aggregate_daily_totals(row_metrics), batch_id)

    drain_deduplicated(
        _read_timing_stream(spark, landing), LINE_KEY, target, process_batch
    )
    return table.read(spark)


def raise_slowdown_alerts(
    spark: SparkSession,
    landing: Landing,
    history: DataFrame,
    target: str,
    baseline: str = BASELINE,
    factor: float = 1.5,
) -> DataFrame:
    """Append an alert for each non-baseline statement timing that exceeds `factor` times the baseline median.

    The medians are computed from the logs in `history` on the first run and persisted, so thresholds stay the same
    across restarts. Returns all alerts so far.
    """
    baseline_path = f"{target}/baseline"
    if get_current_folder(spark, baseline_path) is None:
        baseline_times = timings(history.where(col("revision") == baseline))
        publish(
            exact_median(baseline_times, TEST_KEY, "micros", "median"), baseline_path
        )
    medians = read_current(spark, baseline_path, MEDIAN_SCHEMA).where("median > 0")
    candidate_times = _read_timing_stream(spark, landing).where(
        col("revision") != baseline
    )
    slowdowns = (
        salted_join(candidate_times, medians, TEST_KEY, spread_by=LINE_KEY)
        .where(exceeds(col("micros"), factor, col("median")))
        .selectExpr(
            *LINE_KEY,
            "revision",
            *TEST_KEY,
            "micros / 1000 AS elapsed_ms",
            "median / 1000 AS baseline_ms",
            "micros / median AS factor",
            "day",
        )
    )
    alerts = Journal(f"{target}/alerts", ALERT_SCHEMA, "day")
    drain(
        slowdowns,
        f"{target}/progress",
        lambda batch, _: alerts.append(
            get_distinct_unseen_rows(batch, LINE_KEY, alerts)
        ),
    )
    return alerts.read(spark).drop("day")
