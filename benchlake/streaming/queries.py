"""Streaming jobs that use a table in a data folder as their landing source.

Each job processes all available data into a new work folder in the shared folder and returns the table it maintains.
"""

from pyspark.sql import DataFrame, SparkSession

from benchlake.session import new_work_folder
from benchlake.sources.tables import read_table, resolve_table_location
from benchlake.store.queries import new_result_store
from benchlake.streaming import results, sweeps, timings
from benchlake.streaming.runtime import Landing


def _get_landing_source(spark: SparkSession, data_dir: str, table: str) -> Landing:
    return Landing(resolve_table_location(spark, data_dir, table))


def stream_ingest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest results as they land, and return daily counts of accepted results and of each rejection reason."""
    store = new_result_store(spark, data_dir)
    results.ingest_landed(
        spark,
        _get_landing_source(spark, data_dir, "run_staging"),
        store,
        new_work_folder(spark, "progress"),
    )
    return results.count_daily_outcomes(spark, store)


def stream_best_run_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the best run per setup as new runs are stored."""
    return results.track_best_runs(
        spark,
        _get_landing_source(spark, data_dir, "runs"),
        new_work_folder(spark, "best_runs"),
    )


def stream_sweep_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's landed files into sweeps to show when each sweep ran and where it stalled."""
    return sweeps.track_sweeps(
        spark,
        [_get_landing_source(spark, data_dir, "run_staging")],
        new_work_folder(spark, "sweeps"),
    )


def stream_timing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily timing totals per revision and scale as log lines arrive."""
    return timings.track_daily_totals(
        spark,
        _get_landing_source(spark, data_dir, "timing_logs"),
        new_work_folder(spark, "daily"),
    )


def stream_slowdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for every statement that runs much slower on a revision than on the baseline."""
    landing = _get_landing_source(spark, data_dir, "timing_logs")
    history = read_table(spark, data_dir, "timing_logs")
    return timings.raise_slowdown_alerts(
        spark, landing, history, new_work_folder(spark, "alerts")
    )
