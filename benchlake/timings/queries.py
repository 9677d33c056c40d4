"""Jobs that analyse the timing logs in a data directory. Jobs that write use a new directory in the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from benchlake.session import new_work_folder
from benchlake.sources import logs
from benchlake.sources.tables import read_table
from benchlake.timings import collect, noise, revision_fit, summaries, trends


def _read_query_times(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return logs.query_times(read_table(spark, data_dir, "timing_logs"), *extra_columns)


def collect_query_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the logged statement times to one CSV file set per revision and scale, and return all statements."""
    work_dir = new_work_folder(spark, "timings")
    return collect.collect_timings(
        read_table(spark, data_dir, "timing_logs"),
        f"{work_dir}/csv",
        f"{work_dir}/quarantine",
    )


def score_stored_timings(
    spark: SparkSession, data_dir: str, baseline: str = summaries.BASELINE
) -> DataFrame:
    """Write the logged times to CSV, then compute each revision's overall score from those files alone."""
    work_dir = new_work_folder(spark, "timings")
    collect.collect_timings(
        read_table(spark, data_dir, "timing_logs"),
        f"{work_dir}/csv",
        f"{work_dir}/quarantine",
    )
    return summaries.score_revisions(
        collect.read_stored_query_times(spark, f"{work_dir}/csv"), baseline
    )


def timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each query's execution time per revision and scale."""
    return summaries.summarise_query_times(_read_query_times(spark, data_dir))


def compare_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each revision with the baseline per query and flag regressions."""
    return summaries.compare_with_baseline(_read_query_times(spark, data_dir))


def slowdown_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each revision's slowdown per query, with a confidence interval to distinguish regressions from noise."""
    return noise.compute_slowdown_intervals(_read_query_times(spark, data_dir))


def host_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's slowdown relative to other hosts running the same queries and revisions."""
    return noise.compute_host_slowdowns(_read_query_times(spark, data_dir, "host_name"))


def suite_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each session's overall timings and whether it completed the suite."""
    return summaries.compute_session_totals(_read_query_times(spark, data_dir))


def clipped_timing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each query's mean time after removing outliers by sigma clipping."""
    return summaries.compute_sigma_clipped_means(_read_query_times(spark, data_dir))


def approx_timing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail statement times per query and scale in bounded memory."""
    return summaries.compute_approx_quantiles(
        logs.timings(read_table(spark, data_dir, "timing_logs"))
    )


def timing_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a query became slower or faster on a branch under development."""
    return trends.detect_change_points(_read_query_times(spark, data_dir))


def timing_scale_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model how each query's time grows with data size and extrapolate to 1000 GB."""
    return trends.fit_scale_growth(_read_query_times(spark, data_dir))


def revision_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each revision's overall slowdown, controlling for the queries and scales it was timed on."""
    return revision_fit.fit_revision_slowdowns(_read_query_times(spark, data_dir))
