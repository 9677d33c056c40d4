"""Entry points for analytics queries over the runs stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from benchlake.results import choices, climbing, effects, latency, overheads, screening
from benchlake.sources.config_files import parse_formulas
from benchlake.sources.tables import read_for_parsing, read_table, read_tables


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "runs")


def _read_hardware_dimensions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "vm_types", "disk_types")


def run_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency percentiles for every job."""
    return latency.compute_job_quantiles(_read_runs(spark, data_dir))


def merged_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tail latency per scheduler on each VM and disk, from histograms merged across runs."""
    return latency.compute_merged_quantiles(_read_runs(spark, data_dir))


def throughput_latency_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs on each setup's Pareto frontier of bandwidth and tail latency."""
    return latency.find_pareto_frontier(_read_runs(spark, data_dir))


def config_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bandwidth per setup by scheduler, read-ahead and queue depth, including all subtotals."""
    return effects.build_bandwidth_cube(_read_runs(spark, data_dir))


def setting_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the values of each setting across the fleet, normalized for VM and disk speed."""
    return effects.compute_setting_effects(_read_runs(spark, data_dir))


def setting_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the combined effect of each pair of setting values with their individual effects."""
    return effects.compute_setting_interactions(_read_runs(spark, data_dir))


def paired_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of changing one setting while holding all others constant."""
    return effects.compute_paired_changes(_read_runs(spark, data_dir))


def delta_vs_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's setting deltas and speedup relative to its VM's defaults."""
    return effects.compute_distance_from_defaults(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "vm_types")
    )


def job_interference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of bandwidth each job name retains when other jobs share its disk."""
    return effects.compute_job_interference(_read_runs(spark, data_dir))


def launch_option_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of hardware queue count and CPU pinning on bandwidth, normalized for VM and disk speed."""
    return overheads.compute_launch_option_effects(_read_runs(spark, data_dir))


def scheduler_cpu_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU time per I/O for each scheduler, an overhead that bandwidth alone doesn't show."""
    return overheads.compute_scheduler_cpu_cost(_read_runs(spark, data_dir))


def best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best measured configuration for each setup."""
    return choices.find_best_configurations(_read_runs(spark, data_dir))


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run for each setup and configuration."""
    return choices.get_latest_runs(_read_runs(spark, data_dir))


def formula_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank formulas by their performance relative to the best formula in each setup."""
    return choices.build_formula_leaderboard(
        _read_runs(spark, data_dir),
        parse_formulas(read_table(spark, data_dir, "config_files")),
    )


def fleet_best_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the best measured settings for each host's VM type and workload, using the nearest disk size."""
    hosts = read_table(spark, data_dir, "bench_hosts")
    return choices.recommend_fleet_settings(
        hosts, _read_runs(spark, data_dir), *_read_hardware_dimensions(spark, data_dir)
    )


def settings_hill_climb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether tuning one setting at a time leads from each measured configuration to the best one."""
    return climbing.hill_climb(_read_runs(spark, data_dir))


def run_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs whose bandwidth is an outlier within their setup."""
    return screening.find_outliers(_read_runs(spark, data_dir))


def landed_results_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare landed results with historical runs to flag record highs and slowdowns."""
    landed_results = read_for_parsing(spark, data_dir, "run_staging")
    return screening.compare_landed_with_history(
        landed_results,
        _read_runs(spark, data_dir),
        *_read_hardware_dimensions(spark, data_dir)
    )


def run_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure variation across repeated runs of a configuration, to distinguish real effects from noise."""
    return screening.compute_repeatability(_read_runs(spark, data_dir))


def limit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's utilisation of the rated limits of its VM and disk."""
    return screening.limit_utilisation(
        _read_runs(spark, data_dir), *_read_hardware_dimensions(spark, data_dir)
    )
