"""Rank benchmarked configurations and formulas, and recommend settings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    max_by,
    min_by,
    row_number,
    struct,
)

from benchlake.functions.dates import from_epoch_seconds
from benchlake.operators.joins import salted_join, with_group_totals
from benchlake.results.measures import (
    CONFIG_COLUMNS,
    SETUP_NATURAL_KEY,
    SETUP_KEY,
    compute_configuration_speeds,
    get_measured_runs,
    get_successful_runs,
    with_setup_names,
)
from benchlake.session import materialize
from benchlake.sources.documents import with_outcome


def find_best_configurations(runs: DataFrame) -> DataFrame:
    """Return each setup's best configuration by mean bandwidth over successful runs, and the runner-up's mean.

    Ties are broken by the lowest `first_run_id`.
    """
    speeds = materialize(compute_configuration_speeds(get_successful_runs(runs)))
    # Spark limits each partition to the top two rows per setup before shuffling for this window.
    rank = row_number().over(
        Window.partitionBy(*SETUP_KEY).orderBy(desc("mean_bw"), "first_run_id")
    )
    top_configs = (
        speeds.withColumn("place", rank)
        .where("place <= 2")
        .groupBy(*SETUP_KEY)
        .agg(
            min_by(struct(*CONFIG_COLUMNS, "runs", "mean_bw"), "place").alias("best"),
            expr("max(if(place = 2, mean_bw, NULL)) AS runner_up_bw"),
        )
    )
    config_counts = speeds.groupBy(*SETUP_KEY).agg(count("*").alias("configs_tried"))
    return top_configs.join(config_counts, list(SETUP_KEY)).select(
        *SETUP_KEY, "best.*", "configs_tried", "runner_up_bw"
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run by timestamp per setup and configuration, with the number of runs it `superseded`."""
    return (
        with_outcome(runs)
        .groupBy(*SETUP_KEY, *CONFIG_COLUMNS)
        .agg(
            F.max(struct("timestamp", "id", "bandwidth")).alias("latest"),
            expr("count(*) - 1 AS superseded"),
        )
        .select(
            col("latest.id").alias("run_id"),
            *SETUP_KEY,
            from_epoch_seconds(col("latest.timestamp")).alias("run_time"),
            "latest.bandwidth",
            "superseded",
        )
    )


def build_formula_leaderboard(runs: DataFrame, formulas: DataFrame) -> DataFrame:
    """Compute each formula's win count and mean ratio to the best bandwidth, over setups with multiple formulas."""
    speeds = materialize(
        get_measured_runs(runs)
        .groupBy(*SETUP_KEY, col("settings").alias("formula_id"))
        .agg(avg("bandwidth").alias("speed"))
    )
    return (
        with_group_totals(
            speeds, SETUP_KEY, ["formula_id"], rivals=count("*"), best=F.max("speed")
        )
        .where("rivals >= 2 AND best > 0")
        .groupBy("formula_id")
        .agg(
            expr("count(*) AS setups"),
            expr("count_if(speed = best) AS wins"),
            expr("avg(speed / best) AS mean_share"),
        )
        .join(formulas, "formula_id", "left")
        .select("formula_id", "description", "setups", "wins", "mean_share")
    )


def recommend_fleet_settings(
    hosts: DataFrame, runs: DataFrame, vm_types: DataFrame, disk_types: DataFrame
) -> DataFrame:
    """Return the best configuration for each host's instance type and workload at the nearest measured disk size."""
    best_configs = (
        with_setup_names(
            compute_configuration_speeds(get_successful_runs(runs)),
            vm_types,
            disk_types,
        )
        .groupBy(*SETUP_NATURAL_KEY, *CONFIG_COLUMNS)
        .agg(
            expr("sum(total_bw) / sum(runs) AS mean_bw"),
            F.min("first_run_id").alias("first_run_id"),
        )
        .groupBy(*SETUP_NATURAL_KEY)
        .agg(
            max_by(
                struct(
                    col("disk_size_gb").alias("measured_size_gb"),
                    "mean_bw",
                    *CONFIG_COLUMNS,
                ),
                expr("struct(mean_bw, -first_run_id)"),
            ).alias("winner")
        )
    )
    # There is one best configuration per disk size, so the collected list is bounded by the disk dimension.
    candidates = best_configs.groupBy("instance_type", "workload_id").agg(
        collect_list("winner").alias("winners")
    )
    nearest_config = expr(
        """if(disk_size_gb IS NULL, NULL, array_min(transform(winners,
            winner -> struct(abs(bigint(winner.measured_size_gb) - disk_size_gb) AS distance, winner))).winner)"""
    )
    host_candidates = salted_join(
        hosts, candidates, ["instance_type", "workload_id"], ["host_id"], "left"
    )
    return host_candidates.select("host_id", nearest_config.alias("nearest")).select(
        "host_id", "nearest.*"
    )
