"""Detection of outliers, noisy measurements and runs bound by hardware limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_samp

from benchlake.functions.numbers import sum_non_null
from benchlake.functions.text import fingerprint
from benchlake.operators.frames import evaluate_once
from benchlake.operators.joins import salted_join
from benchlake.operators.quantiles import exact_median
from benchlake.results.measures import (
    CONFIG_COLUMNS,
    SETUP_NATURAL_KEY,
    SETUP_KEY,
    get_measured_runs,
    with_setup_names,
)
from benchlake.session import materialize
from benchlake.sources.documents import (
    BANDWIDTH_FIELD,
    bandwidth,
    block_values,
    with_jobs,
    with_outcome,
)
from benchlake.store.validation import index_value, with_index


def find_outliers(
    runs: DataFrame, max_deviations: float = 4.5, min_runs: int = 5
) -> DataFrame:
    """Return runs more than `max_deviations` median absolute deviations (MAD) from their setup's median bandwidth."""
    measured_runs = materialize(
        get_measured_runs(runs).select(
            col("id").alias("run_id"), *SETUP_KEY, "bandwidth", "failed"
        )
    )
    setup_medians = (
        exact_median(measured_runs, SETUP_KEY, "bandwidth", "median_bw")
        .where(col("total") >= min_runs)
        .drop("total")
    )
    deviations = materialize(
        salted_join(measured_runs, setup_medians, SETUP_KEY, ["run_id"]).withColumn(
            "distance", expr("abs(bandwidth - median_bw)")
        )
    )
    setup_mads = exact_median(deviations, SETUP_KEY, "distance", "mad_bw").where(
        "mad_bw > 0"
    )
    return (
        salted_join(deviations, setup_mads, SETUP_KEY, ["run_id"])
        .where(col("distance") > max_deviations * col("mad_bw"))
        .withColumn("score", expr("(bandwidth - median_bw) / mad_bw"))
        .select(
            "run_id", *SETUP_KEY, "bandwidth", "median_bw", "mad_bw", "score", "failed"
        )
    )


def compare_landed_with_history(
    landed_results: DataFrame,
    runs: DataFrame,
    vm_types: DataFrame,
    disk_types: DataFrame,
) -> DataFrame:
    """Classify each landed result against the historical runs of its setup.

    The `verdict` is `record` (above the previous best), `slow` (below half the median), `usual` or `no_history`.
    """
    parsed_results = (
        with_outcome(
            with_index(landed_results).where("index IS NOT NULL AND has_document"),
            text="run_data",
        )
        .where("bandwidth IS NOT NULL")
        .select(
            "landing_id",
            "bandwidth",
            index_value("vm_instance_type").alias("instance_type"),
            index_value("disk_size_gb").alias("disk_size_gb"),
            index_value("workload_id").cast("bigint").alias("workload_id"),
        )
        .distinct()
    )
    historical_runs = with_setup_names(get_measured_runs(runs), vm_types, disk_types)
    baselines = exact_median(
        historical_runs,
        SETUP_NATURAL_KEY,
        "bandwidth",
        "median_bw",
        F.max("bandwidth").alias("best_bw"),
    )
    return salted_join(
        parsed_results, baselines, SETUP_NATURAL_KEY, ["landing_id"], "left"
    ).selectExpr(
        "landing_id",
        "bandwidth",
        "coalesce(total, 0) AS history_runs",
        "best_bw",
        "median_bw",
        """CASE WHEN total IS NULL THEN 'no_history'
                WHEN bandwidth > best_bw THEN 'record'
                WHEN bandwidth < median_bw / 2 THEN 'slow'
                ELSE 'usual' END AS verdict""",
    )


def compute_repeatability(runs: DataFrame, max_variation: float = 0.05) -> DataFrame:
    """Compute bandwidth's coefficient of variation per setup and configuration, deduplicating identical documents."""
    variation = expr("try_divide(stddev_bw, mean_bw)")
    return (
        get_measured_runs(runs)
        .groupBy(
            *SETUP_KEY,
            *CONFIG_COLUMNS,
            fingerprint(col("data")).alias("document"),
            "bandwidth",
        )
        .agg(F.min("id").alias("id"))
        .groupBy(*SETUP_KEY, *CONFIG_COLUMNS)
        .agg(
            F.min("id").alias("first_run_id"),
            count("*").alias("measurements"),
            avg("bandwidth").alias("mean_bw"),
            stddev_samp("bandwidth").alias("stddev_bw"),
        )
        .where("measurements >= 2")
        .select("first_run_id", *SETUP_KEY, "measurements", "mean_bw", "stddev_bw")
        .withColumns(
            {
                "variation": variation,
                "noisy": (variation > max_variation).eqNullSafe(True),
            }
        )
    )


def limit_utilisation(
    runs: DataFrame, vm_types: DataFrame, disk_types: DataFrame
) -> DataFrame:
    """Compute each run's IOPS and MB/s as fractions of the rated VM or disk limit, whichever is lower."""
    io_rates = evaluate_once(
        with_jobs(runs, f"{BANDWIDTH_FIELD}, iops: double"),
        iops=sum_non_null(block_values("iops"), "double"),
        mbps=bandwidth() * 1024.0 / 1e6,
    )
    return (
        io_rates.join(vm_types.withColumnRenamed("id", "vm_id"), "vm_id")
        .join(disk_types.withColumnRenamed("id", "disk_id"), "disk_id")
        .selectExpr(
            "id AS run_id",
            "iops",
            "mbps",
            "least(max_iops, provisioned_iops) AS cap_iops",
            "least(max_tput_mbps, provisioned_tput_mbps) AS cap_mbps",
            "if(cap_iops > 0, iops / cap_iops, NULL) AS iops_used",
            "if(cap_mbps > 0, mbps / cap_mbps, NULL) AS mbps_used",
            "if(max_tput_mbps < provisioned_tput_mbps, 'vm', 'disk') AS tput_limited_by",
            "mbps > provisioned_tput_mbps AS bursting",
        )
    )
