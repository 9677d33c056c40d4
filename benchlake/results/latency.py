"""Tail latency metrics computed from the histograms in the result documents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    expr,
    flatten,
    map_entries,
    transform,
)

from benchlake.functions.histograms import histogram_quantile, sorted_bins, total_ios
from benchlake.operators.frames import evaluate_once
from benchlake.operators.joins import hot_key_join, null_safe_join
from benchlake.operators.ordered import log_bucket, with_preceding_max
from benchlake.operators.quantiles import exact_quantiles
from benchlake.results.measures import SETUP_KEY
from benchlake.session import materialize
from benchlake.sources.documents import (
    BANDWIDTH_FIELD,
    BINS_FIELD,
    bandwidth,
    block_values,
    explode_latency_blocks,
    with_jobs,
)

JOB_QUANTILES = {
    "p50_ns": "0.5",
    "p95_ns": "0.95",
    "p99_ns": "0.99",
    "p999_ns": "0.999",
    "max_ns": "1",
}
MERGED_QUANTILES = {"p50_ns": "0.5", "p99_ns": "0.99", "p999_ns": "0.999"}
MERGED_GROUP_COLUMNS = (
    "vm_id",
    "disk_id",
    "kernel_io_scheduler",
    "jobname",
    "direction",
)


def with_quantiles(df: DataFrame, probabilities: Mapping[str, str]) -> DataFrame:
    """Add the total `ios` and the named quantiles of `histogram`, dropping rows with no I/Os."""
    histogram = col("histogram")
    quantiles = {
        name: histogram_quantile(histogram, col("ios"), probability)
        for name, probability in probabilities.items()
    }
    return (
        evaluate_once(df, ios=total_ios(histogram))
        .where("ios > 0")
        .withColumns(quantiles)
    )


def compute_block_quantiles(
    runs: DataFrame, probabilities: Mapping[str, str]
) -> DataFrame:
    """Compute the `histogram` and the named quantiles per run_id, job and direction, without a shuffle."""
    blocks = explode_latency_blocks(runs).withColumnRenamed("id", "run_id")
    return with_quantiles(
        evaluate_once(blocks, histogram=sorted_bins(map_entries("bins"))), probabilities
    )


def compute_job_quantiles(runs: DataFrame) -> DataFrame:
    """Compute latency percentiles and maximum latency per job and direction."""
    blocks = compute_block_quantiles(runs, JOB_QUANTILES)
    return blocks.select(
        "run_id", "job_no", "direction", "jobname", "ios", *JOB_QUANTILES
    )


def compute_merged_quantiles(runs: DataFrame) -> DataFrame:
    """Compute percentiles of the merged histograms per VM, disk, scheduler, job name and direction."""
    blocks = explode_latency_blocks(runs).where("array_max(map_values(bins)) > 0")
    # Each block also emits a null-bin sentinel row for counting runs, so the documents are parsed only once.
    entries = blocks.selectExpr(
        *MERGED_GROUP_COLUMNS,
        "id",
        "explode(array_append(map_entries(bins), NULL)) AS bin",
    )
    latency = expr("try_cast(bin.key AS bigint) AS latency")
    run_id = expr("if(bin IS NULL, id, NULL) AS run_id")
    bin_totals = materialize(
        entries.groupBy(*MERGED_GROUP_COLUMNS, latency, run_id).agg(
            F.sum("bin.value").alias("ios")
        )
    )
    run_counts = bin_totals.groupBy(*MERGED_GROUP_COLUMNS).agg(
        count("run_id").alias("runs")
    )
    quantiles = exact_quantiles(
        bin_totals, MERGED_GROUP_COLUMNS, "latency", MERGED_QUANTILES, weight="ios"
    )
    return null_safe_join(quantiles, run_counts, MERGED_GROUP_COLUMNS).select(
        *MERGED_GROUP_COLUMNS, "runs", col("total").alias("ios"), *MERGED_QUANTILES
    )


def find_pareto_frontier(runs: DataFrame) -> DataFrame:
    """Return the runs on each setup's Pareto frontier of bandwidth and p99 latency.

    Avoids pairwise comparison: a run is kept if it has the highest bandwidth at its latency, and a higher
    bandwidth than every run with lower latency.
    """
    entries = flatten(
        transform(array_compact(block_values("clat_ns.bins")), map_entries)
    )
    parsed_runs = evaluate_once(
        with_jobs(runs, f"{BANDWIDTH_FIELD}, {BINS_FIELD}"), bandwidth=bandwidth()
    )
    histograms = evaluate_once(
        parsed_runs.where("bandwidth IS NOT NULL"), histogram=sorted_bins(entries)
    )
    run_metrics = materialize(
        with_quantiles(histograms, {"p99_ns": "0.99"}).selectExpr(
            "id AS run_id", *SETUP_KEY, "bandwidth", "p99_ns"
        )
    )
    max_bandwidths = run_metrics.groupBy(*SETUP_KEY, "p99_ns").agg(
        F.max("bandwidth").alias("bandwidth")
    )
    frontier = with_preceding_max(
        max_bandwidths,
        SETUP_KEY,
        ["p99_ns"],
        log_bucket(col("p99_ns")),
        "at_lower_latency",
        col("bandwidth"),
    ).where("at_lower_latency IS NULL OR bandwidth > at_lower_latency")
    return hot_key_join(
        run_metrics,
        frontier,
        [*SETUP_KEY, "p99_ns", "bandwidth"],
        ["run_id"],
        "left_semi",
    )
