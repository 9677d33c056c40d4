"""Host-side effects and overheads: hardware queues, CPU pinning and scheduler CPU time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest

from benchlake.results.effects import aggregate_value_effects
from benchlake.results.measures import compute_relative_speeds
from benchlake.sources.documents import explode_jobs, with_jobs

LAUNCH_OPTIONS = ("nr_hw_queues", "schedtool")


def compute_launch_option_effects(runs: DataFrame) -> DataFrame:
    """Compute the relative speed per workload for each hardware queue count, and with and without CPU pinning.

    Runs with a null `schedtool` are treated as unpinned.
    """
    return aggregate_value_effects(
        compute_relative_speeds(runs.fillna({"schedtool": False}), LAUNCH_OPTIONS),
        LAUNCH_OPTIONS,
    )


def compute_scheduler_cpu_cost(runs: DataFrame) -> DataFrame:
    """Compute user and system CPU time per I/O in microseconds, grouped by VM, workload and scheduler.

    Jobs report CPU usage as a percentage of their runtime. Failed jobs and jobs without I/O are excluded.
    """
    parsed_runs = with_jobs(
        runs,
        "runtime: bigint, total_ios: bigint",
        "error: bigint, usr_cpu: double, sys_cpu: double",
    )
    cost_aggregates = (
        expr(
            f"sum(job.{field_prefix}_cpu / 100 * runtime_ms * 1000) / sum(ios) AS {alias_prefix}_us_per_io"
        )
        for field_prefix, alias_prefix in (("usr", "user"), ("sys", "system"))
    )
    return (
        explode_jobs(parsed_runs)
        .withColumn(
            "ios",
            expr("zeroifnull(job.read.total_ios) + zeroifnull(job.write.total_ios)"),
        )
        .withColumn("runtime_ms", greatest("job.read.runtime", "job.write.runtime"))
        .where(
            "zeroifnull(job.error) = 0 AND ios > 0 AND runtime_ms > 0 AND job.usr_cpu + job.sys_cpu IS NOT NULL"
        )
        .groupBy("vm_id", "workload_id", "kernel_io_scheduler")
        .agg(count("*").alias("jobs"), F.sum("ios").alias("ios"), *cost_aggregates)
    )
