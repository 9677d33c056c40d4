"""Estimate a host's workload requirements before it runs: processes, runtime and space on the disk under test."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    split,
    try_multiply,
    when,
)

from benchlake.functions.text import truncate_to_int
from benchlake.operators.frames import any_of
from benchlake.plans.job_files import (
    WORKERS_PLACEHOLDER,
    placeholder_pattern,
    template_path,
)
from benchlake.session import stage
from benchlake.sources.config_files import instance_limits, parse_ini_entries

# Multipliers that convert job file size and time suffixes to bytes and seconds.
SIZE_UNITS = {"": 1, "b": 1} | {
    prefix + suffix: 1024**power
    for power, prefix in enumerate("kmgtp", 1)
    for suffix in ("", "b", "i", "ib")
}
TIME_UNITS = {"": 1, "s": 1, "sec": 1, "m": 60, "h": 3600, "d": 86400}

# Either option makes a job wait for all preceding jobs.
WAIT_OPTIONS = ("stonewall", "wait_for_previous")
JOB_OPTIONS = (
    "filename",
    "filesize",
    "size",
    "nrfiles",
    "numjobs",
    "runtime",
    *WAIT_OPTIONS,
)


def _parse_quantity(option: str, units: dict[str, int]) -> Column:
    number, unit = (
        regexp_extract(lower(option), r"\A([0-9]+)([a-z]*)\z", group)
        for group in (1, 2)
    )
    multipliers = map_from_arrays(lit(list(units)), lit(list(units.values())))
    return try_multiply(number.try_cast("bigint"), multipliers[unit])


def _count(option: str) -> Column:
    return when(isnull(option), 1).otherwise(_parse_quantity(option, {"": 1}))


def _aggregate_if_no_nulls(agg_func: str, value_expr: str) -> Column:
    return expr(f"if(count({value_expr}) = count(*), {agg_func}({value_expr}), NULL)")


def parse_workload_jobs(config_files: DataFrame) -> DataFrame:
    """Return one row per template `path` and job `section`, with unset options inherited from [global].

    A job runs as `clones` processes, or as one process per host worker if `per_worker` is set. Jobs in the same
    `phase` run concurrently. `filesize` is per file and `size` is the total. Unparseable values become null.
    """
    entries_df = parse_ini_entries(
        config_files.where(col("path").startswith("workloads/"))
    )
    options = {
        name: F.max(when(col("name") == name, coalesce("value", lit(""))))
        for name in JOB_OPTIONS
    }
    file_window = Window.partitionBy("path")
    defaults = {
        name: F.max(when(col("section") == "global", col(name))).over(file_window)
        for name in JOB_OPTIONS
    }
    is_per_worker = (
        col("numjobs")
        .rlike(rf"\A{placeholder_pattern(WORKERS_PLACEHOLDER)}\z")
        .eqNullSafe(True)
    )
    num_files = coalesce(array_size(split("filename", r"(?<!\\):")), _count("nrfiles"))
    total_bytes = try_multiply(_parse_quantity("filesize", SIZE_UNITS), num_files)
    starts_new_phase = any_of(col(option) != "0" for option in WAIT_OPTIONS)
    return (
        entries_df.groupBy("path", "section")
        .agg(
            F.min("line_no").alias("line_no"),
            *(value.alias(name) for name, value in options.items()),
        )
        .withColumns({name: coalesce(name, value) for name, value in defaults.items()})
        .where("section != 'global'")
        .select(
            "path",
            "section",
            count_if(starts_new_phase)
            .over(file_window.orderBy("line_no"))
            .alias("phase"),
            regexp_replace("filename", r"(?<=\{\{)[ \t]+|[ \t]+(?=\}\})", "").alias(
                "filename"
            ),
            coalesce("filesize", "size").isNotNull().alias("sized"),
            when(isnull("filesize"), _parse_quantity("size", SIZE_UNITS))
            .otherwise(total_bytes)
            .alias("file_bytes"),
            _parse_quantity("runtime", TIME_UNITS).alias("runtime_s"),
            when(is_per_worker, 0).otherwise(_count("numjobs")).alias("clones"),
            is_per_worker.cast("int").alias("per_worker"),
        )
    )


def _aggregate_processes_and_runtime(jobs_df: DataFrame) -> DataFrame:
    sum_aggs = [
        _aggregate_if_no_nulls("try_sum", name).alias(name)
        for name in ("jobs", "clones", "per_worker")
    ]
    jobs_by_phase = jobs_df.withColumn("jobs", lit(1)).groupBy("path", "phase")
    phases_df = jobs_by_phase.agg(
        *sum_aggs, _aggregate_if_no_nulls("max", "runtime_s").alias("runtime_s")
    )
    return phases_df.groupBy("path").agg(
        *sum_aggs, _aggregate_if_no_nulls("try_sum", "runtime_s").alias("runtime_s")
    )


def _compute_required_bytes(jobs_df: DataFrame) -> DataFrame:
    """Compute each template's fixed and per-worker disk space requirements in bytes."""
    files_df = jobs_df.groupBy(
        "path", "filename", expr("if(filename IS NULL, section, NULL)")
    ).agg(
        expr(
            "if(count(file_bytes) = count_if(sized), max(file_bytes), NULL) AS file_bytes"
        ),
        expr("max(if(filename IS NULL, clones, 1)) AS copies"),
        expr("max(if(filename IS NULL, per_worker, 0)) AS per_worker"),
    )
    return files_df.groupBy("path").agg(
        _aggregate_if_no_nulls("try_sum", "try_multiply(file_bytes, copies)").alias(
            "fixed_bytes"
        ),
        _aggregate_if_no_nulls("try_sum", "file_bytes * per_worker").alias(
            "worker_bytes"
        ),
    )


def workload_footprints(hosts: DataFrame, config_files: DataFrame) -> DataFrame:
    """Estimate `processes`, `runtime_s`, `needed_bytes` and whether the workload `fits`, for each host with jobs.

    Phases run sequentially and keep their files. Jobs with the same filename share the file; without a filename, each
    process creates its own. An estimate is null if it depends on an unparseable value, a file with no size, a job with
    no runtime, or the CPU count of an unknown instance type. `fits` is null when `needed_bytes` is null.
    """
    jobs_df = parse_workload_jobs(config_files)
    num_cpus = truncate_to_int(col("ncpu"))
    workloads_df = stage(
        _aggregate_processes_and_runtime(jobs_df).join(
            _compute_required_bytes(jobs_df), "path"
        )
    )
    workers_df = instance_limits(config_files).select(
        "instance_type", when(num_cpus > 0, num_cpus - 1).alias("workers")
    )
    return (
        hosts.withColumn("path", template_path())
        .join(workloads_df, "path")
        .join(workers_df, "instance_type", "left")
        .selectExpr(
            "host_id",
            "jobs",
            "try_add(clones, if(per_worker > 0, per_worker * workers, 0)) AS processes",
            "runtime_s",
            "try_add(fixed_bytes, if(worker_bytes = 0, 0, try_multiply(worker_bytes, workers))) AS needed_bytes",
            f"needed_bytes <= disk_size_gb * {SIZE_UNITS['g']}L AS fits",
        )
    )
