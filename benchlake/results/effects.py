"""Effects of device settings and concurrent jobs on disk bandwidth."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    expr,
    grouping_id,
    inline,
    lit,
    transform,
    when,
)

from benchlake.functions.json_text import build_struct
from benchlake.functions.numbers import ratio, sum_columns
from benchlake.functions.settings import (
    INTEGER_SETTINGS,
    COMMON_SETTINGS,
    SCHEDULER,
    TUNABLE_SETTINGS,
    kernel_column,
)
from benchlake.operators.frames import all_of, evaluate_once
from benchlake.operators.joins import hot_key_join, with_group_totals
from benchlake.results.measures import (
    CONFIG_COLUMNS,
    SETUP_KEY,
    compute_configuration_speeds,
    get_measured_runs,
    compute_relative_speeds,
)
from benchlake.session import materialize
from benchlake.sources.documents import BANDWIDTH_FIELD, with_jobs

CUBE_SETTINGS = ("kernel_io_scheduler", "kernel_read_ahead_kb", "kernel_queue_depth")
REQUIRED_SETTINGS = tuple(sorted(map(kernel_column, (*COMMON_SETTINGS, SCHEDULER))))


def _subsets(columns: Sequence[str]) -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ]


def _explode_setting_values(*column_groups: Sequence[str]) -> Column:
    """Build an unpivot expression that emits one row per column group, with each column's name and string value."""
    stack_args = (
        f"'{column}', string({column})"
        for columns in column_groups
        for column in columns
    )
    return expr(f"stack({len(column_groups)}, {', '.join(stack_args)})")


def _mean_relative_speed() -> Column:
    return expr("sum(relative) / sum(runs) AS mean_relative")


def build_bandwidth_cube(
    runs: DataFrame, settings: Sequence[str] = CUBE_SETTINGS
) -> DataFrame:
    """Aggregate bandwidth by setup and every subset of `settings`.

    `level` is a bitmask of the rolled-up settings, with the first setting as the most significant bit. Runs are
    pre-aggregated at the finest grain, so the grouping sets only expand aggregated rows.
    """
    pre_aggregated = (
        get_measured_runs(runs)
        .groupBy(*SETUP_KEY, *settings)
        .agg(
            count("*").alias("runs"),
            F.sum("bandwidth").alias("total"),
            F.min("bandwidth").alias("low"),
            F.max("bandwidth").alias("high"),
        )
    )
    cube = pre_aggregated.groupingSets(
        [[*SETUP_KEY, *subset] for subset in _subsets(settings)], *SETUP_KEY, *settings
    ).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("runs").alias("runs"),
        (F.sum("total") / F.sum("runs")).alias("mean_bw"),
        F.min("low").alias("min_bw"),
        F.max("high").alias("max_bw"),
    )
    return cube.select(
        *SETUP_KEY, "level", *settings, "runs", "mean_bw", "min_bw", "max_bw"
    )


def aggregate_value_effects(speeds: DataFrame, settings: Sequence[str]) -> DataFrame:
    """Compute the run count, setup count and mean relative speed per workload, setting and non-null value.

    `speeds` is the output of `compute_relative_speeds`.
    """
    setting_values = _explode_setting_values(*combinations(settings, 1)).alias(
        "setting", "value"
    )
    return (
        speeds.select(*SETUP_KEY, "runs", "relative", setting_values)
        .where("value IS NOT NULL")
        .groupBy(*SETUP_KEY, "setting", "value")
        .agg(*sum_columns("runs", "relative"))
        .groupBy("workload_id", "setting", "value")
        .agg(*sum_columns("runs"), count("*").alias("setups"), _mean_relative_speed())
    )


def compute_setting_effects(runs: DataFrame) -> DataFrame:
    """Compute the mean speed of runs relative to their setups, per workload, device setting and value."""
    return aggregate_value_effects(
        compute_relative_speeds(runs, CONFIG_COLUMNS), CONFIG_COLUMNS
    )


def compute_setting_interactions(runs: DataFrame, min_runs: int = 5) -> DataFrame:
    """Compute the relative speed of each pair of setting values and its `lift` over the product of their marginal means."""
    config_totals = (
        compute_relative_speeds(runs, REQUIRED_SETTINGS)
        .groupBy(*REQUIRED_SETTINGS)
        .agg(*sum_columns("runs", "relative"))
    )

    def compute_marginal_means(subset_size: int, *group_columns: str) -> DataFrame:
        setting_values = _explode_setting_values(
            *combinations(REQUIRED_SETTINGS, subset_size)
        ).alias(*group_columns)
        return (
            config_totals.select("runs", "relative", setting_values)
            .groupBy(*group_columns)
            .agg(*sum_columns("runs"), _mean_relative_speed())
        )

    pair_columns = ("setting_a", "value_a", "setting_b", "value_b")
    pairs = compute_marginal_means(2, *pair_columns).where(col("runs") >= min_runs)
    for suffix in "ab":
        join_keys = [f"setting_{suffix}", f"value_{suffix}"]
        pairs = pairs.join(
            compute_marginal_means(1, *join_keys).selectExpr(
                *join_keys, f"mean_relative AS alone_{suffix}"
            ),
            join_keys,
        )
    return pairs.selectExpr(
        *pair_columns,
        "runs",
        "mean_relative",
        "try_divide(mean_relative, alone_a * alone_b) AS lift",
    )


def config_key_excluding(excluded_columns: Sequence[str]) -> Column:
    """Build a struct key of the setup and configuration columns, with `excluded_columns` set to null."""
    columns = (
        f"if(false, {name}, NULL) AS {name}" if name in excluded_columns else name
        for name in CONFIG_COLUMNS
    )
    return expr(f"struct({', '.join((*SETUP_KEY, *columns))})")


def compute_paired_changes(runs: DataFrame) -> DataFrame:
    """Compare bandwidth between configurations that differ in exactly one integer setting.

    The self-join key has that setting nulled out, so only otherwise identical configurations are paired.
    """
    speeds = materialize(
        compute_configuration_speeds(get_measured_runs(runs)).where("mean_bw > 0")
    )
    setting_structs = [
        build_struct(
            setting=lit(column), value=col(column), line=config_key_excluding([column])
        )
        for column in map(kernel_column, INTEGER_SETTINGS)
    ]
    unpivoted = speeds.select("mean_bw", inline(array(*setting_structs))).where(
        "value IS NOT NULL"
    )
    from_configs = unpivoted.withColumnsRenamed(
        {"value": "from_value", "mean_bw": "from_bw"}
    )
    to_configs = unpivoted.withColumnsRenamed({"value": "to_value", "mean_bw": "to_bw"})
    return (
        hot_key_join(
            from_configs, to_configs, ["setting", "line"], spread_by=["from_value"]
        )
        .where("from_value < to_value")
        .groupBy("setting", "from_value", "to_value")
        .agg(
            count("*").alias("pairs"),
            expr("count_if(to_bw > from_bw) AS improved"),
            expr("exp(avg(ln(to_bw / from_bw))) AS speed_ratio"),
        )
    )


def compute_distance_from_defaults(runs: DataFrame, vm_types: DataFrame) -> DataFrame:
    """Compute each run's setting deltas from its VM's defaults and its speedup over the setup's default runs."""
    delta_columns = [f"delta_{name}" for name in TUNABLE_SETTINGS]
    run_deltas = materialize(
        get_measured_runs(runs)
        .join(vm_types.withColumnRenamed("id", "vm_id"), "vm_id")
        .selectExpr(
            "id AS run_id",
            *SETUP_KEY,
            *(
                f"bigint(kernel_{name}) - default_{name} AS delta_{name}"
                for name in TUNABLE_SETTINGS
            ),
            "kernel_io_scheduler != default_scheduler AS scheduler_changed",
            "bandwidth",
        )
    )
    is_default = all_of(col(column) == 0 for column in delta_columns) & ~col(
        "scheduler_changed"
    )
    return (
        with_group_totals(
            run_deltas,
            SETUP_KEY,
            ["run_id"],
            default_bw=avg(when(is_default, col("bandwidth"))),
        )
        .withColumn("speedup", ratio(col("bandwidth"), col("default_bw")))
        .drop(*SETUP_KEY)
    )


def compute_job_interference(runs: DataFrame) -> DataFrame:
    """Compare each job name's bandwidth when sharing the disk with its bandwidth when running alone."""

    def build_job_bandwidth(job: Column) -> Column:
        return build_struct(
            jobname=job.jobname,
            bw=coalesce(job.read.bw + job.write.bw, job.read.bw, job.write.bw),
        )

    valid_jobs = F.filter(
        transform("jobs", build_job_bandwidth),
        lambda job: job.jobname.isNotNull() & job.bw.isNotNull(),
    )
    parsed_runs = evaluate_once(
        with_jobs(runs, BANDWIDTH_FIELD, "jobname: string"), named=valid_jobs
    )
    job_totals = materialize(
        parsed_runs.withColumn("solo", F.size(array_distinct("named.jobname")) == 1)
        .select("id", *SETUP_KEY, "solo", inline("named"))
        .groupBy("id", *SETUP_KEY, "solo", "jobname")
        .agg(F.sum("bw").alias("bw"))
        .groupBy(*SETUP_KEY, "solo", "jobname")
        .agg(count("*").alias("runs"), F.sum("bw").alias("bw"))
    )
    join_keys = ["vm_id", "disk_id", "jobname"]
    solo_baselines = (
        job_totals.where("solo")
        .groupBy(*join_keys)
        .agg(expr("sum(runs) AS solo_runs"), expr("sum(bw) / sum(runs) AS solo_bw"))
    )
    return (
        job_totals.where("NOT solo")
        .join(solo_baselines, join_keys, "left")
        .selectExpr(
            *SETUP_KEY,
            "jobname",
            "runs AS shared_runs",
            "bw / runs AS shared_bw",
            "coalesce(solo_runs, 0) AS solo_runs",
            "solo_bw",
            "try_divide(bw / runs, solo_bw) AS retained",
        )
    )
