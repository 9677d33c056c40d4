"""Recommend settings to benchmark next, including for machines and disks with no measurements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    row_number,
    struct,
)

from benchlake.models.forecasts import (
    fit_forecast_models,
    outcomes,
    with_failure_risk,
    with_predicted_bandwidth,
)
from benchlake.operators.frames import repartition_across_cores, union_all
from benchlake.operators.joins import null_safe_join, salted_join
from benchlake.plans.sweeps import get_measured_settings, build_settings_grid
from benchlake.results.measures import (
    CONFIG_COLUMNS,
    SETUP_NATURAL_KEY,
    compute_configuration_speeds,
    with_setup_names,
)
from benchlake.session import run_concurrently, stage
from benchlake.store.dimensions import (
    DISK_LIMITS,
    VM_LIMITS,
    build_disk_candidates,
    merge_vm_limits,
)


def fleet_setups(
    hosts: DataFrame,
    vm_types: DataFrame,
    disk_types: DataFrame,
    config_files: DataFrame,
) -> DataFrame:
    """Return each fleet setup with its `hosts` count and limits, preferring config files over dimension tables."""
    vm_limits_df = (
        merge_vm_limits(vm_types, config_files)
        .groupBy("instance_type")
        .agg(min_by(struct(*VM_LIMITS), "id").alias("vm"))
    )
    config_disks_df = (
        build_disk_candidates(config_files)
        .where("accepted")
        .withColumn("preference", lit(0))
    )
    disk_limits_df = (
        union_all([config_disks_df, disk_types.withColumn("preference", lit(1))])
        .groupBy(col("size_gb").alias("disk_size_gb"))
        .agg(min_by(struct(*DISK_LIMITS), struct("preference", "id")).alias("disk"))
    )
    return (
        hosts.where("workload_id IS NOT NULL")
        .groupBy(*SETUP_NATURAL_KEY)
        .agg(count("*").alias("hosts"))
        .join(vm_limits_df, "instance_type")
        .join(disk_limits_df, "disk_size_gb")
        .select(*SETUP_NATURAL_KEY, "hosts", "vm.*", "disk.*")
    )


def recommend_settings(
    hosts: DataFrame,
    runs: DataFrame,
    vm_types: DataFrame,
    disk_types: DataFrame,
    config_files: DataFrame,
    top: int = 3,
) -> DataFrame:
    """Return the `top` untested configurations for each fleet setup, ranked by expected bandwidth.

    Expected bandwidth is predicted bandwidth times the probability of success. Candidates are the parameter
    combinations of the agendas the fleet sweeps for the setup's workload, or of all agendas if it sweeps none,
    so their number is bounded by the manually maintained config files. `expected_gain` is the ratio of expected
    bandwidth to the best measured mean, or null if there is none.
    """
    outcomes_df = outcomes(runs)
    grid_df = stage(build_settings_grid(config_files))
    swept_df = grid_df.join(
        hosts.selectExpr("workload_id AS swept_for", "agenda").dropna().distinct(),
        "agenda",
    )
    (bandwidth_model, failure_model), setups_df, candidates_df = run_concurrently(
        runs.sparkSession,
        lambda: fit_forecast_models(outcomes_df, vm_types, disk_types),
        lambda: stage(fleet_setups(hosts, vm_types, disk_types, config_files)),
        lambda: stage(
            union_all([swept_df, grid_df])
            .select("swept_for", *CONFIG_COLUMNS)
            .distinct()
        ),
    )
    keyed_df = setups_df.join(
        candidates_df.select("swept_for").distinct(),
        expr("workload_id = swept_for"),
        "left",
    )
    untested_df = null_safe_join(
        salted_join(
            repartition_across_cores(keyed_df),
            candidates_df,
            ["swept_for"],
            spread_by=SETUP_NATURAL_KEY,
        ),
        get_measured_settings(outcomes_df, vm_types, disk_types),
        [*SETUP_NATURAL_KEY, *CONFIG_COLUMNS],
        "left_anti",
    )
    best_measured_df = (
        with_setup_names(
            compute_configuration_speeds(
                outcomes_df.where("bandwidth > 0 AND NOT failed")
            ),
            vm_types,
            disk_types,
        )
        .groupBy(*SETUP_NATURAL_KEY)
        .agg(F.max("mean_bw").alias("best_measured_bw"))
    )
    rank = row_number().over(
        Window.partitionBy(*SETUP_NATURAL_KEY).orderBy(
            desc("expected_bw"), *CONFIG_COLUMNS
        )
    )
    return (
        with_failure_risk(
            with_predicted_bandwidth(untested_df, bandwidth_model), failure_model
        )
        .withColumn("expected_bw", expr("predicted_bw * (1 - risk)"))
        .select("*", rank.alias("position"))
        .where(col("position") <= top)
        .join(best_measured_df, list(SETUP_NATURAL_KEY), "left")
        .selectExpr(
            *SETUP_NATURAL_KEY,
            "position",
            "hosts",
            *CONFIG_COLUMNS,
            "predicted_bw",
            "risk",
            "best_measured_bw",
            "expected_bw / best_measured_bw AS expected_gain",
        )
    )
