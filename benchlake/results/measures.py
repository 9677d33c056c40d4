"""Keys and metrics shared by all run analytics.

A run's bandwidth is the sum of its jobs' read and write bandwidths. A setup is a combination of VM, disk and
workload. A configuration is a value for each of the ten device settings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from benchlake.functions.settings import KERNEL_COLUMNS
from benchlake.operators.joins import with_group_totals
from benchlake.session import materialize
from benchlake.sources.documents import with_outcome

SETUP_KEY = ("vm_id", "disk_id", "workload_id")
CONFIG_COLUMNS = KERNEL_COLUMNS

# Identifies a setup in hosts and landed results. Dimension rows with the same natural key are grouped together.
SETUP_NATURAL_KEY = ("instance_type", "disk_size_gb", "workload_id")


def get_measured_runs(runs: DataFrame) -> DataFrame:
    """Return the runs with a non-null `bandwidth`, along with their `timestamp` and `failed` flag."""
    return with_outcome(runs).where("bandwidth IS NOT NULL")


def get_successful_runs(runs: DataFrame) -> DataFrame:
    """Return the measured runs in which no job failed."""
    return get_measured_runs(runs).where("NOT failed")


def compute_configuration_speeds(
    measured_runs: DataFrame, settings: Sequence[str] = CONFIG_COLUMNS
) -> DataFrame:
    """Compute `runs`, `total_bw`, `mean_bw` and `first_run_id`, grouped by setup and `settings`."""
    return (
        measured_runs.groupBy(*SETUP_KEY, *settings)
        .agg(
            count("*").alias("runs"),
            F.sum("bandwidth").alias("total_bw"),
            F.min("id").alias("first_run_id"),
        )
        .withColumn("mean_bw", expr("total_bw / runs"))
    )


def compute_relative_speeds(runs: DataFrame, settings: Sequence[str]) -> DataFrame:
    """Compute `runs` and `relative` (total bandwidth divided by the setup's mean), grouped by setup and `settings`.

    This normalizes for VM and disk speed. Setups with a mean of 0 are excluded.
    """
    speeds = materialize(
        compute_configuration_speeds(get_measured_runs(runs), settings)
    )
    return (
        with_group_totals(
            speeds,
            SETUP_KEY,
            ["first_run_id"],
            setup_bw=F.sum("total_bw") / F.sum("runs"),
        )
        .where("setup_bw != 0")
        .select(*SETUP_KEY, *settings, "runs", expr("total_bw / setup_bw AS relative"))
    )


def with_setup_names(
    df: DataFrame, vm_types: DataFrame, disk_types: DataFrame
) -> DataFrame:
    """Add `instance_type` and `disk_size_gb` by joining on vm_id and disk_id. Unmatched rows are dropped."""
    vm_lookup = vm_types.selectExpr("id AS vm_id", "instance_type")
    disk_lookup = disk_types.selectExpr("id AS disk_id", "size_gb AS disk_size_gb")
    return df.join(vm_lookup, "vm_id").join(disk_lookup, "disk_id")
