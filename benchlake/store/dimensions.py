"""VM and disk dimension tables, built from and reconciled against the limits and defaults files.

The rows come from individual, manually maintained files, so the windows that assign ids stay small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, size, struct, when

from benchlake.functions.text import parse_integer, parse_number, truncate_to_int
from benchlake.operators.constraints import Rule, not_null, positive, violations
from benchlake.operators.frames import union_all
from benchlake.operators.reconcile import reconcile
from benchlake.sources.config_files import (
    DEFAULT_KEYS,
    NUMERIC_DEFAULTS,
    disk_limits,
    instance_defaults,
    instance_limits,
)
from benchlake.sources.snapshots import publish_all

# Mappings from dimension column to source field in the limits files.
VM_LIMITS = {
    "ncpu": "ncpu",
    "memory_gib": "memory_gib",
    "max_iops": "uncached_iops",
    "max_tput_mbps": "uncached_bw_mbps",
}
DISK_RATES = {
    "provisioned_iops": "iops",
    "burst_iops": "burst_iops",
    "provisioned_tput_mbps": "bw_mbps",
    "burst_tput_mbps": "burst_bw_mbps",
}
DISK_LIMITS = {"size_gb": "size_gib", **DISK_RATES}


def _truncate_columns(column_mapping: dict[str, str]) -> list[Column]:
    return [
        truncate_to_int(col(source)).alias(column)
        for column, source in column_mapping.items()
    ]


def _parse_vm_types(config_files: DataFrame) -> DataFrame:
    defaults = (
        parse_integer(col(key)).alias(key) if key in NUMERIC_DEFAULTS else key
        for key in DEFAULT_KEYS
    )
    return (
        instance_limits(config_files)
        .join(instance_defaults(config_files), "instance_type", "left")
        .select("instance_type", *_truncate_columns(VM_LIMITS), *defaults)
    )


def _validate_and_assign_ids(
    df: DataFrame, rules: Sequence[Rule], order_by: Sequence[str]
) -> DataFrame:
    row_number = (
        F.row_number()
        .over(Window.partitionBy("accepted").orderBy(*order_by))
        .cast("bigint")
    )
    validated_df = df.withColumn("violations", violations(rules)).withColumn(
        "accepted", size("violations") == 0
    )
    return validated_df.select(when(col("accepted"), row_number).alias("id"), "*")


def build_vm_candidates(config_files: DataFrame) -> DataFrame:
    """Return each VM type in the limits file with its kernel defaults. Complete rows are `accepted` and get an id."""
    rules = [not_null(column) for column in (*VM_LIMITS, *DEFAULT_KEYS)]
    return _validate_and_assign_ids(
        _parse_vm_types(config_files), rules, ["instance_type"]
    )


def build_disk_candidates(config_files: DataFrame) -> DataFrame:
    """Return each disk size in the limits file. Rows whose limits are all positive are `accepted` and get an id."""
    disks_df = disk_limits(config_files).select(
        "size_key", *_truncate_columns(DISK_LIMITS)
    )
    rules = [rule(column) for column in DISK_LIMITS for rule in (not_null, positive)]
    return _validate_and_assign_ids(disks_df, rules, ["size_gb", "size_key"])


def replace_dimension(candidates_df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Publish the accepted candidates as the table `name` in `data_dir`, and the rest as `<name>_rejected`.

    Returns the union of both tables.
    """
    accepted_df, rejected_df = publish_all(
        data_dir,
        {
            f"{name}.parquet": candidates_df.where("accepted").drop(
                "accepted", "violations"
            ),
            f"{name}_rejected.parquet": candidates_df.where("NOT accepted").drop(
                "accepted", "id"
            ),
        },
    )
    return union_all(
        [
            accepted_df.withColumn("accepted", lit(True)),
            rejected_df.withColumn("accepted", lit(False)),
        ]
    )


def merge_vm_limits(vm_types: DataFrame, config_files: DataFrame) -> DataFrame:
    """Return the VM dimension after upserting from the limits file, with the `action` taken on each row.

    Existing rows keep their ids and kernel defaults, because runs reference them. New types get the next
    available ids and any defaults listed for them in the defaults file.
    """
    source_df = _parse_vm_types(config_files).dropna(subset=list(VM_LIMITS))
    limits = struct(*VM_LIMITS)
    joined_df = vm_types.select(
        "id",
        "instance_type",
        limits.alias("stored"),
        struct(*DEFAULT_KEYS).alias("own"),
    ).join(
        source_df.select(
            "instance_type",
            limits.alias("listed"),
            struct(*DEFAULT_KEYS).alias("given"),
        ),
        "instance_type",
        "full",
    )
    action = (
        when(isnull("stored"), "inserted")
        .when(isnull("listed"), "kept")
        .when(col("stored") == col("listed"), "unchanged")
        .otherwise("updated")
    )
    max_id = vm_types.agg(coalesce(F.max("id"), lit(0))).scalar()
    next_id = max_id + F.row_number().over(
        Window.partitionBy("action").orderBy("instance_type")
    )
    return (
        joined_df.withColumn("action", action)
        .select(
            coalesce("id", next_id).alias("id"),
            "instance_type",
            coalesce("listed", "stored").alias("limits"),
            coalesce("own", "given").alias("defaults"),
            "action",
        )
        .select("id", "instance_type", "limits.*", "defaults.*", "action")
    )


def find_limit_mismatches(
    vm_types: DataFrame, disk_types: DataFrame, config_files: DataFrame
) -> DataFrame:
    """Reconcile the dimensions with the files, reporting value mismatches and VMs or disks missing on either side."""
    vm_fields = [*VM_LIMITS, *NUMERIC_DEFAULTS]
    config_vms_df = (
        instance_limits(config_files)
        .join(instance_defaults(config_files), "instance_type", "left")
        .select(
            col("instance_type").alias("name"),
            *(col(source).alias(column) for column, source in VM_LIMITS.items()),
            *(parse_number(col(key)).alias(key) for key in NUMERIC_DEFAULTS),
        )
    )
    config_disks_df = disk_limits(config_files).select(
        col("size_key").alias("name"),
        *(col(source).alias(column) for column, source in DISK_RATES.items()),
    )
    stored_vms_df = vm_types.select(
        col("instance_type").alias("name"), "id", *vm_fields
    )
    stored_disks_df = disk_types.select(
        col("size_gb").cast("string").alias("name"), "id", *DISK_RATES
    )
    mismatches_by_kind = {
        "vm": reconcile(stored_vms_df, config_vms_df, "name", vm_fields),
        "disk": reconcile(stored_disks_df, config_disks_df, "name", list(DISK_RATES)),
    }
    return union_all(
        df.select(
            lit(kind).alias("kind"),
            "name",
            "id",
            "field",
            "issue",
            "table_value",
            "file_value",
        )
        for kind, df in mismatches_by_kind.items()
    )
