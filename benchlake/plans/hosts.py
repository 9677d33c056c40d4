"""Host facts, run metadata and capacity, derived from the limits and defaults config files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    isnotnull,
    lit,
    parse_json,
    struct,
    try_parse_json,
)

from benchlake.functions.json_text import (
    to_json_document,
    build_struct,
    parse_json_object,
    struct_ddl,
)
from benchlake.functions.text import int_or_zero, truncate_to_int
from benchlake.operators.frames import evaluate_once
from benchlake.session import materialize, run_concurrently
from benchlake.sources.config_files import (
    DEFAULT_KEYS,
    INSTANCE_LIMITS_PATH,
    INSTANCE_LIMIT_FIELDS,
    NUMERIC_DEFAULTS,
    disk_limits,
    instance_defaults,
    instance_limits,
    parse_json_entries,
)
from benchlake.sources.snapshots import publish, write_version

DEVICE_PREFIX = "/dev/disk/azure/scsi1/lun"

# Instance limits included in the run metadata.
RECORDED_LIMITS = (
    "max_data_disks",
    "uncached_iops",
    "uncached_bw_mbps",
    "uncached_burst_iops",
    "uncached_burst_bw_mbps",
)

HUGE_PAGE_BYTES = 2 * 1024**2
HUGE_PAGE_SHARE = 0.8


def _parse_disk_limits(config_files: DataFrame) -> DataFrame:
    return disk_limits(config_files).select(
        "size_key",
        try_parse_json("entry").alias("disk_limits"),
        col("tier").alias("disk_tier"),
        truncate_to_int(col("iops")).alias("disk_iops"),
        truncate_to_int(col("bw_mbps")).alias("disk_bw_mbps"),
    )


def _with_disk_limits(hosts: DataFrame, config_files: DataFrame) -> DataFrame:
    return hosts.join(
        _parse_disk_limits(config_files),
        expr("string(disk_size_gb) = size_key"),
        "left",
    )


def build_host_facts(hosts: DataFrame, config_files: DataFrame) -> DataFrame:
    """Enrich hosts with instance limits, kernel defaults and disk specs. Missing numeric defaults are set to 0."""
    instances = (
        instance_limits(config_files).drop("entry").withColumn("known_type", lit(True))
    )
    numeric_defaults = {key: int_or_zero(col(key)) for key in NUMERIC_DEFAULTS}
    return (
        _with_disk_limits(
            hosts.select("host_id", "instance_type", "disk_size_gb", "lun", "caching"),
            config_files,
        )
        .join(instances, "instance_type", "left")
        .join(
            instance_defaults(config_files).withColumns(numeric_defaults),
            "instance_type",
            "left",
        )
        .fillna({"known_type": False, **dict.fromkeys(NUMERIC_DEFAULTS, 0)})
        .withColumns(
            {
                "known_disk": isnotnull("size_key"),
                "device": concat(lit(DEVICE_PREFIX), "lun"),
            }
        )
    )


def build_facts_documents(facts: DataFrame) -> DataFrame:
    """Nest the facts into the instance and disk structs that host scripts expect."""
    specs = struct(
        "instance_type",
        *(col(name.lower()).alias(name) for name in INSTANCE_LIMIT_FIELDS),
    )
    return facts.select(
        "host_id",
        build_struct(
            specs=specs, default_kernel_device_parameters=struct(*DEFAULT_KEYS)
        ).alias("vm_instance_info"),
        expr(
            "struct(disk_size_gb AS size_gb, device, disk_limits AS limits, caching) AS vm_data_disk_specs"
        ),
    )


def _write_json(documents: DataFrame, table: str) -> None:
    write_version(documents, table, file_format="json", ignoreNullFields="false")


def write_host_facts(
    hosts: DataFrame, config_files: DataFrame, target: str
) -> DataFrame:
    """Write `documents` (one JSON line per host), publish `unknown_hosts`, and return the host facts."""
    facts = materialize(build_host_facts(hosts, config_files))
    lookup_status = facts.select(
        "host_id", "instance_type", "disk_size_gb", "known_type", "known_disk"
    )
    run_concurrently(
        hosts.sparkSession,
        lambda: _write_json(build_facts_documents(facts), f"{target}/documents"),
        lambda: publish(
            lookup_status.where("NOT known_type OR NOT known_disk"),
            f"{target}/unknown_hosts",
        ),
    )
    return facts


def build_run_metadata(hosts: DataFrame, config_files: DataFrame) -> DataFrame:
    """Build a JSON `document` of Postgres revision, limits and disk specs for each host of a known instance type."""
    entries = evaluate_once(
        parse_json_entries(config_files, INSTANCE_LIMITS_PATH, "instance_type"),
        listed=parse_json_object(
            col("entry"), struct_ddl(dict.fromkeys(RECORDED_LIMITS, "string"))
        ),
    )
    limit_columns = (
        int_or_zero(col(f"listed.{name}")).alias(name) for name in RECORDED_LIMITS
    )
    instances = entries.select("instance_type", *limit_columns)
    document = to_json_document(
        postgres=struct("revision", "repository"),
        host=build_struct(
            instance=build_struct(
                type=col("instance_type"), limits=struct(*RECORDED_LIMITS)
            ),
            disk=build_struct(
                size_gb=col("disk_size_gb"),
                caching=col("caching"),
                limits=col("disk_limits"),
            ),
        ),
    )
    matched_hosts = _with_disk_limits(hosts, config_files).join(
        instances, "instance_type"
    )
    return matched_hosts.select("host_id", *RECORDED_LIMITS, document.alias("document"))


def write_run_metadata(
    hosts: DataFrame, config_files: DataFrame, table: str
) -> DataFrame:
    """Write `host_id` and `metadata` as one JSON line per host, and return the documents."""
    documents = materialize(build_run_metadata(hosts, config_files))
    _write_json(
        documents.select("host_id", parse_json("document").alias("metadata")), table
    )
    return documents


def compute_host_capacity(hosts: DataFrame, config_files: DataFrame) -> DataFrame:
    """Compute each host's `huge_pages` (covering 80% of memory) and `workers` (leaving one CPU free)."""
    reserved_bytes = (col("memory_gib") * 1024**3 * HUGE_PAGE_SHARE).try_cast("bigint")
    instance_capacity = instance_limits(config_files).select(
        "instance_type",
        (floor(reserved_bytes / HUGE_PAGE_BYTES) + 1).alias("huge_pages"),
        (truncate_to_int(col("ncpu")) - 1).alias("workers"),
    )
    return hosts.join(instance_capacity, "instance_type", "left").selectExpr(
        "host_id", "huge_pages", "workers", "coalesce(workers >= 1, false) AS runnable"
    )
