"""Result store jobs that run against a data folder. Any output goes to a new work folder in the shared folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from benchlake.functions.settings import KERNEL_COLUMNS, LaunchOptions
from benchlake.operators.constraints import split_by_violations
from benchlake.operators.joins import hot_key_join
from benchlake.plans.settings import write_keyed_plan
from benchlake.session import materialize, stage, new_work_folder
from benchlake.sources.config_files import DEFAULT_KEYS
from benchlake.sources.snapshots import publish, publish_all
from benchlake.sources.tables import (
    read_for_parsing,
    read_table,
    read_tables,
    resolve_table_location,
)
from benchlake.store import dimensions, ingest, inspection, landing, validation


def build_vm_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the VM dimension from the limits and defaults files, and return the accepted and rejected types."""
    candidates = dimensions.build_vm_candidates(
        read_table(spark, data_dir, "config_files")
    )
    stored = dimensions.replace_dimension(
        candidates, new_work_folder(spark, "store"), "vm_types"
    )
    return stored.select(
        "instance_type", "id", "accepted", *dimensions.VM_LIMITS, *DEFAULT_KEYS
    )


def build_disk_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the disk dimension from the limits file, and count the missing and non-positive limits per size."""
    candidates = dimensions.build_disk_candidates(
        read_table(spark, data_dir, "config_files")
    )
    stored = dimensions.replace_dimension(
        candidates, new_work_folder(spark, "store"), "disk_types"
    )
    violation_counts = (
        expr(
            f"coalesce(array_size(filter(violations, v -> v.rule = '{rule}')), 0) AS {name}"
        )
        for name, rule in {"missing": "not_null", "not_positive": "positive"}.items()
    )
    return stored.select(
        "size_key", "id", "accepted", *violation_counts, *dimensions.DISK_LIMITS
    )


def upsert_vm_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the VM dimension from the limits file, preserving the ids that runs reference."""
    merged = dimensions.merge_vm_limits(
        *read_tables(spark, data_dir, "vm_types", "config_files")
    )
    return publish(merged, new_work_folder(spark, "vm_types")).drop(*DEFAULT_KEYS)


def reconcile_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the VM and disk dimensions with the limits and defaults files, and return the mismatches."""
    return dimensions.find_limit_mismatches(
        *read_tables(spark, data_dir, "vm_types", "disk_types", "config_files")
    )


def new_result_store(spark: SparkSession, data_dir: str) -> ingest.ResultStore:
    """Create an empty result store that uses the data folder's dimensions."""
    folder = new_work_folder(spark, "store")
    lookups = read_tables(spark, data_dir, "vm_types", "disk_types", "config_files")
    return ingest.ResultStore(f"{folder}/runs", f"{folder}/quarantine", *lookups)


def ingest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed results into a run table, and return each result's stored values or rejection reason."""
    store = new_result_store(spark, data_dir)
    ingest.ingest_folder(
        spark, resolve_table_location(spark, data_dir, "run_staging"), store
    )
    return store.outcomes(spark).drop("landed_day")


def index_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match raw sweep result files to their plans and hosts, stage them for ingestion, and return the index."""
    tables = read_tables(spark, data_dir, "result_files", "planned_runs", "bench_hosts")
    return landing.land_sweep_files(
        *tables, new_work_folder(spark, "landing"), new_work_folder(spark, "indexed")
    )


def land_keyed_results(
    spark: SparkSession, data_dir: str, options: LaunchOptions = LaunchOptions()
) -> DataFrame:
    """Plan a keyed play, load its results into a run table, and return each file's values or rejection reason."""
    files, hosts, config_files = read_tables(
        spark, data_dir, "result_files", "bench_hosts", "config_files"
    )
    plan = write_keyed_plan(hosts, config_files, new_work_folder(spark, "keyed"))
    store = new_result_store(spark, data_dir)
    lookup = stage(landing.build_keyed_result_lookup(plan, hosts, options))
    landing.land_keyed_files(files, lookup, store)
    outcomes = store.outcomes(spark, "file_name").withColumnRenamed(
        "landing_id", "file_id"
    )
    run_columns = (
        "vm_id",
        "disk_id",
        "settings",
        "workload_id",
        "disk_device",
        *LaunchOptions._fields,
        *KERNEL_COLUMNS,
    )
    with_hosts = hot_key_join(
        outcomes,
        lookup.select("file_name", "host_id"),
        ["file_name"],
        ["file_id"],
        "left",
    )
    return with_hosts.select("file_id", "host_id", "reason", *run_columns)


def skipped_sweep_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the setting values that sweeps silently skip on each instance type."""
    return landing.find_skipped_settings(
        *read_tables(spark, data_dir, "planned_runs", "result_files", "bench_hosts")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed results into valid and invalid rows, and return one row per constraint violation."""
    landed = read_table(spark, data_dir, "run_staging").distinct()
    valid, invalid = split_by_violations(
        materialize(validation.with_violations(landed).drop("index"))
    )
    _, invalid = publish_all(
        new_work_folder(spark, "checked"), {"passing": valid, "failing": invalid}
    )
    return invalid.select("landing_id", inline("violations"))


def assign_run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to landed results in arrival order, continuing after the existing run ids."""
    return ingest.allocate_run_ids(*read_tables(spark, data_dir, "run_staging", "runs"))


def duplicate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate runs stored under different ids."""
    return inspection.find_duplicate_runs(read_for_parsing(spark, data_dir, "runs"))


def explode_result_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored result documents into a typed table with one row per job."""
    return inspection.parse_result_jobs(read_for_parsing(spark, data_dir, "runs"))


def result_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the stored result documents per tool version to detect schema drift."""
    return inspection.profile_json_fields(read_for_parsing(spark, data_dir, "runs"))
