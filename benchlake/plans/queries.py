"""Planning jobs that run against a data directory. Any output goes to a new work folder in the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from benchlake.functions.settings import kernel_column
from benchlake.plans import footprints, hosts, job_files, settings, sweeps
from benchlake.session import new_work_folder
from benchlake.sources.config_files import DEFAULT_KEYS, parse_ini_entries
from benchlake.sources.tables import read_for_parsing, read_table, read_tables


def _read_inventory(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_for_parsing(spark, data_dir, "bench_hosts"),
        read_table(spark, data_dir, "config_files"),
    ]


def parse_sectioned_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the defaults and workload files into a long-format table of sections, names and values."""
    files = read_table(spark, data_dir, "config_files")
    return parse_ini_entries(
        files.where(files.path.endswith(".ini") | files.path.endswith(".j2"))
    )


def settings_csv_to_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the settings files as lookup documents keyed by instance type and disk size, and return the entries."""
    return settings.write_lookup_documents(
        read_table(spark, data_dir, "config_files"), new_work_folder(spark, "lookup")
    )


def keyed_settings_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each host's settings from its formula's settings file, falling back to play variables, then defaults."""
    return settings.write_keyed_plan(
        *_read_inventory(spark, data_dir), new_work_folder(spark, "keyed")
    ).drop("result_file")


def device_setting_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each valid host plan into device attribute writes, in the order the kernel requires."""
    return settings.build_setting_steps(
        settings.build_keyed_plan(*_read_inventory(spark, data_dir)).where("valid")
    )


def calculated_settings_plan(
    spark: SparkSession, data_dir: str, formula_id: int = 19
) -> DataFrame:
    """Plan each host's settings from the output of its settings script."""
    inventory = read_for_parsing(spark, data_dir, "bench_hosts")
    return settings.write_calculated_plan(
        inventory, formula_id, new_work_folder(spark, "calculated")
    )


def apply_settings_formula(
    spark: SparkSession,
    data_dir: str,
    formula: settings.Formula = settings.queues_by_iops,
) -> DataFrame:
    """Compute each host's settings by applying a formula to its instance and disk limits."""
    plan = settings.build_formula_plan(
        *read_tables(spark, data_dir, "bench_hosts", "vm_types", "disk_types"), formula
    )
    output_settings = (
        "queue_depth",
        "nr_requests",
        "read_ahead_kb",
        "max_sectors_kb",
        "wbt_lat_usec",
    )
    return plan.select("host_id", "matched", *map(kernel_column, output_settings))


def valid_settings_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct valid setting combinations for each agenda."""
    return sweeps.build_settings_grid(read_table(spark, data_dir, "config_files"))


def sweep_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the fleet's sweep: every combination in each host's agenda, with its result file."""
    return sweeps.write_sweep_plan(
        *_read_inventory(spark, data_dir), new_work_folder(spark, "sweep")
    )


def sweep_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the remaining runs of an interrupted sweep and return done and pending counts per host."""
    measured_settings = sweeps.get_measured_settings(
        *read_tables(spark, data_dir, "runs", "vm_types", "disk_types")
    )
    return sweeps.write_remaining_plan(
        *_read_inventory(spark, data_dir),
        measured_settings,
        new_work_folder(spark, "remaining")
    )


def render_job_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each host's job file from its workload template."""
    rendered = job_files.write_job_files(
        *_read_inventory(spark, data_dir), new_work_folder(spark, "jobs")
    )
    return rendered.select("host_id", "status", "job_text")


def workload_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the process count, runtime and disk usage of each host's workload, and whether it fits on disk."""
    return footprints.workload_footprints(*_read_inventory(spark, data_dir))


def host_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each host's facts document and return its instance limits, kernel defaults and disk specs."""
    facts = hosts.write_host_facts(
        *_read_inventory(spark, data_dir), new_work_folder(spark, "facts")
    )
    instance_columns = (
        "known_type",
        "ncpu",
        "memory_gib",
        "uncached_iops",
        *DEFAULT_KEYS,
    )
    return facts.select(
        "host_id",
        *instance_columns,
        "disk_tier",
        "disk_iops",
        "disk_bw_mbps",
        "device",
        "caching"
    )


def run_metadata_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each host's run metadata document: database revision, instance limits and disk specs."""
    return hosts.write_run_metadata(
        *_read_inventory(spark, data_dir), new_work_folder(spark, "metadata")
    )


def host_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of huge pages and benchmark workers for each host."""
    return hosts.compute_host_capacity(*_read_inventory(spark, data_dir))
