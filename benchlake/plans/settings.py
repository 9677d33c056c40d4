"""Resolve each host's device settings from a settings file, a script or a formula."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
)

from benchlake.functions.json_text import build_struct, parse_json_object, struct_ddl
from benchlake.functions.settings import (
    DEFAULTS,
    KERNEL_COLUMNS,
    SCHEDULER,
    TUNABLE_SETTINGS,
    is_valid_scheduler,
    kernel_column,
    play_variable_name,
    parse_setting,
    resolve_setting_layers,
)
from benchlake.operators.frames import count_true, evaluate_once, union_all
from benchlake.operators.joins import filter_unique_keys
from benchlake.session import run_concurrently
from benchlake.sources.config_files import NULL_MARKER, parse_settings_lines
from benchlake.sources.snapshots import publish, publish_all, write_version

LOOKUP_VALUE_COLUMNS = ("vm_instance_type", "vm_cpus", "disk_size_gb", *KERNEL_COLUMNS)

# Fixed settings applied in addition to those calculated by the script.
SCRIPT_FIXED_SETTINGS = {SCHEDULER: "mq-deadline", "rotational": 0}

# The sysfs attribute under /sys/block/<device> for each setting, in write order. The scheduler must be set
# before its options, and before nr_requests, whose upper limit depends on it.
DEVICE_ATTRIBUTES = {
    "wbt_lat_usec": "queue/wbt_lat_usec",
    "io_scheduler": "queue/scheduler",
    "mqdeadline_fifo_batch": "queue/iosched/fifo_batch",
    "mqdeadline_writes_starved": "queue/iosched/writes_starved",
    "bfq_low_latency": "queue/iosched/low_latency",
    "nr_requests": "queue/nr_requests",
    "rotational": "queue/rotational",
    "max_sectors_kb": "queue/max_sectors_kb",
    "read_ahead_kb": "queue/read_ahead_kb",
    "queue_depth": "device/queue_depth",
}

# A formula takes hosts joined to the VM and disk dimensions and returns column expressions by setting name.
Formula = Callable[[DataFrame], Mapping[str, Column]]


def build_settings_lookup(lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by formula_id and vm_disk, keeping the last. The `lines` column is the count per key."""
    last_values = max_by(struct(*LOOKUP_VALUE_COLUMNS), struct("line_no", "path"))
    return (
        lines.where("problem IS NULL")
        .groupBy("formula_id", "vm_disk")
        .agg(count("*").alias("lines"), last_values.alias("last"))
        .select("formula_id", "vm_disk", "lines", "last.*")
    )


def write_lookup_documents(config_files: DataFrame, target: str) -> DataFrame:
    """Write one JSON object per formula, keyed by vm_disk, and a report of skipped and overridden lines.

    Each object's size is bounded by its settings file. Returns the lookup table.
    """
    lines = parse_settings_lines(config_files)
    lookup = build_settings_lookup(lines)
    settings_map = map_from_entries(
        sort_array(collect_list(struct("vm_disk", struct(*LOOKUP_VALUE_COLUMNS))))
    )
    documents = lookup.groupBy("formula_id").agg(
        to_json(settings_map).alias("document")
    )
    is_overridden = "problem IS NULL AND line_no < max(line_no) OVER (PARTITION BY path, vm_disk, problem)"
    problems = lines.selectExpr(
        "path",
        "line_no",
        "line",
        f"if({is_overridden}, 'repeated_key', problem) AS problem",
    )
    run_concurrently(
        config_files.sparkSession,
        lambda: write_version(
            documents,
            f"{target}/documents",
            file_format="text",
            partition_by=["formula_id"],
        ),
        lambda: publish(problems.where("problem IS NOT NULL"), f"{target}/problems"),
    )
    return lookup


def build_keyed_plan(hosts: DataFrame, config_files: DataFrame) -> DataFrame:
    """Resolve each host's settings from its formula's settings file, falling back to play variables, then defaults.

    The lookup key is `settings_key` (instance type and disk size), and `found` flags a match. A plan is
    `valid` if its scheduler is supported. The host writes its result to `result_file`.
    """
    formula_lines = parse_settings_lines(config_files).where(
        "path = concat('settings/', formula_id, '.csv')"
    )
    lookup = build_settings_lookup(formula_lines).select(
        "formula_id",
        col("vm_disk").alias("settings_key"),
        struct(*KERNEL_COLUMNS).alias("line"),
    )
    play_vars = parse_json_object(
        col("play_vars"),
        struct_ddl({play_variable_name(name): "string" for name in DEFAULTS}),
    )
    keyed_hosts = evaluate_once(
        hosts, play=play_vars, settings_key=expr("instance_type || '_' || disk_size_gb")
    )
    settings = resolve_setting_layers(
        {name: col(f"line.{kernel_column(name)}") for name in DEFAULTS},
        {
            name: parse_setting(
                name, expr(f"nullif(play.{play_variable_name(name)}, '{NULL_MARKER}')")
            )
            for name in DEFAULTS
        },
    )
    return keyed_hosts.join(lookup, ["formula_id", "settings_key"], "left").select(
        "host_id",
        "settings_key",
        isnotnull("line").alias("found"),
        is_valid_scheduler(settings[kernel_column(SCHEDULER)]).alias("valid"),
        *(value.alias(column) for column, value in settings.items()),
        expr("host_name || '-' || formula_id || '.json' AS result_file"),
    )


def write_keyed_plan(
    hosts: DataFrame, config_files: DataFrame, target: str
) -> DataFrame:
    """Publish valid plans as `plans` and the rest as `invalid_plans`, and return their union."""
    plans = build_keyed_plan(hosts, config_files)
    return union_all(
        publish_all(
            target,
            {"plans": plans.where("valid"), "invalid_plans": plans.where("NOT valid")},
        )
    )


def build_calculated_plan(hosts: DataFrame, formula_id: int) -> DataFrame:
    """Build a plan from the settings script's JSON output for each host that ran it.

    If the output is not a JSON object, `ok` is false and the settings are null.
    """
    parsed_output = parse_json_object(
        col("calc_stdout"), struct_ddl(dict.fromkeys(TUNABLE_SETTINGS, "string"))
    )
    script_settings = {
        name: parse_setting(name, col(f"printed.{name}")) for name in TUNABLE_SETTINGS
    }
    settings = resolve_setting_layers(
        script_settings,
        {name: lit(value) for name, value in SCRIPT_FIXED_SETTINGS.items()},
    )
    is_parsed = isnotnull("printed")
    return evaluate_once(
        hosts.where("calc_stdout IS NOT NULL"), printed=parsed_output
    ).select(
        "host_id",
        is_parsed.alias("ok"),
        when(
            is_parsed,
            count_true(value.isNotNull() for value in script_settings.values()),
        ).alias("from_script"),
        concat("host_name", lit(f"-{formula_id}.json")).alias("result_file"),
        *(when(is_parsed, value).alias(column) for column, value in settings.items()),
        "calc_stdout",
    )


def write_calculated_plan(hosts: DataFrame, formula_id: int, target: str) -> DataFrame:
    """Publish `plans` and `unreadable` (parse failures with their raw script output), and return their union."""
    plans = build_calculated_plan(hosts, formula_id)
    tables = {
        "plans": plans.where("ok").drop("calc_stdout"),
        "unreadable": plans.where("NOT ok"),
    }
    return union_all(publish_all(target, tables)).drop("calc_stdout")


def build_formula_plan(
    hosts: DataFrame, vm_types: DataFrame, disk_types: DataFrame, formula: Formula
) -> DataFrame:
    """Compute each host's tunable settings with `formula`, using defaults for omitted or null values.

    The formula applies only to hosts `matched` to exactly one VM type and one disk type.
    """
    vm_dim = filter_unique_keys(vm_types, "instance_type").withColumnRenamed(
        "id", "vm_id"
    )
    disk_dim = filter_unique_keys(disk_types, "size_gb").withColumnsRenamed(
        {"id": "disk_id", "size_gb": "disk_size_gb"}
    )
    facts = hosts.join(vm_dim, "instance_type", "left").join(
        disk_dim, "disk_size_gb", "left"
    )
    overrides = formula(facts)
    unsupported_settings = set(overrides) - set(TUNABLE_SETTINGS)
    if unsupported_settings:
        raise ValueError(f"a formula cannot set {sorted(unsupported_settings)}")
    is_matched = expr("vm_id IS NOT NULL AND disk_id IS NOT NULL")
    settings = resolve_setting_layers(
        {name: when(is_matched, value.cast("int")) for name, value in overrides.items()}
    )
    columns = map(kernel_column, TUNABLE_SETTINGS)
    return facts.select(
        "host_id",
        is_matched.alias("matched"),
        *(settings[column].alias(column) for column in columns),
    )


def build_setting_steps(
    plans: DataFrame, key_columns: Sequence[str] = ("host_id",)
) -> DataFrame:
    """Explode each plan into ordered sysfs writes: a 1-based `step`, the device `attribute` and its `value`."""
    writes = (
        build_struct(
            attribute=lit(attribute), value=col(kernel_column(name)).cast("string")
        )
        for name, attribute in DEVICE_ATTRIBUTES.items()
    )
    non_null_writes = F.filter(array(*writes), lambda write: write.value.isNotNull())
    return plans.select(*key_columns, posexplode(non_null_writes)).selectExpr(
        *key_columns, "pos + 1 AS step", "col.*"
    )


def queues_by_iops(facts: DataFrame) -> dict[str, Column]:
    """Allocate one queue slot per 100 usable IOPS, and scale read-ahead by CPU count on disks of 1 TB or more."""
    queue_depth = greatest(
        floor(least(facts.max_iops, facts.provisioned_iops) / 100), lit(1)
    )
    return {
        "queue_depth": queue_depth,
        "nr_requests": queue_depth * 2,
        "read_ahead_kb": when(facts.disk_size_gb >= 1024, facts.ncpu * 64),
    }
