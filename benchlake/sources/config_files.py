"""Parsers for manually maintained config files, given as a DataFrame of (path, body).

These files aren't validated upstream, so parsing is permissive: malformed content becomes null or is dropped.
Each file is a single value in one row, which bounds the size of every window partitioned by `path` here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    last,
    length,
    map_entries,
    max_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring,
    when,
)

from benchlake.functions.json_text import json_number, parse_json_object, struct_ddl
from benchlake.functions.settings import DEFAULTS, kernel_column, parse_setting
from benchlake.functions.text import (
    csv_value,
    parse_integer,
    split_lines,
    split_outside_quotes,
    trim_blanks,
)
from benchlake.operators.frames import evaluate_once

INSTANCE_LIMITS_PATH = "limits/instance_limits.json"
INSTANCE_DEFAULTS_PATH = "limits/instance_defaults.ini"
DISK_LIMITS_PATH = "limits/disk_limits.json"
FORMULAS_PATH = "formula.csv"

# The fields of an entry in the instance limits file and the disk limits file, respectively.
INSTANCE_LIMIT_FIELDS = (
    "ncpu",
    "memory_GiB",
    "max_data_disks",
    "uncached_iops",
    "uncached_bw_mbps",
    "uncached_burst_iops",
    "uncached_burst_bw_mbps",
)
DISK_LIMIT_FIELDS = ("size_gib", "iops", "burst_iops", "bw_mbps", "burst_bw_mbps")

# The keys of a section in the kernel defaults file.
DEFAULT_KEYS = (
    "default_max_sectors_kb",
    "default_nr_requests",
    "default_read_ahead_kb",
    "default_queue_depth",
    "default_scheduler",
    "default_wbt_lat_usec",
)
NUMERIC_DEFAULTS = tuple(key for key in DEFAULT_KEYS if key != "default_scheduler")

# The fields of a line in a settings file, in order.
SETTINGS_FIELDS = (
    "vm_instance_type",
    "vm_cpus",
    "disk_size_gb",
    "vm_disk",
    "rotational",
    "max_sectors_kb",
    "queue_depth",
    "read_ahead_kb",
    "nr_requests",
    "wbt_lat_usec",
    "io_scheduler",
    "mqdeadline_fifo_batch",
    "mqdeadline_writes_starved",
    "bfq_low_latency",
)
NULL_MARKER = "NULL"


def _select_file(files: DataFrame, path: str) -> DataFrame:
    """Select the file's single row, coalesced to one partition so later aggregations and joins avoid a shuffle."""
    return files.where(col("path") == path).coalesce(1)


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode each file into one row per line, with path, line_no (1-based) and line."""
    lines = files.select(
        "path", posexplode(split_lines(col("body"))).alias("index", "line")
    )
    return lines.select("path", (col("index") + 1).alias("line_no"), "line")


def parse_json_entries(files: DataFrame, path: str, key_column: str) -> DataFrame:
    """Explode a file's JSON object into rows, with each key in `key_column` and its value as a string in `entry`.

    Duplicate keys keep the last value. Returns no rows if the file is missing or is not a JSON object.
    """
    key_value_pairs = map_entries(parse_json_object(col("body"), "map<string, string>"))
    entries = _select_file(files, path).select(
        posexplode(key_value_pairs).alias("index", "member")
    )
    return entries.groupBy(col("member.key").alias(key_column)).agg(
        max_by("member.value", "index").alias("entry")
    )


def _with_numeric_fields(entries: DataFrame, field_names: tuple[str, ...]) -> DataFrame:
    parsed = parse_json_object(
        col("entry"), struct_ddl(dict.fromkeys(field_names, "variant"))
    )
    numeric_columns = {
        name.lower(): json_number(col("_members")[name]) for name in field_names
    }
    return (
        evaluate_once(entries, _members=parsed)
        .withColumns(numeric_columns)
        .drop("_members")
    )


def instance_limits(files: DataFrame) -> DataFrame:
    """Return the raw `entry` and each limit as a double, per instance_type. Missing or non-numeric limits are null."""
    return _with_numeric_fields(
        parse_json_entries(files, INSTANCE_LIMITS_PATH, "instance_type"),
        INSTANCE_LIMIT_FIELDS,
    )


def disk_limits(files: DataFrame) -> DataFrame:
    """Return the raw `entry`, the `tier` and each limit as a double, per size_key (the size in GB as a string)."""
    disks = _with_numeric_fields(
        parse_json_entries(files, DISK_LIMITS_PATH, "size_key"), DISK_LIMIT_FIELDS
    )
    return disks.withColumn(
        "tier", parse_json_object(col("entry"), "struct<size: string>")["size"]
    )


def parse_ini_entries(files: DataFrame) -> DataFrame:
    """Parse INI files of `[section]` and `name=value` lines into one row per path, section and name.

    Duplicates keep the last `value` and `line_no`, and `entries` counts the occurrences. A line without `=` has a
    null value, and an entry before the first section has a null section. Lines starting with `#` or `;` are comments.
    """
    line = col("line")
    is_section_header = line.startswith("[") & line.endswith("]")
    section_name = when(is_section_header, substring(line, 2, length(line) - 2))
    key_value = split(line, "=", 2)
    return (
        explode_lines(files)
        .withColumn("line", trim_blanks(line))
        .where((line != "") & ~line.startswith("#") & ~line.startswith(";"))
        .withColumn(
            "section",
            last(section_name, ignorenulls=True).over(
                Window.partitionBy("path").orderBy("line_no")
            ),
        )
        .where(~is_section_header)
        .groupBy("path", "section", trim_blanks(get(key_value, 0)).alias("name"))
        .agg(
            max_by(trim_blanks(get(key_value, 1)), "line_no").alias("value"),
            F.max("line_no").alias("line_no"),
            count("*").alias("entries"),
        )
    )


def instance_defaults(files: DataFrame) -> DataFrame:
    """Return the six kernel defaults from each instance_type's INI section, as strings."""
    entries = parse_ini_entries(_select_file(files, INSTANCE_DEFAULTS_PATH)).where(
        "section IS NOT NULL"
    )
    pivot_columns = (
        F.max(when(col("name") == key, col("value"))).alias(key) for key in DEFAULT_KEYS
    )
    return entries.groupBy(col("section").alias("instance_type")).agg(*pivot_columns)


def parse_formulas(files: DataFrame) -> DataFrame:
    """Parse the formula dimension (formula_id, description), keeping the last record for each ID."""
    records = split_outside_quotes(regexp_replace("body", r"\r\n", "\n"), "\n")
    lines = _select_file(files, FORMULAS_PATH).select(
        posexplode(records).alias("index", "record")
    )
    tokenized = evaluate_once(lines, fields=split_outside_quotes(col("record"), ","))
    return (
        tokenized.select(
            "index",
            parse_integer(csv_value(get("fields", 0)), "bigint").alias("formula_id"),
            csv_value(get("fields", 1)).alias("description"),
        )
        .where("formula_id IS NOT NULL")
        .groupBy("formula_id")
        .agg(max_by("description", "index").alias("description"))
    )


def parse_settings_lines(files: DataFrame) -> DataFrame:
    """Parse the lines of each settings/<formula id>.csv into typed columns, skipping the header.

    `problem` holds the reason a line is invalid: blank, field_count or no_key.
    """

    def get_field(name: str) -> Column:
        text = get("fields", SETTINGS_FIELDS.index(name))
        return when(~text.isin("", NULL_MARKER), text)

    formula_id = parse_integer(
        regexp_extract("path", r"\Asettings/([0-9]+)\.csv\z", 1), "bigint"
    )
    lines = explode_lines(files.where(formula_id.isNotNull())).where("line_no > 1")
    rejection_reason = (
        when(trim_blanks(col("line")) == "", "blank")
        .when(size("fields") != len(SETTINGS_FIELDS), "field_count")
        .when(get_field("vm_disk").isNull(), "no_key")
    )
    return evaluate_once(lines, fields=split("line", ",")).select(
        "path",
        "line_no",
        "line",
        rejection_reason.alias("problem"),
        formula_id.alias("formula_id"),
        get_field("vm_disk").alias("vm_disk"),
        get_field("vm_instance_type").alias("vm_instance_type"),
        parse_integer(get_field("vm_cpus")).alias("vm_cpus"),
        parse_integer(get_field("disk_size_gb")).alias("disk_size_gb"),
        *(
            parse_setting(name, get_field(name)).alias(kernel_column(name))
            for name in DEFAULTS
        ),
    )
