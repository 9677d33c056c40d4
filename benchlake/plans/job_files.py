"""Render benchmark job files from workload templates with `{{ placeholders }}`.

Each template is parsed once, so the only per-host work is substituting the worker count.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    expr,
    lit,
    regexp_extract_all,
    split,
    transform,
    when,
)

from benchlake.functions.text import trim_blanks, truncate_to_int
from benchlake.operators.frames import union_all
from benchlake.sources.config_files import instance_limits
from benchlake.sources.snapshots import publish_all

# Data file placeholders have the same value on every host; the worker count is resolved per host.
DATA_FILES = {
    "fio_write_job1_data_filename": "write_job1_data",
    "fio_write_job2_data_filename": "write_job2_data",
    "fio_read_job3_data_filename": "read_job3_data",
    "fio_read_job4_data_filename": "read_job4_data",
}
WORKERS_PLACEHOLDER = "fio_ncpu|int - 1"

PLACEHOLDER_PATTERN = r"(?s)\{\{(.*?)\}\}"


def template_path() -> Column:
    """Return a host's workload template path, or null if its workload ID or size is null."""
    return expr("'workloads/' || workload_id || '_' || workload_size || '.j2'")


def placeholder_pattern(name: str) -> str:
    """Return a regex matching the placeholder `name`, allowing spaces and tabs inside the braces."""
    return rf"\{{\{{[ \t]*{re.escape(name)}[ \t]*\}}\}}"


def parse_workload_templates(
    config_files: DataFrame, variables: Mapping[str, str] = DATA_FILES
) -> DataFrame:
    """Substitute `variables` into each template and split it into `pieces` on the worker count placeholder.

    Returns one row per template `path`, with any unresolved placeholders listed in `unknown`.
    """
    placeholder_names = transform(
        regexp_extract_all("body", lit(PLACEHOLDER_PATTERN)), trim_blanks
    )
    text = col("body")
    for name, value in variables.items():
        text = array_join(split(text, placeholder_pattern(name)), value)
    return config_files.where(col("path").startswith("workloads/")).select(
        "path",
        split(text, placeholder_pattern(WORKERS_PLACEHOLDER)).alias("pieces"),
        array_except(placeholder_names, lit([*variables, WORKERS_PLACEHOLDER])).alias(
            "unknown"
        ),
    )


def render_jobs(
    hosts: DataFrame, config_files: DataFrame, variables: Mapping[str, str] = DATA_FILES
) -> DataFrame:
    """Render each host's `job_text`. On failure it is null and `status` is no_template, unresolved or no_workers."""
    cpu_counts = instance_limits(config_files).select(
        "instance_type", truncate_to_int(col("ncpu")).alias("ncpu")
    )
    status = expr("""CASE WHEN pieces IS NULL THEN 'no_template'
                WHEN size(unknown) > 0 OR size(pieces) > 1 AND ncpu IS NULL THEN 'unresolved'
                WHEN size(pieces) > 1 AND ncpu < 2 THEN 'no_workers'
                ELSE 'ok' END""")
    job_text = when(
        status == "ok", expr("array_join(pieces, coalesce(string(ncpu - 1), ''))")
    )
    return (
        hosts.withColumn("path", template_path())
        .join(parse_workload_templates(config_files, variables), "path", "left")
        .join(cpu_counts, "instance_type", "left")
        .select(
            "host_id",
            "host_name",
            status.alias("status"),
            job_text.alias("job_text"),
            "path",
            "unknown",
        )
    )


def write_job_files(
    hosts: DataFrame, config_files: DataFrame, target: str
) -> DataFrame:
    """Publish rendered `jobs` (sorted for lookups by host) and failures as `problems`, and return their union."""
    rendered = render_jobs(hosts, config_files)
    tables = {
        "jobs": rendered.where("status = 'ok'")
        .drop("unknown")
        .sortWithinPartitions("host_id"),
        "problems": rendered.where("status != 'ok'").drop("job_text"),
    }
    return union_all(publish_all(target, tables))
