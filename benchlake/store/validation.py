"""Validate landed results against the run table's constraints.

A landed result has `index_data`, a JSON object with the host attributes and settings of the measurement,
and `run_data`, the result document. A field counts as set if it is present and not JSON null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, to_json

from benchlake.functions.json_text import is_object, parse_json_object, struct_ddl
from benchlake.functions.settings import (
    INTEGER_SETTINGS,
    KERNEL_COLUMNS,
    SCHEDULER_BY_OPTION,
    SCHEDULER,
    is_valid_scheduler,
    kernel_column,
)
from benchlake.functions.text import parse_integer
from benchlake.operators.constraints import Rule, violations
from benchlake.operators.frames import evaluate_once
from benchlake.operators.joins import filter_unique_keys

TEXT_FIELDS = ("vm_instance_type", "disk_device", kernel_column(SCHEDULER))
INTEGER_FIELDS = (
    "settings",
    "workload_id",
    "disk_size_gb",
    "nr_hw_queues",
    *map(kernel_column, INTEGER_SETTINGS),
)
OPTIONAL_FIELDS = ("nr_hw_queues", *map(kernel_column, SCHEDULER_BY_OPTION))

# Run table columns populated from an accepted result, in addition to the result document.
RUN_COLUMNS = (
    "vm_id",
    "disk_id",
    "schedtool",
    "settings",
    "workload_id",
    "disk_device",
    "nr_hw_queues",
    *KERNEL_COLUMNS,
)

_INDEX_TYPE = struct_ddl(
    {"schedtool": "variant", **dict.fromkeys((*TEXT_FIELDS, *INTEGER_FIELDS), "string")}
)


def with_index(landed: DataFrame) -> DataFrame:
    """Add `index` (the fields of `index_data` as text, or null if it is not a JSON object) and `has_document`."""
    return evaluate_once(
        landed,
        index=parse_json_object(col("index_data"), _INDEX_TYPE),
        has_document=is_object(col("run_data")),
    )


def index_value(field: str) -> Column:
    """Return the typed value of an `index` field. Integers may be quoted, and invalid integers become null."""
    raw_value = col(f"index.{field}")
    return parse_integer(raw_value) if field in INTEGER_FIELDS else raw_value


def _build_rules() -> list[Rule]:
    scheduler = index_value(kernel_column(SCHEDULER))
    has_valid_scheduler = is_valid_scheduler(scheduler)
    rules = [
        Rule("not_json", "index_data", isnull("index")),
        Rule("not_json", "run_data", ~col("has_document")),
        Rule("scheduler_name", kernel_column(SCHEDULER), ~has_valid_scheduler),
    ]
    for field in (*TEXT_FIELDS, *INTEGER_FIELDS):
        if field not in OPTIONAL_FIELDS:
            rules.append(
                Rule(
                    "not_null",
                    field,
                    expr(f"index IS NOT NULL AND index.{field} IS NULL"),
                )
            )
        if field in INTEGER_FIELDS:
            rules.append(
                Rule(
                    "not_integer",
                    field,
                    isnotnull(f"index.{field}") & index_value(field).isNull(),
                )
            )
    for option, required_scheduler in SCHEDULER_BY_OPTION.items():
        field = kernel_column(option)
        is_set = isnotnull(f"index.{field}")
        rules.append(
            Rule("option_missing", field, (scheduler == required_scheduler) & ~is_set)
        )
        rules.append(
            Rule(
                "option_forbidden",
                field,
                has_valid_scheduler & (scheduler != required_scheduler) & is_set,
            )
        )
    return rules


def with_violations(landed: DataFrame) -> DataFrame:
    """Add the parsed `index` and a `violations` array with a (rule, field) entry for each violated constraint."""
    return evaluate_once(
        with_index(landed), violations=violations(_build_rules())
    ).drop("has_document")


def with_references(
    df: DataFrame, vm_types: DataFrame, disk_types: DataFrame, formulas: DataFrame
) -> DataFrame:
    """Look up `vm_id` and `disk_id` by instance type and disk size, and record any failed lookup in `unknown`.

    A VM or disk with a duplicate dimension key is treated as unknown, since the match would be ambiguous.
    """
    vm_lookup = filter_unique_keys(vm_types, "instance_type").selectExpr(
        "id AS vm_id", "instance_type"
    )
    disk_lookup = filter_unique_keys(disk_types, "size_gb").selectExpr(
        "id AS disk_id", "size_gb"
    )
    unknown = """CASE WHEN vm_id IS NULL THEN 'unknown_vm'
                      WHEN disk_id IS NULL THEN 'unknown_disk'
                      WHEN formula_id IS NULL THEN 'unknown_formula' END AS unknown"""
    return (
        df.join(vm_lookup, expr("vm_instance_type = instance_type"), "left")
        .join(disk_lookup, expr("disk_size_gb = size_gb"), "left")
        .join(formulas.select("formula_id"), expr("settings = formula_id"), "left")
        .selectExpr(*df.columns, "vm_id", "disk_id", unknown)
    )


def validate_results(
    landed: DataFrame, vm_types: DataFrame, disk_types: DataFrame, formulas: DataFrame
) -> DataFrame:
    """Add each result's rejection `reason` (null if valid), `violations` and `RUN_COLUMNS`."""
    typed = with_violations(landed).select(
        *landed.columns,
        "violations",
        to_json("index.schedtool").eqNullSafe("true").alias("schedtool"),
        *(index_value(field).alias(field) for field in (*TEXT_FIELDS, *INTEGER_FIELDS)),
    )
    rejection_reason = expr(
        """CASE WHEN array_contains(violations.rule, 'not_json') THEN 'bad_json'
                WHEN array_contains(violations.rule, 'not_integer') THEN 'bad_value'
                WHEN array_contains(violations.rule, 'not_null') THEN 'missing_value'
                WHEN unknown IS NOT NULL THEN unknown
                WHEN size(violations) > 0 THEN 'bad_scheduler' END"""
    )
    widened = typed.withColumns(
        {field: col(field).cast("bigint") for field in ("settings", "workload_id")}
    )
    enriched = with_references(widened, vm_types, disk_types, formulas)
    return enriched.select(
        *landed.columns, rejection_reason.alias("reason"), "violations", *RUN_COLUMNS
    )
