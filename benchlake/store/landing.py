"""Convert raw result files from hosts into landed results, enriched with host attributes and run settings.

The files don't contain this metadata, so it is looked up in the plan by file name. Files from a *sweep* are named
after their position in the sweep, and files from a *keyed* play after the host and its formula.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from benchlake.functions.dates import to_utc_timestamp_ntz
from benchlake.functions.json_text import is_object, to_json_document
from benchlake.functions.settings import (
    DEFAULTS,
    KERNEL_COLUMNS,
    LaunchOptions,
    kernel_column,
)
from benchlake.operators.frames import any_of, union_all
from benchlake.operators.joins import hot_key_join
from benchlake.operators.ordered import with_preceding_max
from benchlake.plans.hosts import DEVICE_PREFIX
from benchlake.session import run_concurrently, stage
from benchlake.sources.files import exists, decode_url_path
from benchlake.sources.journals import Journal, get_distinct_unseen_rows
from benchlake.store.ingest import LANDING_SCHEMA, VIOLATIONS_TYPE, ResultStore
from benchlake.store.validation import RUN_COLUMNS

SWEEP, KEYED = "sweep", "keyed"
HOST_ATTRIBUTES = ("vm_instance_type", "disk_size_gb", "disk_device", "workload_id")
INDEX_FIELDS = (*HOST_ATTRIBUTES, "settings", *LaunchOptions._fields, *KERNEL_COLUMNS)

STAGED_SCHEMA = "file_id bigint, plan_id bigint, landed_day date"
QUARANTINE_SCHEMA = """file_id bigint, file_name string, landed_at timestamp_ntz, body string, status string,
    landed_day date"""


def read_result_files(
    spark: SparkSession, paths: str | list[str], play: str
) -> DataFrame:
    """Recursively read all `.json` files in `paths` into the `result_files` table schema.

    `file_id` is a hash of the file's path and modification time, so it is stable across reads but
    changes when a later sweep reuses the file name.
    """
    files = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json").text(
        paths, wholetext=True
    )
    modified_at = col("_metadata.file_modification_time")
    return files.select(
        xxhash64("_metadata.file_path", modified_at).alias("file_id"),
        lit(play).alias("play"),
        decode_url_path("_metadata.file_name").alias("file_name"),
        to_utc_timestamp_ntz(modified_at).alias("landed_at"),
        col("value").alias("body"),
    )


def _select_host_attributes(hosts: DataFrame, *extra_exprs: str) -> DataFrame:
    device = concat(lit(DEVICE_PREFIX), "lun").alias("disk_device")
    instance_type = col("instance_type").alias("vm_instance_type")
    return hosts.select(
        "host_id",
        instance_type,
        "disk_size_gb",
        device,
        "workload_id",
        *map(expr, extra_exprs),
    )


def _build_index_json() -> Column:
    return to_json_document(**{field: col(field) for field in INDEX_FIELDS}).alias(
        "index_data"
    )


def match_plans(files: DataFrame, planned_runs: DataFrame) -> DataFrame:
    """Match each distinct sweep file to the latest `plan_id` that assigned its name before it landed, or null.

    Later sweeps reuse file names, so this is an as-of join. Plans and files are unioned into one timeline per name and
    bucketed by week, which avoids joining a file to every plan with its name. Ties go to the highest `plan_id`.
    """
    arrivals = (
        files.where(col("play") == SWEEP)
        .selectExpr("file_id", "file_name", "landed_at AS at")
        .distinct()
    )
    plans = planned_runs.selectExpr(
        "result_file AS file_name",
        "planned_at AS at",
        "struct(planned_at, plan_id) plan",
    )
    events = union_all([arrivals, plans])
    week = expr("unix_date(date(at)) div 7")
    timeline = with_preceding_max(
        events, ["file_name"], ["at", "file_id"], week, "last", col("plan")
    )
    return timeline.where("file_id IS NOT NULL").select(
        "file_id", "file_name", "last.plan_id"
    )


def index_sweep_files(
    files: DataFrame, planned_runs: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Enrich each distinct sweep file with its plan settings and host attributes.

    `status` is `indexed` if both lookups match. Otherwise it is `unplanned` or `unknown_host`, and the unmatched
    columns are null.
    """
    matched = stage(match_plans(files, planned_runs))
    plans = planned_runs.withColumn("schedtool", coalesce("schedtool", lit(False)))
    with_plans = hot_key_join(matched, plans, ["plan_id"], ["file_id"], "left")
    with_hosts = hot_key_join(
        with_plans,
        _select_host_attributes(hosts, "true AS known"),
        ["host_id"],
        ["file_id"],
        "left",
    )
    status = "CASE WHEN plan_id IS NULL THEN 'unplanned' WHEN known THEN 'indexed' ELSE 'unknown_host' END AS status"
    return with_hosts.selectExpr(
        "file_id", "file_name", status, "plan_id", "host_id", *INDEX_FIELDS
    )


def land_sweep_files(
    files: DataFrame,
    planned_runs: DataFrame,
    hosts: DataFrame,
    landing_dir: str,
    target: str,
) -> DataFrame:
    """Append each indexed sweep file to `landing_dir` once, in the `run_staging` schema, and return the full index.

    The `staged` journal in `target` tracks these files even after they leave the landing folder. Unmatched files are
    quarantined in the `set_aside` journal in `target`. A later call stages them if their plan or host is available.
    """
    spark = files.sparkSession
    index = stage(index_sweep_files(files, planned_runs, hosts))
    staged_journal = Journal(f"{target}/staged", STAGED_SCHEMA, "landed_day")
    quarantine_journal = Journal(f"{target}/set_aside", QUARANTINE_SCHEMA, "landed_day")
    sweep_files = files.where(col("play") == SWEEP).selectExpr(
        "* EXCEPT (file_name)", "date(landed_at) AS landed_day"
    )

    def stage_indexed_files() -> None:
        indexed = sweep_files.select("file_id", "landed_day").join(
            index.where("status = 'indexed'"), "file_id"
        )
        new_files = stage(
            get_distinct_unseen_rows(indexed, ["file_id"], staged_journal)
        )
        # If a previous run stopped between the two writes below, its files are already in the landing folder.
        existing = spark.read.schema(LANDING_SCHEMA).parquet(
            *([landing_dir] if exists(spark, landing_dir) else [])
        )
        to_write = new_files.join(
            existing, expr("file_id = landing_id"), "left_anti"
        ).drop("landed_day")
        with_contents = sweep_files.join(to_write, "file_id").dropDuplicates(
            ["file_id"]
        )
        landed = with_contents.select(
            "file_id", "file_name", "landed_at", _build_index_json(), "body"
        )
        landed.toDF(*existing.columns).write.parquet(landing_dir, "append")
        staged_journal.append(new_files)

    def quarantine_unmatched_files() -> None:
        quarantine_journal.append(
            get_distinct_unseen_rows(
                sweep_files.join(index.where("status != 'indexed'"), "file_id"),
                ["file_id"],
                quarantine_journal,
            )
        )

    run_concurrently(spark, stage_indexed_files, quarantine_unmatched_files)
    return index


def find_skipped_settings(
    planned_runs: DataFrame, files: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Count `attempted` and `skipped` planned runs per instance type, setting and value.

    A run was attempted if it or a later run in its sweep produced a file. An attempted run with no file of its own
    was skipped. A high `skip_rate` indicates a value that the VM's device rejects. Unknown hosts are grouped under a
    null instance type.
    """
    completed = (
        match_plans(files, planned_runs)
        .where("plan_id IS NOT NULL")
        .selectExpr("plan_id", "true AS answered")
    )
    flagged_runs = stage(
        planned_runs.drop("result_file").join(completed.distinct(), "plan_id", "left")
    )
    max_positions = (
        flagged_runs.where("answered")
        .groupBy("sweep_id")
        .agg(F.max("position").alias("reached"))
    )
    attempted = hot_key_join(
        flagged_runs, max_positions, ["sweep_id"], ["plan_id"]
    ).where("answered OR position < reached")
    setting_columns = [
        col(kernel_column(name)).cast("string").alias(name) for name in DEFAULTS
    ]
    host_counts = (
        attempted.unpivot(["host_id", "answered"], setting_columns, "setting", "value")
        .where("value IS NOT NULL")
        .groupBy("host_id", "setting", "value")
        .agg(expr("count(*) AS runs"), expr("count_if(answered IS NULL) AS silent"))
    )
    return (
        host_counts.join(hosts, "host_id", "left")
        .groupBy("instance_type", "setting", "value")
        .agg(
            expr("sum(runs) AS attempted"),
            expr("sum(silent) AS skipped"),
            expr("sum(silent) / sum(runs) AS skip_rate"),
            expr("count_if(silent > 0) AS skipping_hosts"),
        )
    )


def build_keyed_result_lookup(
    plan: DataFrame, hosts: DataFrame, options: LaunchOptions
) -> DataFrame:
    """Map each `file_name` in a keyed plan to its host, host attributes and plan settings.

    Duplicate file names resolve to the lowest `host_id`.
    """
    row_number = expr("row_number() OVER (PARTITION BY result_file ORDER BY host_id)")
    deduplicated = (
        plan.where("result_file IS NOT NULL")
        .withColumn("place", row_number)
        .where("place = 1")
    )
    indexed = deduplicated.join(
        _select_host_attributes(hosts, "formula_id AS settings"), "host_id"
    ).select("*", *options.columns())
    return indexed.selectExpr(
        "result_file AS file_name", "host_id", "valid", *INDEX_FIELDS
    )


def _validate_keyed_results(
    names: DataFrame, store: ResultStore, landed: DataFrame
) -> DataFrame:
    rejection_reason = (
        when(isnull("host_id"), "unplanned")
        .when(~is_object(col("run_data")), "bad_json")
        .when(any_of(map(isnull, HOST_ATTRIBUTES)), "missing_value")
        .otherwise(coalesce("unknown", when(~col("valid"), "bad_scheduler")))
    )
    return store.with_references(
        hot_key_join(landed, names, ["file_name"], ["landing_id"], "left")
    ).select(
        *landed.columns,
        when(isnotnull("host_id"), _build_index_json()).alias("index_data"),
        rejection_reason.alias("reason"),
        array().cast(VIOLATIONS_TYPE).alias("violations"),
        *RUN_COLUMNS,
    )


def land_keyed_files(files: DataFrame, names: DataFrame, store: ResultStore) -> None:
    """Store each keyed file as a run with its settings from `build_keyed_result_lookup`, or quarantine it.

    The load is idempotent: `file_id` is used as `landing_id`, so each file is stored only once.
    """
    keyed_files = files.where(col("play") == KEYED)
    landed = keyed_files.selectExpr(
        "file_id AS landing_id", "file_name", "landed_at", "body AS run_data"
    )
    store.add(landed, partial(_validate_keyed_results, names, store))
