"""Parameter sweeps over every valid combination of the setting values listed in an agenda.

An agenda is reduced to seven independent axes of distinct values: six common settings, and the scheduler
together with its options. Their Cartesian product has no duplicates or invalid combinations, so plans are
expanded row by row and are never shuffled, filtered or deduplicated.
"""

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from benchlake.functions.grids import grid_point, grid_position, grid_size
from benchlake.functions.json_text import build_struct, parse_json_object, struct_ddl
from benchlake.functions.settings import (
    DEFAULTS,
    KERNEL_COLUMNS,
    SCHEDULER_BY_OPTION,
    COMMON_SETTINGS,
    SCHEDULER,
    SCHEDULER_OPTIONS,
    LaunchOptions,
    is_valid_scheduler,
    kernel_column,
    play_variable_name,
    parse_setting,
)
from benchlake.operators.frames import (
    any_of,
    evaluate_once,
    repartition_across_cores,
    union_all,
)
from benchlake.operators.joins import salted_join
from benchlake.results.measures import SETUP_NATURAL_KEY, SETUP_KEY, with_setup_names
from benchlake.session import materialize
from benchlake.sources.snapshots import publish, publish_all

AGENDA_PATH_PATTERN = r"(?s)\Aagendas/(.*)\.json\z"
AXES = (*COMMON_SETTINGS, SCHEDULER)
SCHEDULER_SETTINGS = (SCHEDULER, *SCHEDULER_BY_OPTION)

# Hosts that match on these columns share the same sweep progress.
PROFILE_KEYS = ("agenda", *SETUP_NATURAL_KEY)

POSITIONS_PER_BLOCK = 10_000


def parse_agenda_lists(config_files: DataFrame) -> DataFrame:
    """Parse each agenda into a `readable` flag and `<setting>_listed` arrays of candidate values, keeping duplicates.

    Missing lists and unset or invalid values fall back to the setting's default.
    """

    def parse_candidate_values(name: str) -> Column:
        field_path = f"lists.{play_variable_name(name)}"
        values = expr(
            f"coalesce(if(startswith({field_path}, '['), from_json({field_path}, 'array<string>'), NULL), array(''))"
        )
        return transform(
            values,
            lambda value: coalesce(parse_setting(name, value), lit(DEFAULTS[name])),
        )

    lists = parse_json_object(
        col("body"),
        struct_ddl({play_variable_name(name): "string" for name in DEFAULTS}),
    )
    parsed = evaluate_once(
        config_files.where(col("path").rlike(AGENDA_PATH_PATTERN)), lists=lists
    )
    agendas = parsed.select(
        regexp_extract("path", AGENDA_PATH_PATTERN, 1).alias("agenda"),
        isnotnull("lists").alias("readable"),
        "lists",
    )
    return evaluate_once(
        agendas, **{f"{name}_listed": parse_candidate_values(name) for name in DEFAULTS}
    ).drop("lists")


def build_agenda_axes(lists: DataFrame) -> DataFrame:
    """Add the `AXES` as sorted arrays and the grid size as `planned`, dropping agendas with no valid combinations."""
    schedulers = transform(
        array_intersect(f"{SCHEDULER}_listed", lit(list(SCHEDULER_OPTIONS))),
        lambda name: build_struct(**{SCHEDULER: name}),
    )
    for option in SCHEDULER_BY_OPTION:
        schedulers = _expand_scheduler_option(schedulers, option)
    axes = {
        name: sort_array(array_distinct(f"{name}_listed")) for name in COMMON_SETTINGS
    }
    axes[SCHEDULER] = sort_array(schedulers)
    valid_agendas = lists.where(col("readable") & ~_has_empty_list())
    return (
        evaluate_once(valid_agendas, **axes)
        .withColumn("planned", grid_size(AXES))
        .where("planned > 0")
    )


def _has_empty_list() -> Column:
    return any_of(size(f"{name}_listed") == 0 for name in DEFAULTS)


def _expand_scheduler_option(schedulers: Column, option: str) -> Column:
    """Expand the scheduler that supports `option` into one entry per distinct value; other schedulers get null."""

    def build_variants(scheduler_config: Column) -> Column:
        supports_option = scheduler_config[SCHEDULER] == SCHEDULER_BY_OPTION[option]
        values = when(supports_option, array_distinct(f"{option}_listed")).otherwise(
            array(lit(None).cast("int"))
        )
        return transform(
            values, lambda value: scheduler_config.withField(option, value)
        )

    return flatten(transform(schedulers, build_variants))


def expand_grid(rows: DataFrame, positions: Column) -> DataFrame:
    """Explode `positions` into one row per grid `position` and add that combination's kernel columns."""
    point = grid_point(AXES, "position")
    values = {
        name: point[SCHEDULER][name] if name in SCHEDULER_SETTINGS else point[name]
        for name in DEFAULTS
    }
    exploded = rows.withColumn("position", explode(positions))
    return exploded.withColumns(
        {kernel_column(name): value for name, value in values.items()}
    )


def in_blocks(axes: DataFrame) -> DataFrame:
    """Split each agenda into blocks of positions (`first` to `last`) so that no task has to expand a whole grid."""
    block_starts = axes.withColumn(
        "first", expr(f"explode(sequence(1, planned, {POSITIONS_PER_BLOCK}))")
    )
    return block_starts.withColumn(
        "last", expr(f"least(planned, first + {POSITIONS_PER_BLOCK - 1})")
    )


def _block_position_range() -> Column:
    return expr("sequence(int(first), int(last))")


def build_settings_grid(config_files: DataFrame) -> DataFrame:
    """Return each agenda's distinct valid combinations; `copies` counts occurrences before deduplication."""
    blocks = in_blocks(build_agenda_axes(parse_agenda_lists(config_files)))
    positions = sequence("first", "last")
    # An option the scheduler doesn't support is null, so all of its listed values count as matches.
    copies_expr = " * ".join(
        f"bigint(size(filter({name}_listed, value -> coalesce(value = {kernel_column(name)}, true))))"
        for name in DEFAULTS
    )
    return expand_grid(repartition_across_cores(blocks), positions).select(
        "agenda", *KERNEL_COLUMNS, expr(copies_expr).alias("copies")
    )


def _expand_host_combinations(hosts: DataFrame, positions: Column) -> DataFrame:
    result_file = expr("host_name || '-' || position || '.json' AS result_file")
    return expand_grid(hosts, positions).select(
        "host_id", *KERNEL_COLUMNS, "position", result_file
    )


def sweep_plan(hosts: DataFrame, axes: DataFrame) -> DataFrame:
    """Return every combination in each host's agenda, with its sweep `position` and result file."""
    sweep_hosts = hosts.where("agenda IS NOT NULL").select(
        "host_id", "host_name", "agenda"
    )
    blocks = salted_join(
        sweep_hosts, in_blocks(axes), ["agenda"], spread_by=["host_id"]
    )
    return _expand_host_combinations(
        repartition_across_cores(blocks), _block_position_range()
    )


def to_planned_runs(
    plan: DataFrame, hosts: DataFrame, planned_at: datetime, options: LaunchOptions
) -> DataFrame:
    """Convert a sweep plan to rows for `planned_runs`, the history used to match result files. IDs are hashes."""
    planned_ts = lit(planned_at.astimezone(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    return plan.join(hosts.select("host_id", "formula_id"), "host_id").select(
        xxhash64("host_id", planned_ts, "position").alias("plan_id"),
        xxhash64("host_id", planned_ts).alias("sweep_id"),
        "host_id",
        planned_ts.alias("planned_at"),
        "position",
        "result_file",
        col("formula_id").alias("settings"),
        *options.columns(),
        *KERNEL_COLUMNS,
    )


def find_agenda_errors(hosts: DataFrame, lists: DataFrame) -> DataFrame:
    """Report missing or unparseable agendas, empty value lists, and combinations rejected for an invalid scheduler."""
    missing_agendas = (
        hosts.select("agenda").dropna().distinct().join(lists, "agenda", "left_anti")
    )
    problem = when(~col("readable"), "unreadable").when(_has_empty_list(), "empty_list")
    combination_count = math.prod(
        size(f"{name}_listed").cast("bigint") for name in DEFAULTS if name != SCHEDULER
    )
    rejected_schedulers = (
        lists.select(
            "agenda",
            explode(f"{SCHEDULER}_listed").alias("scheduler"),
            combination_count.alias("combinations"),
        )
        .where(~is_valid_scheduler(col("scheduler")))
        .groupBy("agenda", lit("refused").alias("problem"), "scheduler")
        .agg(F.sum("combinations").alias("combinations"))
    )
    invalid_agendas = lists.select("agenda", problem.alias("problem")).where(
        "problem IS NOT NULL"
    )
    return union_all(
        [
            rejected_schedulers,
            invalid_agendas,
            missing_agendas.withColumn("problem", lit("missing")),
        ]
    )


def write_sweep_plan(
    hosts: DataFrame, config_files: DataFrame, target: str
) -> DataFrame:
    """Publish the fleet's sweep as `plan` and agenda errors as `problems`, and return the plan."""
    lists = materialize(parse_agenda_lists(config_files))
    tables = {
        "plan": sweep_plan(hosts, build_agenda_axes(lists)),
        "problems": find_agenda_errors(hosts, lists),
    }
    plan, _ = publish_all(target, tables)
    return plan


def get_measured_settings(
    runs: DataFrame, vm_types: DataFrame, disk_types: DataFrame
) -> DataFrame:
    """Return the settings already run per instance_type, disk_size_gb and workload_id. May contain duplicates."""
    configurations = runs.select(*SETUP_KEY, *KERNEL_COLUMNS).distinct()
    return with_setup_names(configurations, vm_types, disk_types).select(
        *SETUP_NATURAL_KEY, *KERNEL_COLUMNS
    )


def compute_sweep_progress(
    hosts: DataFrame, axes: DataFrame, measured_settings: DataFrame
) -> DataFrame:
    """Return the axes and completed positions (`done`) per block for each host that has an agenda.

    Settings from stored runs are mapped to grid positions once per host profile.
    """
    sweep_hosts = hosts.where("agenda IS NOT NULL").select(
        "host_id", "host_name", *PROFILE_KEYS
    )
    profiles = (
        sweep_hosts.select(*PROFILE_KEYS)
        .distinct()
        .join(axes.select("agenda", *AXES), "agenda")
    )
    point = {name: col(kernel_column(name)) for name in COMMON_SETTINGS}
    point[SCHEDULER] = build_struct(
        **{name: col(kernel_column(name)) for name in SCHEDULER_SETTINGS}
    )
    block_start = expr(
        f"bigint(position - (position - 1) % {POSITIONS_PER_BLOCK}) AS first"
    )
    completed_positions = (
        measured_settings.join(profiles, list(SETUP_NATURAL_KEY))
        .withColumn("position", grid_position(point).cast("int"))
        .groupBy(*PROFILE_KEYS, block_start)
        .agg(collect_set("position").alias("done"))
    )
    blocks = salted_join(
        sweep_hosts,
        in_blocks(axes.select("agenda", "planned", *AXES)),
        ["agenda"],
        ["host_id"],
        "left",
    )
    return salted_join(
        blocks, completed_positions, [*PROFILE_KEYS, "first"], ["host_id"], "left"
    ).withColumn("done", expr("coalesce(done, array())"))


def write_remaining_plan(
    hosts: DataFrame, config_files: DataFrame, measured_settings: DataFrame, table: str
) -> DataFrame:
    """Publish each host's pending combinations, preserving their positions in the full sweep.

    Returns the `planned`, `done` and `pending` counts per host.
    """
    axes = materialize(build_agenda_axes(parse_agenda_lists(config_files)))
    progress = materialize(compute_sweep_progress(hosts, axes, measured_settings))
    pending_blocks = repartition_across_cores(
        progress.where("last - first >= size(done)")
    )
    publish(
        _expand_host_combinations(
            pending_blocks, array_except(_block_position_range(), "done")
        ),
        table,
    )
    counts = progress.groupBy("host_id").agg(
        expr("nvl(max(planned), 0) planned"), expr("sum(size(done)) done")
    )
    return counts.selectExpr("*", "planned - done AS pending")
