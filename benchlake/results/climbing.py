"""Hill-climbing analysis: check whether tuning one setting at a time finds a setup's best configuration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, lit

from benchlake.functions.json_text import build_struct
from benchlake.functions.settings import (
    SCHEDULER_BY_OPTION,
    COMMON_SETTINGS,
    SCHEDULER,
    kernel_column,
)
from benchlake.operators.joins import hot_key_join, with_group_totals
from benchlake.results.effects import config_key_excluding
from benchlake.results.measures import (
    SETUP_KEY,
    compute_configuration_speeds,
    get_measured_runs,
)
from benchlake.session import materialize, stage_and_count

# Each tuning step changes one group: a single common setting, or the scheduler together with its options.
SETTING_GROUPS = (
    *([kernel_column(name)] for name in COMMON_SETTINGS),
    [*map(kernel_column, (SCHEDULER, *SCHEDULER_BY_OPTION))],
)


def hill_climb(runs: DataFrame) -> DataFrame:
    """Find the local optimum reached from each measured configuration, and whether it is the setup's global optimum.

    A configuration is identified by its first run ID. Each step moves to the fastest configuration that differs
    in one setting group, provided it is strictly faster. Paths are resolved by pointer jumping: each iteration
    extends a path with the known path from its end node, so n moves take about log2(n) iterations.
    """
    speeds = compute_configuration_speeds(get_measured_runs(runs))
    nodes = materialize(
        speeds.withColumnsRenamed({"first_run_id": "start_id", "mean_bw": "start_bw"})
    )
    paths, unfinished_count = stage_and_count(
        _find_best_neighbours(nodes), "NOT finished"
    )
    while unfinished_count:
        paths, unfinished_count = stage_and_count(_jump_pointers(paths), "NOT finished")
    return with_group_totals(
        paths, SETUP_KEY, ["start_id"], best_bw=F.max("start_bw")
    ).selectExpr(
        "start_id",
        "end_id",
        "moves",
        "start_bw",
        "end_bw",
        "end_bw >= best_bw AS reaches_best",
    )


def _find_best_neighbours(nodes: DataFrame) -> DataFrame:
    """Find each node's best neighbour. Only the fastest node on each axis qualifies, avoiding a pairwise self-join."""
    axis_keys = [
        build_struct(knob=lit(index), line=config_key_excluding(columns))
        for index, columns in enumerate(SETTING_GROUPS)
    ]
    axis_nodes = nodes.select(
        *SETUP_KEY, "start_id", "start_bw", inline(array(*axis_keys))
    )
    best_per_axis = (
        axis_nodes.groupBy("knob", "line")
        .agg(
            expr("max(struct(start_bw AS bw, -start_id AS minus_id)) AS leader"),
            count("*").alias("members"),
        )
        .where("members > 1")
    )
    return (
        hot_key_join(
            axis_nodes,
            best_per_axis,
            ["knob", "line"],
            spread_by=["start_id"],
            how="left",
        )
        .groupBy(*SETUP_KEY, "start_id", "start_bw")
        .agg(expr("max(if(leader.bw > start_bw, leader, NULL)) AS next"))
        .selectExpr(
            *SETUP_KEY,
            "start_id",
            "start_bw",
            "coalesce(-next.minus_id, start_id) AS end_id",
            "coalesce(next.bw, start_bw) AS end_bw",
            "int(next IS NOT NULL) AS moves",
            "next IS NULL AS finished",
        )
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Extend unfinished paths by one pointer jump. Many paths end at the same optimum, making it a hot join key."""
    successor_paths = paths.selectExpr(
        "start_id AS end_id", "struct(end_id, end_bw, moves, finished) AS onward"
    )
    extended_paths = hot_key_join(
        paths.where("NOT finished"), successor_paths, ["end_id"], spread_by=["start_id"]
    ).selectExpr(
        *SETUP_KEY,
        "start_id",
        "start_bw",
        "onward.end_id",
        "onward.end_bw",
        "moves + onward.moves AS moves",
        "onward.finished",
    )
    return paths.where("finished").unionByName(extended_paths)
