"""Estimate one slowdown per revision, even when revisions were timed on different tests.

Log time is fitted by least squares as a two-way fixed effects model: revision effect plus test effect.
After the initial aggregation, all work uses cells: one row per revision and test, regardless of sample count.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, ln, when

from benchlake.operators.joins import salted_join, with_group_totals
from benchlake.session import release, stage, stage_and_observe
from benchlake.timings.summaries import BASELINE, TEST_KEY

# Convergence threshold for the revisions' mean residuals, in log time.
TOLERANCE = 1e-9

# In exact arithmetic, the fit would converge in at most one iteration per revision.
MAX_STEPS_PER_REVISION = 10


def fit_revision_slowdowns(
    query_times: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Estimate each revision's `slowdown` against the baseline, or null if no chain of shared tests connects them."""
    cells = stage(
        query_times.where("micros > 0 AND micros < double('inf')")
        .groupBy("revision", *TEST_KEY)
        .agg(F.count("*").alias("points"), avg(ln("micros")).alias("value"))
    )
    effects_df = _fit_effects(_find_connected_cells(cells, baseline), baseline)
    return (
        cells.groupBy("revision")
        .agg(F.sum("points").alias("points"))
        .join(effects_df, "revision", "left")
        .select("revision", "points", exp("effect").alias("slowdown"))
    )


def _find_connected_cells(cells: DataFrame, baseline: str) -> DataFrame:
    """Return the cells of revisions connected to the baseline by shared tests, using breadth-first search.

    Each iteration expands from the newly visited revisions and retains only the cells of unvisited ones.
    """
    marked_df = cells.select(
        "revision", *TEST_KEY, (col("revision") == baseline).alias("reached")
    )
    while True:
        frontier_df = marked_df.where("reached").select("revision").distinct()
        frontier_tests_df = (
            marked_df.join(frontier_df, "revision", "left_semi")
            .selectExpr(*TEST_KEY, "true AS reached")
            .distinct()
        )
        unvisited_df = marked_df.join(frontier_df, "revision", "left_anti").drop(
            "reached"
        )
        previous_df = marked_df
        expanded_df = salted_join(
            unvisited_df, frontier_tests_df, TEST_KEY, ["revision"], "left"
        )
        marked_df, metrics = stage_and_observe(
            expanded_df, reached=F.count("reached"), cells=F.count("*")
        )
        release(previous_df)
        if metrics["reached"] in (0, metrics["cells"]):
            return cells.join(
                marked_df.where("reached IS NULL").select("revision"),
                "revision",
                "left_anti",
            )


def _sum_residuals(
    cells: DataFrame, baseline: str, *passthrough_columns: str
) -> DataFrame:
    """Return each revision's total `points` and `excess`, the weighted sum of its residuals from the test means.

    The baseline's `excess` is set to 0, which fixes its effect at 0.
    """
    test_mean = expr("sum(points * value) / sum(points)")
    residual_sum = when(
        col("revision") != baseline, expr("sum(points * (value - test_mean))")
    ).otherwise(0.0)
    return (
        with_group_totals(cells, TEST_KEY, ["revision"], test_mean=test_mean)
        .groupBy("revision", *passthrough_columns)
        .agg(F.sum("points").alias("points"), residual_sum.alias("excess"))
    )


def _fit_effects(cells: DataFrame, baseline: str) -> DataFrame:
    """Solve the normal equations for the revision effects by preconditioned conjugate gradients.

    Subtracting each test's mean eliminates the test effects, and `_sum_residuals` computes the reduced system's
    matrix-vector product. Vectors are DataFrames; each iteration returns only a few aggregates to the driver.
    """
    state_df = _sum_residuals(cells, baseline).selectExpr(
        "revision", "0D AS effect", "excess AS residual", "excess / points AS direction"
    )
    previous_df = state_df
    for iteration in count():
        direction_df = cells.join(state_df, "revision").withColumn(
            "value", col("direction")
        )
        state_df, metrics = stage_and_observe(
            _sum_residuals(direction_df, baseline, "effect", "residual", "direction"),
            error=expr("sum(residual * residual / points)"),
            curvature=expr("sum(direction * excess)"),
            overlap=expr("sum(residual * excess / points)"),
            pull=expr("sum(excess * excess / points)"),
            points=F.sum("points"),
            revisions=F.count("*"),
        )
        release(previous_df)
        previous_df, error = state_df, metrics["error"]
        if not error or error <= TOLERANCE**2 * metrics["points"]:
            return state_df.select("revision", "effect")
        if (
            not metrics["curvature"] > 0
            or iteration >= MAX_STEPS_PER_REVISION * metrics["revisions"]
        ):
            raise ArithmeticError(
                f"the fit of the revisions' effects stopped converging after {iteration} steps"
            )
        step_size = error / metrics["curvature"]
        next_error = max(
            0.0,
            error - 2 * step_size * metrics["overlap"] + step_size**2 * metrics["pull"],
        )
        residual = col("residual") - step_size * col("excess")
        state_df = state_df.select(
            "revision",
            (col("effect") + step_size * col("direction")).alias("effect"),
            residual.alias("residual"),
            (residual / col("points") + next_error / error * col("direction")).alias(
                "direction"
            ),
        )
