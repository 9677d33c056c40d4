"""Analyse query performance trends over time and across data sizes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, exp, expr, greatest, least, lit, ln

from benchlake.functions.numbers import exceeds
from benchlake.operators.joins import in_large_group
from benchlake.operators.ordered import range_blocks, with_running_sums
from benchlake.session import materialize
from benchlake.timings.summaries import SERIES_KEY


def detect_change_points(
    query_times: DataFrame, min_segment_size: int = 3, min_ratio: float = 1.2
) -> DataFrame:
    """Return each series' best two-segment split if the segment means differ by a factor above `min_ratio`.

    Minimising squared error is equivalent to maximising the squared difference between the two means,
    weighted by segment size. Running sums evaluate this for every candidate split in one pass.
    Only series too large for one task are range-partitioned into blocks, since that requires an extra shuffle.
    """
    order_columns = ["started_at", "session_id"]
    sum_exprs = {"seen": lit(1), "spent": col("micros")}
    times_df = materialize(query_times)
    is_large_series = in_large_group(times_df, SERIES_KEY)
    blocks_df = range_blocks(
        times_df.where(is_large_series), [*SERIES_KEY, *order_columns]
    )
    large_series_df = with_running_sums(
        blocks_df, SERIES_KEY, order_columns, col("block"), **sum_exprs
    ).drop("block")
    small_series_df = with_running_sums(
        times_df.where(~is_large_series),
        SERIES_KEY,
        order_columns,
        block=None,
        **sum_exprs,
    )
    running_sums_df = small_series_df.unionByName(large_series_df)
    splits_df = running_sums_df.selectExpr(
        *SERIES_KEY,
        "session_id",
        "seen_total AS sessions",
        "seen - 1 AS n_before",
        "seen_total - seen + 1 AS n_after",
        "spent - micros AS before",
        "spent_total - spent + micros AS after",
    ).where(least("n_before", "n_after") >= min_segment_size)
    gain_sql = (
        "pow(before * n_after - after * n_before, 2) / (double(n_before) * n_after)"
    )
    best_split = expr(
        f"max_by(struct(session_id, n_before, n_after, before, after), struct({gain_sql}, -n_before)) AS best"
    )
    scaled_before = expr("before * n_after")
    scaled_after = expr("after * n_before")
    return (
        splits_df.groupBy(*SERIES_KEY, "sessions")
        .agg(best_split)
        .select(*SERIES_KEY, "sessions", "best.*")
        .where(
            exceeds(
                greatest(scaled_before, scaled_after),
                min_ratio,
                least(scaled_before, scaled_after),
            )
        )
        .selectExpr(
            *SERIES_KEY,
            "sessions",
            "session_id AS first_session_after",
            "before / n_before / 1000 AS before_ms",
            "after / n_after / 1000 AS after_ms",
        )
    )


def fit_scale_growth(
    query_times: DataFrame, projected_scale_gb: int = 1000
) -> DataFrame:
    """Fit a power law of time against data size per revision and query, and extrapolate to `projected_scale_gb`."""
    return (
        query_times.where("micros > 0 AND scale_gb > 0")
        .groupBy("revision", "query_no")
        .agg(
            count("*").alias("points"),
            expr("regr_slope(ln(micros / 1000), ln(scale_gb)) AS exponent"),
            expr("regr_intercept(ln(micros / 1000), ln(scale_gb)) AS intercept"),
            expr("min(scale_gb) < max(scale_gb) AS several_scales"),
        )
        .where("several_scales")
        .select(
            "revision",
            "query_no",
            "points",
            "exponent",
            exp("intercept").alias("base_ms"),
            exp(col("intercept") + col("exponent") * ln(lit(projected_scale_gb))).alias(
                "projected_ms"
            ),
        )
    )
