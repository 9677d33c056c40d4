"""Summaries and comparisons of query times. A test is one query at one scale; a series is a test on one revision."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    isnull,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from benchlake.functions.numbers import exceeds, falls_below
from benchlake.operators.frames import union_all
from benchlake.operators.joins import hot_key_join, in_large_group, salted_join
from benchlake.operators.quantiles import exact_median
from benchlake.session import materialize, release, stage, stage_and_count

BASELINE = "mainline"
TEST_KEY = ("scale_gb", "query_no")
SERIES_KEY = ("revision", *TEST_KEY)
SESSION_KEY = ("session_id", "revision", "scale_gb")

# The relative rank error of the approximate quantiles is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def summarise_query_times(query_times: DataFrame) -> DataFrame:
    """Return the session count and the minimum, mean, exact median and maximum time per series."""
    extra_aggs = map(
        F.expr,
        [
            "min(micros) AS least",
            "sum(micros * weight) AS spent",
            "max(micros) AS greatest",
        ],
    )
    times_df = materialize(query_times.select(*SERIES_KEY, "micros"))
    return exact_median(
        times_df,
        SERIES_KEY,
        "micros",
        "median",
        *extra_aggs,
        is_large=in_large_group(times_df, SERIES_KEY),
    ).selectExpr(
        *SERIES_KEY,
        "total AS sessions",
        "least / 1000 AS min_ms",
        "spent / total / 1000 AS mean_ms",
        "median / 1000 AS median_ms",
        "greatest / 1000 AS max_ms",
    )


def compare_with_baseline(
    query_times: DataFrame, baseline: str = BASELINE, tolerance: float = 0.05
) -> DataFrame:
    """Compare each non-baseline revision's mean query times with the baseline's, at the scales that revision ran.

    A query is regressed or improved if the relative difference in means exceeds `tolerance`.
    """
    totals_df = materialize(
        query_times.groupBy(*SERIES_KEY).agg(
            F.sum("micros").alias("spent"), count("*").alias("sessions")
        )
    )
    revisions_df = totals_df.where(col("revision") != baseline)
    baseline_df = totals_df.where(col("revision") == baseline).selectExpr(
        *TEST_KEY, "spent AS base_spent", "sessions AS base_sessions"
    )
    expected_df = salted_join(
        revisions_df.select("revision", "scale_gb").distinct(),
        baseline_df,
        ["scale_gb"],
        spread_by=["revision"],
    )
    revision_time = F.expr("spent * base_sessions")
    baseline_time = F.expr("base_spent * sessions")
    verdict = (
        when(isnull("spent"), "only_baseline")
        .when(isnull("base_spent"), "only_revision")
        .when(exceeds(revision_time, 1 + tolerance, baseline_time), "regressed")
        .when(falls_below(revision_time, 1 - tolerance, baseline_time), "improved")
        .otherwise("same")
    )
    return (
        revisions_df.join(expected_df, list(SERIES_KEY), "full")
        .withColumn("verdict", verdict)
        .selectExpr(
            *SERIES_KEY,
            "spent / sessions / 1000 AS mean_ms",
            "base_spent / base_sessions / 1000 AS baseline_ms",
            "try_divide(mean_ms, baseline_ms) AS ratio",
            "verdict",
        )
    )


def score_revisions(
    query_times: DataFrame, baseline: str = BASELINE, tolerance: float = 0.05
) -> DataFrame:
    """Score each non-baseline revision per scale, using queries where both it and the baseline have positive times.

    `query_times` must include a `timings` count for each row. Ties for the worst query go to the lowest `query_no`.
    """
    agg_exprs = (
        F.sum("micros").alias("spent"),
        count("*").alias("sessions"),
        F.sum("timings").alias("timings"),
    )
    totals_df = stage(query_times.groupBy(*SERIES_KEY).agg(*agg_exprs))
    baseline_df = totals_df.where(col("revision") == baseline).selectExpr(
        *TEST_KEY, "spent base_spent", "sessions base_sessions"
    )
    comparison_df = salted_join(
        totals_df.where(col("revision") != baseline),
        baseline_df,
        TEST_KEY,
        ["revision"],
        "left",
    ).selectExpr(
        "*",
        "if(spent > 0 AND base_spent > 0, spent * base_sessions, NULL) AS time",
        "base_spent * sessions AS base_time",
        "try_divide(time, base_time) AS ratio",
    )
    revision_time = col("time")
    baseline_time = col("base_time")
    return comparison_df.groupBy("revision", "scale_gb").agg(
        F.expr("sum(timings) AS timings"),
        F.expr("int(count(ratio)) AS compared"),
        count_if(exceeds(revision_time, 1 + tolerance, baseline_time))
        .cast("int")
        .alias("regressed"),
        count_if(falls_below(revision_time, 1 - tolerance, baseline_time))
        .cast("int")
        .alias("improved"),
        F.expr("exp(avg(ln(ratio))) AS geomean_ratio"),
        F.expr(
            "max_by(query_no, struct(ratio, -query_no)) FILTER (WHERE ratio IS NOT NULL) AS worst_query"
        ),
    )


def compute_session_totals(query_times: DataFrame) -> DataFrame:
    """Return each session's total and geometric mean time, its slowest query and how many known queries it is missing."""
    known_query_count = (
        query_times.select("query_no").distinct().agg(count("*")).scalar()
    )
    sessions_df = query_times.groupBy(*SESSION_KEY).agg(
        F.min("started_at").alias("started_at"),
        F.expr("int(count(*)) AS queries"),
        F.expr("sum(micros) / 1000 AS total_ms"),
        F.expr("exp(avg(if(micros > 0, ln(micros / 1000), NULL))) AS geomean_ms"),
        F.expr("max_by(query_no, struct(micros, -query_no)) AS slowest_query"),
    )
    missing_count = (known_query_count - col("queries")).cast("int").alias("missing")
    return sessions_df.select(
        *SESSION_KEY,
        "started_at",
        "queries",
        missing_count,
        "total_ms",
        "geomean_ms",
        "slowest_query",
    )


def compute_approx_quantiles(timings: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 statement times per test across all revisions, using a mergeable sketch."""
    quantiles = percentile_approx(
        col("micros") / 1000, [0.5, 0.95, 0.99], SKETCH_ACCURACY
    )
    return (
        timings.groupBy(*TEST_KEY)
        .agg(count("*").alias("timings"), quantiles.alias("at"))
        .selectExpr(
            *TEST_KEY,
            "timings",
            "at[0] AS p50_ms",
            "at[1] AS p95_ms",
            "at[2] AS p99_ms",
        )
    )


def _compute_clipping_stats(time_counts: DataFrame, num_stddevs: float) -> DataFrame:
    """Return each series' sample count (`kept`), `mean`, maximum allowed deviation (`reach`) and outlier flag (`spiky`)."""
    sample_count = F.sum("sessions")
    min_micros = F.min("micros")
    max_micros = F.max("micros")
    mean = F.expr("sum(micros * sessions)") / sample_count
    # Use co-moments for the weighted sum of squared deviations; raw sums of squares suffer catastrophic cancellation.
    sum_squared_deviations = count("*") * (
        F.expr("covar_pop(micros * sessions, micros)")
        - mean * covar_pop("sessions", "micros")
    )
    # Pad the threshold so that floating-point rounding cannot clip a value exactly on the boundary.
    max_deviation = (
        sqrt(try_divide(sum_squared_deviations, sample_count - 1))
        * num_stddevs
        * (1 + 1e-12)
        + mean * 1e-14
    )
    has_outliers = (min_micros < max_micros) & (
        (min_micros < mean - max_deviation) | (max_micros > mean + max_deviation)
    )
    stats = {
        "kept": sample_count,
        "mean": mean,
        "reach": max_deviation,
        "spiky": has_outliers,
    }
    return time_counts.groupBy(*SERIES_KEY).agg(
        *(expr.alias(name) for name, expr in stats.items())
    )


def compute_sigma_clipped_means(
    query_times: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each series' mean after iteratively removing outliers beyond `num_stddevs` standard deviations.

    Identical times are pre-aggregated into counts. Each iteration carries forward only the unclipped rows of series
    that still had outliers.
    """
    time_counts_df = stage(
        query_times.groupBy(*SERIES_KEY, "micros").agg(count("*").alias("sessions"))
    )
    iteration_stats = []
    while True:
        stats_df, unconverged_count = stage_and_count(
            _compute_clipping_stats(time_counts_df, num_stddevs), "spiky"
        )
        iteration_stats.append(stats_df.withColumn("rounds", lit(len(iteration_stats))))
        if not unconverged_count:
            break
        previous_df = time_counts_df
        unconverged_df = hot_key_join(
            time_counts_df, stats_df.where("spiky"), SERIES_KEY, ["micros"]
        )
        time_counts_df = stage(
            unconverged_df.where("micros BETWEEN mean - reach AND mean + reach").select(
                previous_df.columns
            )
        )
        release(previous_df)
    release(time_counts_df)
    return (
        union_all(iteration_stats)
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("max(rounds) AS rounds"),
            F.expr("max(kept) - min(kept) AS removed"),
            F.expr("min(kept) AS kept"),
            F.expr("max_by(mean, rounds) / 1000 AS mean_ms"),
        )
    )
