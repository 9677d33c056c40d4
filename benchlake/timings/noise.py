"""Distinguish real changes in query time from measurement noise and slow hosts.

Noise is proportional to query time, so all calculations use log-transformed times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, ln, sqrt, struct, when

from benchlake.operators.joins import salted_join, with_group_totals
from benchlake.session import materialize
from benchlake.timings.summaries import BASELINE, SERIES_KEY, TEST_KEY

# The 0.975 quantile of Student's t as a power series in 1 / degrees of freedom (Abramowitz and Stegun, 26.7.5).
T_QUANTILE_COEFFICIENTS = (1.959964, 2.372271, 2.822499, 2.555850, 1.589534)


def t_quantile(degrees_of_freedom: Column) -> Column:
    """Approximate the two-sided 95% critical t-value, accurate to 1% for two or more degrees of freedom."""
    return sum(
        coefficient / degrees_of_freedom**power
        for power, coefficient in enumerate(T_QUANTILE_COEFFICIENTS)
    )


def compute_slowdown_intervals(
    query_times: DataFrame, baseline: str = BASELINE
) -> DataFrame:
    """Compute each non-baseline revision's `slowdown` per test, with Welch's 95% confidence interval.

    The slowdown is the ratio of the revision's geometric mean to the baseline's. The `verdict` is slower or
    faster only if the interval excludes 1. Both sides need at least three sessions.
    """
    series_stats_df = materialize(
        query_times.where("micros > 0")
        .groupBy(*SERIES_KEY)
        .agg(
            expr("count(*) AS n"),
            expr("avg(ln(micros)) AS mean"),
            expr("var_samp(ln(micros)) AS variance"),
        )
        .where("n >= 3")
        .withColumn("error", expr("variance / n"))
    )
    baseline_df = series_stats_df.where(col("revision") == baseline).select(
        *TEST_KEY, struct("n", "mean", "error").alias("base")
    )
    diff_variance = expr("error + base.error")
    degrees_of_freedom = diff_variance**2 / expr(
        "pow(error, 2) / (n - 1) + pow(base.error, 2) / (base.n - 1)"
    )
    margin = when(
        diff_variance > 0, t_quantile(degrees_of_freedom) * sqrt(diff_variance)
    ).otherwise(0.0)
    return (
        salted_join(
            series_stats_df.where(col("revision") != baseline),
            baseline_df,
            TEST_KEY,
            spread_by=["revision"],
        )
        .withColumns({"shift": expr("round(mean - base.mean, 12)"), "margin": margin})
        .selectExpr(
            *SERIES_KEY,
            "n AS sessions",
            "base.n AS baseline_sessions",
            "exp(shift) AS slowdown",
            "exp(shift - margin) AS low",
            "exp(shift + margin) AS high",
            "CASE WHEN shift > margin THEN 'slower' WHEN shift < -margin THEN 'faster' ELSE 'unclear' END AS verdict",
        )
    )


def compute_host_slowdowns(query_times: DataFrame) -> DataFrame:
    """Compute the geometric mean ratio of each host's times to the other hosts' times in the same series.

    A slowdown well above 1 biases the results of every revision timed on that host. Series run on only one
    host offer no comparison and are excluded.
    """
    host_series_df = materialize(
        query_times.where("micros > 0")
        .groupBy("host_name", *SERIES_KEY)
        .agg(count("*").alias("points"), F.sum(ln("micros")).alias("logs"))
    )
    log_ratio_sum = expr("logs - points * (all_logs - logs) / (all_points - points)")
    return (
        with_group_totals(
            host_series_df,
            SERIES_KEY,
            ["host_name"],
            all_points=F.sum("points"),
            all_logs=F.sum("logs"),
        )
        .where("all_points > points")
        .groupBy("host_name")
        .agg(
            F.sum("points").alias("points"),
            exp(F.sum(log_ratio_sum) / F.sum("points")).alias("slowdown"),
        )
    )
