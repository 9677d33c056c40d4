"""Bandwidth and failure risk forecasts for planned runs.

Runs with the same setup and configuration have identical features, so they are aggregated into one weighted example
before fitting. Forecasts are rounded to hide floating-point noise from distributed sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    when,
)

from benchlake.models.linear import BINOMIAL, GAUSSIAN, LinearModel
from benchlake.results.measures import CONFIG_COLUMNS, SETUP_KEY
from benchlake.session import materialize, run_concurrently
from benchlake.sources.documents import OUTCOME_COLUMNS, with_outcome

BANDWIDTH_PENALTY, BANDWIDTH_PRIOR = 1e-3, 1.0
FAILURE_PENALTY, FAILURE_PRIOR = 2e-2, 40.0

# Label smoothing: keep failure rates this far from 0 and 1 so the fit converges even with no observed failures.
FAILURE_FLOOR = 1e-3


def outcomes(runs: DataFrame) -> DataFrame:
    """Return each run's setup, configuration and outcome for training, materialized so parsing happens once."""
    return materialize(
        with_outcome(runs).select("id", *SETUP_KEY, *CONFIG_COLUMNS, *OUTCOME_COLUMNS)
    )


def with_hardware(
    df: DataFrame, vm_types: DataFrame, disk_types: DataFrame
) -> DataFrame:
    """Left-join the VM and disk limits on vm_id and disk_id."""
    return df.join(vm_types.withColumnRenamed("id", "vm_id"), "vm_id", "left").join(
        disk_types.withColumnRenamed("id", "disk_id"), "disk_id", "left"
    )


def _rated_bandwidth_kib() -> Column:
    return expr(
        "greatest(least(max_tput_mbps, provisioned_tput_mbps), 1) * 1e6D / 1024"
    )


def _build_training_examples(
    run_outcomes: DataFrame, label: Column, vm_types: DataFrame, disk_types: DataFrame
) -> DataFrame:
    aggregated = run_outcomes.groupBy(*SETUP_KEY, *CONFIG_COLUMNS).agg(
        avg(label).alias("label"), count("*").alias("weight")
    )
    return with_hardware(aggregated, vm_types, disk_types)


def fit_bandwidth_model(
    run_outcomes: DataFrame, vm_types: DataFrame, disk_types: DataFrame
) -> LinearModel:
    """Fit a model of the log ratio of a run's bandwidth to its rated throughput."""
    examples = _build_training_examples(
        run_outcomes.where("bandwidth > 0"), ln("bandwidth"), vm_types, disk_types
    )
    normalized = examples.withColumn("label", col("label") - ln(_rated_bandwidth_kib()))
    return LinearModel.fit(normalized, GAUSSIAN, BANDWIDTH_PENALTY, BANDWIDTH_PRIOR)


def with_predicted_bandwidth(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add `predicted_bw`, the predicted bandwidth in KiB/s (positive and finite). Requires hardware columns."""
    bandwidth = _rated_bandwidth_kib() * exp(least("log_share", lit(20.0)))
    rounded = greatest(F.round(bandwidth, 1), lit(0.1))
    return (
        model.with_value(df, "log_share")
        .withColumn("predicted_bw", rounded)
        .drop("log_share")
    )


def fit_failure_model(
    run_outcomes: DataFrame, vm_types: DataFrame, disk_types: DataFrame
) -> LinearModel:
    """Fit a model of the log odds that at least one job in a run fails."""
    label = when(col("failed"), 1 - FAILURE_FLOOR).otherwise(FAILURE_FLOOR)
    examples = _build_training_examples(
        run_outcomes.where("job_count > 0"), label, vm_types, disk_types
    )
    return LinearModel.fit(examples, BINOMIAL, FAILURE_PENALTY, FAILURE_PRIOR)


def with_failure_risk(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add `risk`, the predicted failure probability in [0, 1]. Requires hardware columns."""
    risk = expr("round(1 / (1 + exp(-log_odds)), 6)")
    return model.with_value(df, "log_odds").withColumn("risk", risk).drop("log_odds")


def fit_forecast_models(
    run_outcomes: DataFrame, vm_types: DataFrame, disk_types: DataFrame
) -> list[LinearModel]:
    """Fit the bandwidth and failure models concurrently and return them in that order."""
    return run_concurrently(
        run_outcomes.sparkSession,
        lambda: fit_bandwidth_model(run_outcomes, vm_types, disk_types),
        lambda: fit_failure_model(run_outcomes, vm_types, disk_types),
    )


def forecast(
    planned_runs: DataFrame,
    vm_types: DataFrame,
    disk_types: DataFrame,
    bandwidth_model: LinearModel,
    failure_model: LinearModel,
) -> DataFrame:
    """Add `predicted_bw` and `risk` to `planned_runs`, which must have setup and configuration columns."""
    scored = with_failure_risk(
        with_predicted_bandwidth(
            with_hardware(planned_runs, vm_types, disk_types), bandwidth_model
        ),
        failure_model,
    )
    return scored.select(*planned_runs.columns, "predicted_bw", "risk")
