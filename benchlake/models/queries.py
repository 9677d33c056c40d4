"""Model queries over a data directory. Forecast models are trained on earlier runs and scored on later ones."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from benchlake.models import forecasts, recommend, shapes
from benchlake.session import new_work_folder
from benchlake.sources.tables import read_for_parsing, read_tables

HELD_OUT_FROM = datetime(2024, 3, 1, tzinfo=UTC)


def _train_test_split(
    runs: DataFrame, held_out_from: datetime
) -> tuple[DataFrame, DataFrame]:
    outcomes_df = forecasts.outcomes(runs)
    is_held_out = col("timestamp") >= int(held_out_from.timestamp())
    return outcomes_df.where(~is_held_out), outcomes_df.where(is_held_out)


def bandwidth_model(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train and save the bandwidth model, and return actual and predicted bandwidth for the held-out runs."""
    hardware_tables = read_tables(spark, data_dir, "vm_types", "disk_types")
    train_df, test_df = _train_test_split(
        read_for_parsing(spark, data_dir, "runs"), held_out_from
    )
    model = forecasts.fit_bandwidth_model(train_df, *hardware_tables)
    model.save(spark, new_work_folder(spark, "bandwidth_model"))
    test_features_df = forecasts.with_hardware(
        test_df.where("bandwidth > 0"), *hardware_tables
    )
    predictions_df = forecasts.with_predicted_bandwidth(test_features_df, model)
    return predictions_df.selectExpr(
        "id AS run_id", "bandwidth AS actual_bw", "predicted_bw"
    )


def run_failure_model(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train the failure model and return the actual outcome and predicted risk for the held-out runs."""
    hardware_tables = read_tables(spark, data_dir, "vm_types", "disk_types")
    train_df, test_df = _train_test_split(
        read_for_parsing(spark, data_dir, "runs"), held_out_from
    )
    model = forecasts.fit_failure_model(train_df, *hardware_tables)
    test_features_df = forecasts.with_hardware(
        test_df.where("job_count > 0"), *hardware_tables
    )
    return forecasts.with_failure_risk(test_features_df, model).selectExpr(
        "id AS run_id", "failed", "risk"
    )


def latency_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign jobs to four clusters by latency shape to separate steady, cached and stalling behaviour."""
    return shapes.cluster_shapes(
        shapes.latency_shapes(read_for_parsing(spark, data_dir, "runs"))
    )


def recommend_untested_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three untested configurations for each setup in the fleet."""
    hosts, *lookups = read_tables(
        spark, data_dir, "bench_hosts", "vm_types", "disk_types", "config_files"
    )
    return recommend.recommend_settings(
        hosts, read_for_parsing(spark, data_dir, "runs"), *lookups
    )
