"""Streaming ingestion and aggregation of disk benchmark results."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct

from benchlake.results.measures import SETUP_KEY, get_successful_runs
from benchlake.sources.files import (
    archive_files,
    make_folder,
    find_missing_files,
    list_names_descending,
)
from benchlake.sources.snapshots import get_current_folder, write_version
from benchlake.sources.tables import ROW_KEYS, repartition_if_needed
from benchlake.store.ingest import ResultStore
from benchlake.streaming.merged import MergedTable
from benchlake.streaming.runtime import Landing, drain

BEST_RUN_SCHEMA = """vm_id bigint, disk_id bigint, workload_id bigint, best_run_id bigint, best_bw bigint,
    settings bigint, runs_seen bigint"""


def ingest_landed(
    spark: SparkSession,
    landing: Landing,
    store: ResultStore,
    progress: str,
    archive: str | None = None,
) -> None:
    """Ingest all landed results into the store, then move each batch's source files to `archive`, if given.

    Files are archived only after their batch commits, so a replayed batch can always read them. If the landing folder
    is archived, other jobs should stream from the store's tables instead.
    """

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        store.add(batch.drop("source_file"))
        write_version(
            batch.select("source_file").distinct(), f"{progress}/stored/{batch_id}"
        )

    stream = landing.stream(spark, "run_staging").withColumn(
        "source_file", col("_metadata.file_path")
    )
    drain(stream, progress, store_batch)
    if archive:
        _archive_stored_files(spark, progress, archive)


def _archive_stored_files(spark: SparkSession, progress: str, archive: str) -> None:
    """Archive the source files of stored batches. Missing files are assumed to be archived by an interrupted run."""
    for batch_id in count(
        1
        + int(next(list_names_descending(spark, f"{progress}/archived", "[0-9]*"), -1))
    ):
        manifest_folder = get_current_folder(spark, f"{progress}/stored/{batch_id}")
        if manifest_folder is None:
            return
        urls = [
            row.source_file for row in spark.read.parquet(manifest_folder).collect()
        ]
        archive_files(
            spark, set(urls).difference(find_missing_files(spark, urls)), archive
        )
        make_folder(spark, f"{progress}/archived/{batch_id:020d}")


def count_daily_outcomes(spark: SparkSession, store: ResultStore) -> DataFrame:
    """Count results by landing date and outcome, which is either `accepted` or the rejection reason."""
    outcome = coalesce("reason", lit("accepted")).alias("outcome")
    return (
        store.outcomes(spark)
        .groupBy("landed_day", outcome)
        .agg(F.count("*").alias("results"))
    )


def _get_latest_per_setup(states: DataFrame) -> DataFrame:
    latest_state = max_by(
        struct("best_run_id", "best_bw", "settings", "runs_seen"), "runs_seen"
    ).alias("newest")
    return states.groupBy(*SETUP_KEY).agg(latest_state).select(*SETUP_KEY, "newest.*")


def best_run_table(target: str) -> MergedTable:
    """Return the table that `track_best_runs` maintains in `target`."""
    return MergedTable(f"{target}/table", BEST_RUN_SCHEMA, _get_latest_per_setup)


def track_best_runs(spark: SparkSession, landing: Landing, target: str) -> DataFrame:
    """Incrementally update and return the table of the best successful run per setup.

    The state store holds one row per setup, and each batch emits the full updated row for every setup it affects.
    """
    table = best_run_table(target)
    best_runs = (
        get_successful_runs(
            repartition_if_needed(
                landing.stream(spark, "runs"), landing.location, ROW_KEYS["runs"]
            )
        )
        .groupBy(*SETUP_KEY)
        .agg(
            expr("max(struct(bandwidth, -id AS minus_id, settings)) AS best"),
            F.count("*").alias("runs_seen"),
        )
        .selectExpr(
            *SETUP_KEY,
            "-best.minus_id AS best_run_id",
            "best.bandwidth AS best_bw",
            "best.settings",
            "runs_seen",
        )
    )
    drain(best_runs, f"{target}/progress", table.upsert, mode="update")
    return table.read(spark)
