"""Ingestion of landed results into the run table or the quarantine table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from benchlake.operators.frames import union_all
from benchlake.operators.ordered import (
    number_rows_without_shuffle,
    with_global_row_number,
)
from benchlake.session import release, run_concurrently, stage
from benchlake.sources.config_files import parse_formulas
from benchlake.sources.files import (
    consume_files,
    exists,
    make_folder,
    list_names_descending,
)
from benchlake.sources.journals import Journal, filter_unseen_rows
from benchlake.sources.tables import SCHEMAS
from benchlake.store.validation import RUN_COLUMNS, validate_results, with_references

LANDING_SCHEMA = SCHEMAS["run_staging"]
RUN_SCHEMA = f"{SCHEMAS['runs']}, landing_id bigint, file_name string, landed_at timestamp_ntz, landed_day date"
VIOLATIONS_TYPE = "array<struct<rule string, field string>>"
QUARANTINE_SCHEMA = (
    f"{LANDING_SCHEMA}, landed_day date, reason string, violations {VIOLATIONS_TYPE}"
)


def get_max_id(runs: DataFrame) -> int:
    """Return the maximum id in `runs`, or 0 if it is empty."""
    return runs.agg(F.max("id")).first()[0] or 0


def _deduplicate_landed(landed_df: DataFrame, duplicate_ids_df: DataFrame) -> DataFrame:
    """Deduplicate only the rows in `duplicate_ids_df`, so the rest aren't shuffled unless there are many such ids."""
    deduplicated_df = landed_df.join(
        duplicate_ids_df, "landing_id", "left_semi"
    ).distinct()
    return landed_df.join(duplicate_ids_df, "landing_id", "left_anti").unionByName(
        deduplicated_df
    )


@dataclass(frozen=True)
class ResultStore:
    """A run table, its quarantine table, and the dimensions used for lookups.

    Supports only one writer at a time.
    """

    target: str
    quarantine: str
    vm_types: DataFrame
    disk_types: DataFrame
    config_files: DataFrame

    @property
    def runs(self) -> Journal:
        """The accepted results, with the columns of `runs` plus lineage columns."""
        return Journal(self.target, RUN_SCHEMA, "landed_day")

    @property
    def rejects(self) -> Journal:
        """The rejected results, with their raw text, rejection reason and all rule violations."""
        return Journal(self.quarantine, QUARANTINE_SCHEMA, "landed_day")

    def with_references(self, df: DataFrame) -> DataFrame:
        """Look up each row's VM, disk and formula in the store's dimensions."""
        return with_references(
            df, self.vm_types, self.disk_types, parse_formulas(self.config_files)
        )

    def _judge_by_index(self, landed_df: DataFrame) -> DataFrame:
        return validate_results(
            landed_df, self.vm_types, self.disk_types, parse_formulas(self.config_files)
        )

    def add(
        self,
        landed_df: DataFrame,
        validator: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Store or quarantine each new landing_id, validated by `validator` or, by default, on its index data.

        Progress is tracked by the two tables themselves, so the call is idempotent: a retry after a failure
        at any point adds exactly the missing rows. Ids are reserved before use, as in a database sequence:
        a failure can leave a gap, but no id is assigned twice.
        """
        spark = landed_df.sparkSession
        duplicate_ids_df = stage(
            landed_df.groupBy("landing_id").count().where("count > 1")
        )
        batch_df = _deduplicate_landed(landed_df, duplicate_ids_df).withColumn(
            "landed_day", col("landed_at").cast("date")
        )
        validated_df = (validator or self._judge_by_index)(
            filter_unseen_rows(batch_df, ["landing_id"], self.runs, self.rejects)
        )
        numbered_df, last_id = number_rows_without_shuffle(
            validated_df,
            ["landing_id"],
            "id",
            self._last_id(spark),
            where="reason IS NULL",
        )
        release(duplicate_ids_df)
        make_folder(spark, f"{self.target}/_reserved_ids/{last_id:020d}")
        run_concurrently(
            spark,
            lambda: self.runs.append(
                numbered_df.where("reason IS NULL").withColumnRenamed(
                    "run_data", "data"
                )
            ),
            lambda: self.rejects.append(numbered_df.where("reason IS NOT NULL")),
        )

    def _last_id(self, spark: SparkSession) -> int:
        """Return the last reserved id, falling back to a scan only for an externally populated run table."""
        reserved_id = next(
            list_names_descending(spark, f"{self.target}/_reserved_ids", "[0-9]*"), None
        )
        if reserved_id is not None:
            return int(reserved_id)
        return get_max_id(self.runs.read(spark)) if exists(spark, self.target) else 0

    def outcomes(self, spark: SparkSession, *extra_columns: str) -> DataFrame:
        """Return one row per landing_id in either table: its day, `extra_columns`, and `reason` or the run columns."""
        common_columns = ("landing_id", "landed_day", *extra_columns)
        rejected_df = self.rejects.read(spark).select(*common_columns, "reason")
        return union_all(
            [rejected_df, self.runs.read(spark).select(*common_columns, *RUN_COLUMNS)]
        )


def ingest_folder(
    spark: SparkSession,
    landing_dir: str,
    store: ResultStore,
    archive: str | None = None,
) -> None:
    """Ingest the Parquet files in `landing_dir` in bounded batches, moving each ingested batch to `archive`, if set."""
    consume_files(
        spark,
        landing_dir,
        lambda paths: store.add(spark.read.schema(LANDING_SCHEMA).parquet(*paths)),
        archive,
    )


def allocate_run_ids(landed_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Assign consecutive ids to landed results in arrival order, starting after the maximum id in `runs`."""
    arrivals_df = landed_df.select("landing_id", "landed_at").distinct()
    return with_global_row_number(
        arrivals_df, ["landed_at", "landing_id"], "run_id", after=get_max_id(runs)
    ).drop("landed_at")
