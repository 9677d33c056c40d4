"""Read and write timings from client logs or benchmark runs, stored as CSV partitioned by revision and scale."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    floor,
    isnull,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from benchlake.session import run_concurrently, stage
from benchlake.sources.files import exists
from benchlake.sources.journals import (
    Journal,
    get_distinct_unseen_rows,
    filter_unseen_rows,
)
from benchlake.sources.logs import (
    LINE_KEY,
    TIMING_LINE_PATTERN,
    extract_milliseconds,
    filter_query_logs,
)

LINES_PER_BLOCK = 100_000

LOG_FILE_KEY = ("session_id", "file_name")
FILE_SET_KEY = ("file_set", "scale_gb")
# `result_rows` is only populated by benchmark runs.
TIMING_SCHEMA = """query_no int, elapsed_ms double, session_id bigint, file_name string, line_no int,
    statement_no int, result_rows bigint, revision string, scale_gb int"""
KEY_SCHEMA = (
    "session_id bigint, file_name string, line_no int, day date, stored boolean"
)
QUARANTINE_SCHEMA = """session_id bigint, file_name string, line_no int, revision string, scale_gb int,
    day date, line string"""

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _with_file_set(timings: DataFrame) -> DataFrame:
    """Add `file_set`, a filesystem-safe directory name for the revision, distinct even for names differing only in case."""
    sanitised_revision = left(
        regexp_replace("revision", "[^A-Za-z0-9._-]", "_"), lit(64)
    )
    return timings.withColumn(
        "file_set", concat_ws("-", sanitised_revision, F.hex(xxhash64("revision")))
    )


def append_timings(timings: DataFrame, output: str) -> None:
    """Append rows matching `TIMING_SCHEMA` to the CSV file sets for their `revision` and `scale_gb`."""
    output_df = _with_file_set(timings.to(StructType.fromDDL(TIMING_SCHEMA)))
    output_df.write.options(**CSV_OPTIONS).save(
        output, "csv", "append", list(FILE_SET_KEY)
    )


def read_timings(spark: SparkSession, output: str) -> DataFrame:
    """Read all timings stored in `output`, failing on a mismatched header or malformed row."""
    strict_reader = spark.read.schema(TIMING_SCHEMA).options(
        **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return (
        strict_reader.format("csv")
        .load([output] if exists(spark, output) else [])
        .drop("file_set")
    )


def read_stored_query_times(spark: SparkSession, output: str) -> DataFrame:
    """Return the number of `timings` and total `micros` in `output` per session, revision, scale and query."""
    # Remove floating-point error from integral microsecond values so that their sums are exact.
    micros_sql = "if(rint(elapsed_ms * 1000) / 1000 = elapsed_ms, rint(elapsed_ms * 1000), elapsed_ms * 1000)"
    grouped_timings = read_timings(spark, output).groupBy(
        "session_id", "revision", "scale_gb", "query_no"
    )
    return grouped_timings.agg(
        count("*").alias("timings"), expr(f"sum({micros_sql}) AS micros")
    )


def _elapsed_ms() -> Column:
    """Parse elapsed milliseconds by stripping the line's label and unit, with a fast path for the standard format."""
    without_label = regexp_replace("line", r"(?s)\A(.*?)Time:\s*", "$1")
    fallback_ms = regexp_extract(
        without_label, r"\A([0-9]+(?:\.[0-9]+)?)(?:\s*ms\b|\z)", 1
    )
    is_standard_format = col("line").rlike(rf"{TIMING_LINE_PATTERN}\b")
    return (
        when(is_standard_format, extract_milliseconds())
        .when(fallback_ms != "", fallback_ms)
        .cast("double")
    )


def parse_statement_timings(logs: DataFrame) -> DataFrame:
    """Return one row per distinct query log line containing `Time: `, numbered within its file.

    Unparseable lines have a null `elapsed_ms` and are the only rows that retain the raw `line`.
    """
    lines = (
        filter_query_logs(logs.where(col("line").contains("Time: ")))
        .withColumns(
            {"elapsed_ms": _elapsed_ms(), "day": col("logged_at").cast("date")}
        )
        .withColumn("line", when(isnull("elapsed_ms"), col("line")))
        .drop("host_name", "logged_at")
        .distinct()
        .withColumn("block", floor(col("line_no") / LINES_PER_BLOCK))
    )
    block_row_number = row_number().over(
        Window.partitionBy(*LOG_FILE_KEY, "block").orderBy("line_no")
    )
    return (
        lines.withColumn("statement_no", block_row_number)
        .join(_compute_block_offsets(logs, lines), [*LOG_FILE_KEY, "block"], "left")
        .withColumn("statement_no", expr("int(statement_no + nvl(earlier, 0))"))
        .drop("block", "earlier")
    )


def _compute_block_offsets(logs: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute row number offsets per block for multi-block files, which are rare and cheap to find via Parquet statistics."""
    multi_block_files_df = (
        logs.where(~col("line_no").between(0, LINES_PER_BLOCK - 1))
        .select(*LOG_FILE_KEY)
        .distinct()
    )
    block_counts_df = (
        lines.join(multi_block_files_df, list(LOG_FILE_KEY), "left_semi")
        .groupBy(*LOG_FILE_KEY, "block")
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*LOG_FILE_KEY).orderBy("block")
    )
    return block_counts_df.select(
        *LOG_FILE_KEY, "block", (running_count - col("count")).alias("earlier")
    )


def _append_idempotently(timings: DataFrame, output: str) -> None:
    """Append new timings, recording each line's key in a journal before the write and again as `stored` after it.

    Each batch therefore reads only the journal partitions for its own days. The CSV files are scanned only when an
    interrupted write left some of its lines uncommitted.
    """
    spark = timings.sparkSession
    journal = Journal(f"{output}/_collected/keys", KEY_SCHEMA, "day")
    unwritten_df = uncommitted_df = timings
    if exists(spark, journal.location):
        unwritten_df = uncommitted_df = stage(
            filter_unseen_rows(timings, LINE_KEY, journal, where="stored")
        )
        if (
            filter_unseen_rows(uncommitted_df, LINE_KEY, journal).count()
            < uncommitted_df.count()
        ):
            unwritten_df = uncommitted_df.join(
                read_timings(spark, output), list(LINE_KEY), "left_anti"
            )
    journal.append(uncommitted_df.withColumn("stored", lit(False)))
    # Rebalance to avoid small files and to split any file set that is too large for one task.
    append_timings(unwritten_df.hint("rebalance", "revision", "scale_gb"), output)
    journal.append(uncommitted_df.withColumn("stored", lit(True)))


def collect_timings(logs: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Idempotently append valid timings to `output` and unparseable lines to `quarantine`.

    Return all statements in `logs`, including those that were already stored.
    """
    spark = logs.sparkSession
    statements_df = stage(parse_statement_timings(logs))

    def append_valid_timings() -> None:
        _append_idempotently(statements_df.where("elapsed_ms IS NOT NULL"), output)

    def quarantine_invalid_lines() -> None:
        journal = Journal(quarantine, QUARANTINE_SCHEMA, "day")
        journal.append(
            get_distinct_unseen_rows(
                statements_df.where("elapsed_ms IS NULL"), LINE_KEY, journal
            )
        )

    run_concurrently(spark, append_valid_timings, quarantine_invalid_lines)
    return statements_df.select(
        *LOG_FILE_KEY, "statement_no", "query_no", "revision", "scale_gb", "elapsed_ms"
    )
