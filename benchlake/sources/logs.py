"""Client logs of timed queries: one `<query number>.out` file per query, one `Time:` line per statement.

Durations are stored in `micros` as doubles. The client prints whole microseconds, so sums are exact,
independent of row order and safe to compare for equality, at a fraction of the cost of decimals.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_valid_utf8,
    substr,
    substring_index,
)

from benchlake.functions.dates import to_utc_timestamp_ntz
from benchlake.sources.files import read_numbered_lines

# Deduplication key for redelivered lines: rows that match on these columns also match on all others.
LINE_KEY = ("session_id", "file_name", "line_no")

QUERY_FILE_PATTERN = r"\A[0-9]{1,9}\.out\z"
TIMING_LINE_PATTERN = r"\ATime: [0-9]++(?:\.[0-9]++)? ms"


def filter_query_logs(logs: DataFrame) -> DataFrame:
    """Keep the lines from `<query number>.out` files and add `query_no`."""
    query_no = substring_index("file_name", ".", 1).try_cast("int")
    return logs.where(col("file_name").rlike(QUERY_FILE_PATTERN)).withColumn(
        "query_no", query_no
    )


def extract_milliseconds() -> Column:
    """Extract the milliseconds, as a string, from a line that matches `TIMING_LINE_PATTERN`."""
    return substring_index(substr("line", lit(len("Time: ") + 1)), " ", 1)


def parse_timing_lines(logs: DataFrame) -> DataFrame:
    """Parse the statement timing lines, adding `query_no` and `micros`. Does not deduplicate."""
    line = col("line")
    # Appending an exponent scales the value before it is rounded to a double; multiplying afterwards would not.
    micros = concat(extract_milliseconds(), lit("e3")).try_cast("double")
    timing_lines_df = filter_query_logs(
        logs.where(line.startswith("Time: ") & line.rlike(TIMING_LINE_PATTERN))
    )
    return timing_lines_df.withColumn("micros", micros).drop("line")


def timings(logs: DataFrame, *kept: str) -> DataFrame:
    """Return one deduplicated row per timed statement. `kept` lists additional log columns to include."""
    return (
        parse_timing_lines(logs)
        .select(*LINE_KEY, "revision", "scale_gb", "query_no", "micros", *kept)
        .distinct()
    )


def query_times(logs: DataFrame, *kept: str) -> DataFrame:
    """Compute total `micros` and `started_at` per session, revision, scale_gb, query_no and `kept` columns."""
    return (
        timings(logs, "logged_at", *kept)
        .groupBy("session_id", "revision", "scale_gb", "query_no", *kept)
        .agg(F.sum("micros").alias("micros"), F.min("logged_at").alias("started_at"))
    )


def read_session_logs(
    spark: SparkSession,
    folder: str,
    session_id: int,
    host_name: str,
    revision: str,
    scale_gb: int,
) -> DataFrame:
    """Read the output folder of one benchmark session into the `timing_logs` schema.

    The client doesn't timestamp its lines, so `logged_at` is the file's modification time.
    """
    return read_numbered_lines(spark, folder).select(
        lit(session_id).cast("bigint").alias("session_id"),
        lit(host_name).alias("host_name"),
        lit(revision).alias("revision"),
        lit(scale_gb).alias("scale_gb"),
        col("path").alias("file_name"),
        col("line_no").cast("int").alias("line_no"),
        to_utc_timestamp_ntz(col("modified_at")).alias("logged_at"),
        make_valid_utf8(col("raw").cast("string")).alias("line"),
    )
