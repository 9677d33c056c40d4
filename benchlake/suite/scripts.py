"""Time SQL scripts generated by a benchmark kit: one `<query number>.sql` file per query, with one or more statements."""

import time
from collections.abc import Mapping

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode, regexp_extract, transform
from pyspark.sql.types import DataType, DecimalType, IntegralType

from benchlake.functions.sql_text import in_spark_dialect, split_script_column
from benchlake.operators.frames import create_literal_df
from benchlake.sources.snapshots import publish
from benchlake.suite.runner import TimingSession, execute_and_discard

SCRIPT_PATH_PATTERN = r"(?:\A|/)(?:query_?)?([0-9]{1,9})\.sql\z"
OUTCOME_SCHEMA = """path string, statement_no int, query_no int, revision string, scale_gb int, status string,
    result_rows bigint, control_total decimal(38,2), elapsed_ms double, error string"""

# ANSI SQL: double quotes delimit identifiers, and identifiers never resolve to file paths.
_SQL_DIALECT_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.runSQLOnFiles": "false",
}

# SQLSTATE classes for statement errors rather than cluster failures: unsupported feature, cardinality, data and syntax.
_STATEMENT_SQLSTATE_CLASSES = ("0A", "21", "22", "42")


def parse_script_statements(files: DataFrame) -> DataFrame:
    """Split the SQL scripts in `files` (path, body) into one row per statement, with `query_no` and `statement_no`."""
    statements = transform(split_script_column(col("body")), in_spark_dialect)
    query_no = regexp_extract("path", SCRIPT_PATH_PATTERN, 1).cast("int")
    return (
        files.where(col("path").rlike(SCRIPT_PATH_PATTERN))
        .select(
            "path",
            query_no.alias("query_no"),
            posexplode(statements).alias("index", "statement"),
        )
        .selectExpr("path", "query_no", "index + 1 AS statement_no", "statement")
    )


def create_session_with_views(
    spark: SparkSession, table_locations: Mapping[str, str]
) -> SparkSession:
    """Create an isolated ANSI SQL session with the runtime config of `spark` and a temp view per Parquet location."""
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in (inherited_conf | _SQL_DIALECT_SETTINGS).items():
        session.conf.set(key, value)
    for name, location in table_locations.items():
        session.read.parquet(location).createTempView(name)
    return session


def _control_total(column: str, data_type: DataType) -> Column:
    if not isinstance(data_type, IntegralType | DecimalType):
        return lit(None).cast("decimal(38,2)")
    return expr(
        f"cast(nvl(sum(cast({column} AS decimal(38,{getattr(data_type, 'scale', 0)}))), 0) AS decimal(38,2))"
    )


def _measure_statement(spark: SparkSession, statement: str) -> tuple:
    """Execute a statement and return its row count, control total and elapsed milliseconds."""
    # Backslashes are literal in standard SQL but are escape characters in Spark SQL.
    statement = statement.replace("\\", "\\\\")
    # Validate the statement as a subquery first, so scripts cannot modify tables or settings.
    spark.sql(f"SELECT 1 FROM ({statement})")
    start_time = time.perf_counter()
    result_df = spark.sql(statement)
    columns = [f"column_{index}" for index in range(len(result_df.columns))]
    metrics = execute_and_discard(
        result_df.toDF(*columns),
        total=_control_total(columns[-1], result_df.schema[-1].dataType),
    )
    return metrics["rows"], metrics["total"], (time.perf_counter() - start_time) * 1000


def run_scripts(
    spark: SparkSession, files: DataFrame, revision: str, scale_gb: int, output: str
) -> DataFrame:
    """Run and time each statement individually, in file path order, and return one outcome per statement.

    Only each result's row count is kept, plus the `control_total` of its last column if that is integral or decimal.
    Timings are immediately appended to `output`. A statement that is not a valid query is recorded as `failed` with
    its `error` and does not stop the run. The outcomes are published to `_passes/outcomes` under `output`.
    """
    timing_session = TimingSession(spark, revision, scale_gb, output)
    outcomes = []
    for path, query_no, statement_no, statement in sorted(
        parse_script_statements(files).collect()
    ):
        try:
            row_count, control_total, elapsed_ms = _measure_statement(spark, statement)
        except PySparkException as error:
            if not isinstance(error, AnalysisException) and not str(
                error.getSqlState()
            ).startswith(_STATEMENT_SQLSTATE_CLASSES):
                raise
            outcome = (
                "failed",
                None,
                None,
                None,
                str(error).strip().partition("\n")[0],
            )
        else:
            timing_session.record(path, query_no, statement_no, row_count, elapsed_ms)
            outcome = ("ok", row_count, control_total, elapsed_ms, None)
        outcomes.append((path, statement_no, query_no, revision, scale_gb, *outcome))
    return publish(
        create_literal_df(files.sparkSession, outcomes, OUTCOME_SCHEMA).coalesce(1),
        f"{output}/_passes/outcomes",
    )
