"""Benchmark jobs that run against a data folder. Any output goes to a new work folder in the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from benchlake.catalog import discover_queries
from benchlake.operators.frames import union_all
from benchlake.session import new_work_folder
from benchlake.sources.snapshots import get_current_folder
from benchlake.sources.tables import read_table, read_tables, resolve_table_location
from benchlake.suite import runner, scripts, statements
from benchlake.timings.summaries import BASELINE
from benchlake.warehouse.queries import load_kit
from benchlake.workload import queries as reports

# The reports on the wholesale schema need tables that the benchmark doesn't load.
_WHOLESALE_REPORTS = (
    "high_return_customers",
    "top_nations_rollup",
    "star_revenue",
    "part_label_revenue",
)
FULL_SUITE = {
    name: report
    for name, report in discover_queries(reports).items()
    if name not in _WHOLESALE_REPORTS
}
SHORT_SUITE = {
    name: FULL_SUITE[name]
    for name in (
        "item_revenue_share",
        "gross_margin_rollup",
        "channel_sales_returns",
        "inventory_before_after",
        "excess_discount",
    )
}


def timed_query_suite(
    spark: SparkSession, data_dir: str, revision: str = BASELINE, scale_gb: int = 1
) -> DataFrame:
    """Run five reports sequentially, discard their output, and record the elapsed time of each."""
    return runner.run_suite(
        spark,
        data_dir,
        SHORT_SUITE,
        revision,
        scale_gb,
        new_work_folder(spark, "timings"),
    )


def _read_numbered_scripts(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    files = read_table(spark, data_dir, "suite_files")
    return files.where(files.path.rlike(rf"\A{folder}/[0-9]{{1,9}}\.sql\z"))


def timed_sql_scripts(
    spark: SparkSession, data_dir: str, revision: str = BASELINE, scale_gb: int = 1
) -> DataFrame:
    """Run and time every statement in the benchmark kit's generated scripts against the retail tables."""
    retail_session = scripts.create_session_with_views(
        spark,
        {
            name: resolve_table_location(spark, data_dir, name)
            for name in runner.CLUSTERING_COLUMNS
        },
    )
    files = _read_numbered_scripts(spark, data_dir, "generated_queries")
    outcomes = scripts.run_scripts(
        retail_session, files, revision, scale_gb, new_work_folder(spark, "timings")
    )
    return outcomes.drop("control_total", "error")


def load_and_time_scripts(
    spark: SparkSession, data_dir: str, revision: str = BASELINE, scale_gb: int = 1
) -> DataFrame:
    """Create the benchmark kit's schema, load its data chunks, and time its statements against the loaded tables."""
    target = new_work_folder(spark, "warehouse")
    tables = load_kit(spark, data_dir, target)
    table_locations = {
        table.name: get_current_folder(spark, f"{target}/{table.name}")
        for table in tables
    }
    warehouse_session = scripts.create_session_with_views(spark, table_locations)
    files = _read_numbered_scripts(spark, data_dir, "schema_queries")
    return scripts.run_scripts(
        warehouse_session, files, revision, scale_gb, new_work_folder(spark, "timings")
    ).drop("error")


def generate_query_texts(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate a runnable script for each query template in the benchmark kit and the manually maintained files."""
    return statements.generate_scripts(
        union_all(read_tables(spark, data_dir, "suite_files", "config_files")), seed
    )
