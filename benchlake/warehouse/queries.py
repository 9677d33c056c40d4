"""Warehouse job entry points over a data directory. Any output goes to a new path in the shared directory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from benchlake.operators.frames import union_all
from benchlake.operators.statistics import find_frequent_values, profile_columns
from benchlake.session import new_work_folder
from benchlake.sources.chunks import ChunkTable, route_lines
from benchlake.sources.layout import rewrite_clustered
from benchlake.sources.snapshots import publish
from benchlake.sources.tables import read_for_parsing, read_table, read_tables
from benchlake.warehouse import audits, generate, load, statistics
from benchlake.warehouse.definitions import CHUNK_TABLES, CUSTOMER, parse_schema

SCHEMA_SCRIPTS = ("schema/tables.sql", "schema/indexes.sql")


def _read_chunk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_lines(read_for_parsing(spark, data_dir, "dat_lines"), CHUNK_TABLES)


def generate_benchmark_data(
    spark: SparkSession, data_dir: str, num_slices: int = 8, seed: int = 42
) -> DataFrame:
    """Generate sales of existing items, matching the sales table's row count, and write them as chunk files."""
    sales, items = read_tables(spark, data_dir, "channel_sales", "item_dim")
    generated = generate.generate_sales(items, sales.count(), num_slices, seed)
    generate.write_chunks(
        generated,
        generate.GENERATED_SALES,
        num_slices,
        new_work_folder(spark, "chunks"),
    )
    return generated


def chunk_set_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table for missing chunk files and for files from a run with a different slice count."""
    return audits.check_chunk_completeness(
        route_lines(read_table(spark, data_dir, "dat_lines"), CHUNK_TABLES),
        CHUNK_TABLES,
    )


def load_benchmark_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the chunk files into clustered, profiled tables and return each file's load status."""
    return load.load_tables(
        _read_chunk_lines(spark, data_dir),
        new_work_folder(spark, "warehouse"),
        CHUNK_TABLES,
    )


def load_kit(spark: SparkSession, data_dir: str, target: str) -> tuple[ChunkTable, ...]:
    """Load all chunks in `data_dir` into the tables defined by its DDL scripts and return the table definitions."""
    files = read_table(spark, data_dir, "suite_files")
    scripts = dict(files.where(files.path.isin(*SCHEMA_SCRIPTS)).collect())
    schema = parse_schema(scripts.get(path, "") for path in SCHEMA_SCRIPTS)
    if schema.tables:
        lines = union_all(read_tables(spark, data_dir, "dat_lines", "more_dat_lines"))
        load.load_schema(route_lines(lines, schema.tables), target, schema)
    return schema.tables


def load_with_schema_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chunk files using the types, keys and indexes in the kit's DDL scripts and describe every column."""
    target = new_work_folder(spark, "warehouse")
    return load.describe_columns(spark, target, load_kit(spark, data_dir, target))


def read_delimited_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer chunks as typed rows, distinguishing null, empty and quoted strings."""
    return load.read_table_lines(
        _read_chunk_lines(spark, data_dir),
        CUSTOMER,
        new_work_folder(spark, "quarantine"),
    )


def load_and_report_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chunk files, dropping stale duplicates, and aggregate sales and returns by customer state."""
    tables = load.load_clean_tables(
        _read_chunk_lines(spark, data_dir),
        new_work_folder(spark, "warehouse"),
        CHUNK_TABLES,
    )
    return load.aggregate_sales_by_state(tables)


def loaded_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the chunk files for duplicate keys and orphaned foreign keys."""
    return audits.audit_chunks(_read_chunk_lines(spark, data_dir))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity between the loaded fact and dimension tables."""
    return audits.audit_loaded_tables(
        {name: read_table(spark, data_dir, name) for name in audits.LOADED_TABLES}
    )


def profile_sales_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store exact statistics for every column of the sales table."""
    profile = profile_columns(read_table(spark, data_dir, "channel_sales"))
    return publish(
        profile, f"{new_work_folder(spark, 'warehouse')}/channel_sales_statistics"
    )


def clustered_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the sales table clustered by price, then aggregate sales priced from 50 to 100 from the new table."""
    cluster_columns = ["sales_price", "order_number", "item_sk"]
    clustered_df = rewrite_clustered(
        read_table(spark, data_dir, "channel_sales"),
        new_work_folder(spark, "by_price"),
        cluster_columns,
    )
    return statistics.compute_price_band_totals(clustered_df, Decimal(50), Decimal(100))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and items per channel and month, with rollup totals."""
    return statistics.estimate_distinct_counts(
        read_table(spark, data_dir, "channel_sales")
    )


def frequent_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed key values in the sales table: all with a frequency of at least 1%, and none below 0.5%."""
    return find_frequent_values(
        read_table(spark, data_dir, "channel_sales"),
        statistics.KEY_COLUMNS,
        min_share=0.0075,
    )
