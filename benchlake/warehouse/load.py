"""Bulk loads of routed chunk lines. The text is parsed once and staged; all later steps read typed columns."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit

from benchlake.functions.numbers import (
    sum_stored_money,
    sum_derived_money,
    sum_derived_money_columns,
    sum_columns,
)
from benchlake.operators.frames import count_true, create_literal_df, union_all
from benchlake.operators.joins import salted_join
from benchlake.operators.statistics import profile_columns
from benchlake.session import release, run_concurrently, stage
from benchlake.sources.chunks import (
    ChunkTable,
    malformed_lines,
    parse_chunks,
    get_valid_rows,
)
from benchlake.sources.layout import bloom_filter_options, cluster_by_range
from benchlake.sources.snapshots import get_current_folder, publish, publish_all
from benchlake.warehouse.definitions import Schema
from benchlake.warehouse.primary_keys import find_files_with_duplicate_keys


def _stage_tables(lines: DataFrame, tables: Sequence[ChunkTable]) -> list[DataFrame]:
    """Parse and stage each table. Lines are partitioned by table in one pass, so each job reads only its own."""
    routed = stage(lines.where("table_name IS NOT NULL"), partition_by="table_name")
    staged_dfs = run_concurrently(
        lines.sparkSession, *(partial(_stage_table, routed, table) for table in tables)
    )
    release(routed)
    return staged_dfs


def _stage_table(lines: DataFrame, table: ChunkTable) -> DataFrame:
    return stage(parse_chunks(lines, table))


def _build_line_checks(parsed: DataFrame, table: ChunkTable) -> DataFrame:
    null_count = count_true(map(isnull, table.fields))
    return parsed.select(
        "file_name", "table_name", "well_formed", null_count.alias("nulls")
    )


def _build_file_report(file_stats: DataFrame, rejected_files: DataFrame) -> DataFrame:
    return file_stats.join(rejected_files, "file_name", "left").selectExpr(
        "file_name",
        "table_name",
        "CASE WHEN table_name IS NULL THEN 'skipped' WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status",
        "lines",
        "if(status = 'skipped', NULL, bad) AS bad_lines",
        "if(status = 'loaded', lines, 0) AS rows_loaded",
        "if(status = 'loaded', nulls, 0) AS null_fields",
    )


def load_tables(
    lines: DataFrame,
    target: str,
    tables: Sequence[ChunkTable],
    unique_keys: bool = False,
) -> DataFrame:
    """Recreate `tables` in `target` concurrently, loading only files with no malformed lines.

    With `unique_keys`, files with duplicate primary keys are also rejected. Each table is clustered by its first
    index and primary key, with Bloom filters for its other indexes and a `<table>_statistics` table. Rejected files
    are listed with their reason in `rejected`, and malformed lines go to `quarantine`. Returns the `report` of each
    file's status: skipped, rejected or loaded.
    """
    staged_dfs = _stage_tables(lines, tables)
    line_checks = union_all(
        [
            *map(_build_line_checks, staged_dfs, tables),
            lines.where("table_name IS NULL").select("file_name"),
        ]
    )
    count_exprs = map(
        expr,
        [
            "count(*) AS lines",
            "count_if(NOT well_formed) AS bad",
            "sum(nulls) AS nulls",
        ],
    )
    file_stats = stage(line_checks.groupBy("file_name", "table_name").agg(*count_exprs))
    rejected_files = file_stats.where("bad > 0").selectExpr(
        "file_name", "'bad_line' AS reason"
    )
    if unique_keys and any(table.key for table in tables):
        rejected_files = stage(
            rejected_files.unionByName(
                find_files_with_duplicate_keys(staged_dfs, tables, rejected_files)
            )
        )

    def load_table(parsed: DataFrame, table: ChunkTable) -> None:
        first_index, *other_indexes = (*table.indexes, table.key)
        valid_df = salted_join(
            get_valid_rows(parsed),
            rejected_files,
            ["file_name"],
            ["line_no"],
            "left_anti",
        )
        clustered_df = cluster_by_range(
            valid_df, list(dict.fromkeys([*first_index, *table.key, "line_no"]))
        ).select(*table.fields)
        loaded_df = publish(
            clustered_df,
            f"{target}/{table.name}",
            **bloom_filter_options(index[0] for index in other_indexes if index),
        )
        statistics = profile_columns(loaded_df).withColumn(
            "table_name", lit(table.name)
        )
        publish(statistics, f"{target}/{table.name}_statistics")

    report, *_ = run_concurrently(
        lines.sparkSession,
        partial(
            publish, _build_file_report(file_stats, rejected_files), f"{target}/report"
        ),
        partial(publish, rejected_files, f"{target}/rejected"),
        partial(
            publish, union_all(map(malformed_lines, staged_dfs)), f"{target}/quarantine"
        ),
        *(
            partial(load_table, parsed, table)
            for parsed, table in zip(staged_dfs, tables, strict=True)
        ),
    )
    release(*staged_dfs)
    return report


def load_schema(lines: DataFrame, target: str, schema: Schema) -> DataFrame:
    """Run `load_tables` with all constraints of `schema` enforced, and publish its `invalid_indexes`."""
    if not schema.tables:
        raise ValueError("the scripts have no CREATE TABLE statement")
    invalid_indexes = create_literal_df(
        lines.sparkSession, zip(schema.invalid_indexes), "statement string"
    )
    publish(invalid_indexes, f"{target}/invalid_indexes")
    return load_tables(lines, target, schema.tables, unique_keys=True)


def describe_columns(
    spark: SparkSession, target: str, tables: Sequence[ChunkTable]
) -> DataFrame:
    """Return the definition and stored row, null and distinct counts of every column loaded into `target`."""
    definitions = (
        (
            table.name,
            name,
            position,
            data_type,
            name not in table.required,
            any(name in index for index in table.indexes),
        )
        for table in tables
        for position, (name, data_type) in enumerate(table.fields.items(), start=1)
    )
    definition_schema = "table_name string, column_name string, position int, data_type string, nullable boolean, indexed boolean"
    stats_schema = "table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint"
    stats_paths = (
        get_current_folder(spark, f"{target}/{table.name}_statistics")
        for table in tables
    )
    stats_df = spark.read.schema(stats_schema).parquet(*stats_paths)
    renamed_df = stats_df.toDF(
        "table_name", "column_name", "rows_loaded", "nulls", "distinct_values"
    )
    return create_literal_df(spark, definitions, definition_schema).join(
        renamed_df, ["table_name", "column_name"]
    )


def read_table_lines(
    lines: DataFrame, table: ChunkTable, quarantine_path: str
) -> DataFrame:
    """Parse one table's chunk lines into typed rows, publishing malformed lines to `quarantine_path`."""
    parsed = _stage_table(lines, table)
    publish(malformed_lines(parsed), quarantine_path)
    return get_valid_rows(parsed)


def deduplicate_by_key(df: DataFrame, table: ChunkTable) -> DataFrame:
    """Keep the first row per non-null key by file name and line number, dropping duplicates from stale chunks."""
    # Spark limits each partition to one row per key before the shuffle for this window.
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY file_name, line_no)"
    )
    return (
        df.dropna(subset=list(table.key))
        .withColumn("_place", row_number)
        .where("_place = 1")
        .select(*table.fields)
    )


def load_clean_tables(
    lines: DataFrame, target: str, tables: Sequence[ChunkTable]
) -> dict[str, DataFrame]:
    """Publish each table's valid rows deduplicated by key, and the malformed lines as `quarantine`."""
    staged_dfs = _stage_tables(lines, tables)
    outputs = {
        table.name: deduplicate_by_key(get_valid_rows(parsed), table)
        for parsed, table in zip(staged_dfs, tables, strict=True)
    }
    outputs["quarantine"] = union_all(map(malformed_lines, staged_dfs))
    return dict(zip(outputs, publish_all(target, outputs), strict=True))


def aggregate_sales_by_state(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate sales and returns by the state of the customer's current address (null if unknown).

    Amounts are pre-aggregated by customer and then by address to avoid skewed join keys.
    """
    sum_exprs = [
        *sum_columns("lines"),
        *sum_derived_money_columns("sales_amt", "returns_amt"),
    ]
    join_condition = expr(
        "ss_item_sk = sr_item_sk AND ss_ticket_number = sr_ticket_number"
    )
    return (
        tables["store_sales"]
        .join(tables["store_returns"], join_condition, "left")
        .groupBy("ss_customer_sk")
        .agg(
            count("*").alias("lines"),
            sum_derived_money(expr("ss_quantity * ss_sales_price")).alias("sales_amt"),
            sum_stored_money("sr_return_amt").alias("returns_amt"),
        )
        .join(tables["customer"], expr("ss_customer_sk = c_customer_sk"), "left")
        .groupBy("c_current_addr_sk")
        .agg(count("ss_customer_sk").alias("customers"), *sum_exprs)
        .join(
            tables["customer_address"],
            expr("c_current_addr_sk = ca_address_sk"),
            "left",
        )
        .groupBy("ca_state")
        .agg(F.sum("customers").alias("customers"), *sum_exprs)
        .select("ca_state", "lines", "customers", "sales_amt", "returns_amt")
    )
