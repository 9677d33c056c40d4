"""Schemas and readers for the tables in a data folder.

A table is stored at `<name>.parquet` as a single file, a folder of files, or a versioned snapshot table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from benchlake.sources.files import get_file_count_and_size
from benchlake.sources.snapshots import get_current_folder

KERNEL_SCHEMA = """kernel_nr_requests int, kernel_max_sectors_kb int, kernel_read_ahead_kb int,
    kernel_queue_depth int, kernel_io_scheduler string, kernel_wbt_lat_usec int, kernel_rotational int,
    kernel_mqdeadline_fifo_batch int, kernel_mqdeadline_writes_starved int, kernel_bfq_low_latency int"""

SCHEMAS = {
    # Results store
    "vm_types": """id bigint, instance_type string, ncpu int, memory_gib int, max_iops int, max_tput_mbps int,
        default_max_sectors_kb int, default_nr_requests int, default_read_ahead_kb int, default_queue_depth int,
        default_scheduler string, default_wbt_lat_usec int""",
    "disk_types": """id bigint, size_gb int, provisioned_iops int, burst_iops int, provisioned_tput_mbps int,
        burst_tput_mbps int""",
    "runs": f"""id bigint, schedtool boolean, settings bigint, workload_id bigint, disk_id bigint,
        disk_device string, vm_id bigint, nr_hw_queues int, {KERNEL_SCHEMA}, data string""",
    # Benchmark host inputs and outputs
    "config_files": "path string, body string",
    "bench_hosts": """host_id bigint, host_name string, instance_type string, disk_size_gb int, lun int,
        caching string, formula_id bigint, workload_id bigint, workload_size string, agenda string,
        revision string, repository string, play_vars string, calc_stdout string""",
    "planned_runs": f"""plan_id bigint, sweep_id bigint, host_id bigint, planned_at timestamp_ntz, position int,
        result_file string, schedtool boolean, settings bigint, nr_hw_queues int, {KERNEL_SCHEMA}""",
    "result_files": "file_id bigint, play string, file_name string, landed_at timestamp_ntz, body string",
    "run_staging": "landing_id bigint, file_name string, landed_at timestamp_ntz, index_data string, run_data string",
    "timing_logs": """session_id bigint, host_name string, revision string, scale_gb int, file_name string,
        line_no int, logged_at timestamp_ntz, line string""",
    # Decision-support benchmark kit: chunk files (split across two tables) and scripts
    "dat_lines": "file_name string, line_no bigint, raw binary",
    "more_dat_lines": "file_name string, line_no bigint, raw binary",
    "suite_files": "path string, body string",
    # Retail schema of the decision-support workload
    "item_dim": """i_item_sk bigint, i_item_id string, i_item_desc string, i_category string, i_class string,
        i_brand string, i_manufact_id bigint, i_current_price decimal(7,2)""",
    "channel_sales": """order_number bigint, channel string, item_sk bigint, sold_date date, ship_date date,
        customer_sk bigint, outlet_sk bigint, warehouse_sk bigint, promo_sk bigint, quantity int,
        list_price decimal(7,2), sales_price decimal(7,2), ext_discount_amt decimal(7,2),
        ext_sales_price decimal(7,2), net_profit decimal(7,2)""",
    "channel_returns": """order_number bigint, channel string, item_sk bigint, returned_date date,
        customer_sk bigint, outlet_sk bigint, return_quantity int, return_amt decimal(7,2),
        refunded_cash decimal(7,2), net_loss decimal(7,2)""",
    "inventory": "item_sk bigint, warehouse_sk bigint, inv_date date, quantity_on_hand int",
    # Wholesale schema of the decision-support workload
    "lineitem": """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

# Key columns of the tables that contain text to parse.
ROW_KEYS = {
    "runs": ("id",),
    "run_staging": ("landing_id",),
    "bench_hosts": ("host_id",),
    "dat_lines": ("file_name", "line_no"),
}
ROW_GROUP_BYTES = 128 * 1024**2
MIN_DEALT_BYTES = 1024**2


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def resolve_table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the file or folder that holds a table's current data."""
    location = table_path(data_dir, name)
    return get_current_folder(spark, location) or location


def read_with_schema(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the Parquet data at `location`, enforcing the declared schema of the table `name`."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(get_current_folder(spark, location) or location)
        .to(schema)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data folder, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if needed, for a job that parses the text in every row."""
    return repartition_if_needed(
        read_table(spark, data_dir, name),
        resolve_table_location(spark, data_dir, name),
        ROW_KEYS[name],
    )


def repartition_if_needed(
    rows: DataFrame, location: str, key: Sequence[str]
) -> DataFrame:
    """Repartition the rows read from `location` across all cores if its file layout would leave most idle.

    Each row group is read by a single task. The shuffle is skipped if the table is too small to benefit,
    or large enough to have a row group for every core.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_files, size_bytes = get_file_count_and_size(rows.sparkSession, location)
    scan_tasks = max(num_files, size_bytes // ROW_GROUP_BYTES)
    return (
        rows.repartition(num_cores, *key)
        if size_bytes >= MIN_DEALT_BYTES and 2 * scan_tasks < num_cores
        else rows
    )
