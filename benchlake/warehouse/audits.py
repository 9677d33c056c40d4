"""Pre- and post-load data quality checks: chunk completeness, key uniqueness and referential integrity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, regexp_extract, when

from benchlake.operators.frames import create_literal_df
from benchlake.operators.keys import UniqueKey, ForeignKey, audit_keys
from benchlake.sources.chunks import (
    CHUNK_NAME_PATTERN,
    ChunkTable,
    parse_chunks,
    get_valid_rows,
)
from benchlake.warehouse.definitions import CHUNK_TABLES
from benchlake.workload.schema import LINE_KEY

_PRIMARY_KEYS = {table.name: UniqueKey(table.name, table.key) for table in CHUNK_TABLES}
CHUNK_CONSTRAINTS = {
    **{f"{name}_key": key for name, key in _PRIMARY_KEYS.items()},
    "customer_to_address": ForeignKey(
        UniqueKey("customer", ("c_current_addr_sk",)), _PRIMARY_KEYS["customer_address"]
    ),
    "sales_to_customer": ForeignKey(
        UniqueKey("store_sales", ("ss_customer_sk",)), _PRIMARY_KEYS["customer"]
    ),
    "returns_to_sales": ForeignKey(
        _PRIMARY_KEYS["store_returns"], _PRIMARY_KEYS["store_sales"]
    ),
}

_ITEM_KEY = UniqueKey("item_dim", ("i_item_sk",))
LOADED_REFERENCES = {
    "sales_item": ForeignKey(UniqueKey("channel_sales", ("item_sk",)), _ITEM_KEY),
    "returns_item": ForeignKey(UniqueKey("channel_returns", ("item_sk",)), _ITEM_KEY),
    "inventory_item": ForeignKey(UniqueKey("inventory", ("item_sk",)), _ITEM_KEY),
    "returns_sale": ForeignKey(
        UniqueKey("channel_returns", LINE_KEY), UniqueKey("returned_sales", LINE_KEY)
    ),
    "runs_vm": ForeignKey(
        UniqueKey("runs", ("vm_id",)), UniqueKey("vm_types", ("id",))
    ),
    "runs_disk": ForeignKey(
        UniqueKey("runs", ("disk_id",)), UniqueKey("disk_types", ("id",))
    ),
}
LOADED_TABLES = (
    "channel_sales",
    "channel_returns",
    "inventory",
    "item_dim",
    "runs",
    "vm_types",
    "disk_types",
)


def check_chunk_completeness(
    lines: DataFrame, tables: Sequence[ChunkTable]
) -> DataFrame:
    """Check that each chunk has exactly one file, per table and chunk count (`children`) parsed from the file names.

    A `missing` chunk would cause silent data loss. `surplus` files duplicate a chunk or have an out-of-range number,
    and `other_sets` are left over from runs with a different chunk count; both cause duplicate keys.
    A table with no chunks gets a single row marked incomplete, with zero files and a null `children`.
    """
    chunk_no, chunk_count = (
        regexp_extract("file_name", CHUNK_NAME_PATTERN, group).try_cast("int")
        for group in (2, 3)
    )
    present_count = count_distinct(when(chunk_no.between(1, chunk_count), chunk_no))
    chunk_sets_df = (
        lines.where("table_name IS NOT NULL")
        .groupBy("table_name", "file_name")
        .count()
        .groupBy("table_name", chunk_count.alias("children"))
        .agg(
            count("*").alias("files"),
            F.sum("count").alias("lines"),
            present_count.alias("present"),
        )
    )
    return (
        create_literal_df(
            lines.sparkSession, ([table.name] for table in tables), "table_name string"
        )
        .join(chunk_sets_df, "table_name", "left")
        .fillna(0, ["files", "lines", "present"])
        .selectExpr(
            "* EXCEPT (present)",
            "children - present AS missing",
            "files - present AS surplus",
            "children <=> present AND files = present AS complete",
            "count(*) OVER (PARTITION BY table_name) - 1 AS other_sets",
        )
    )


def audit_chunks(lines: DataFrame) -> DataFrame:
    """Validate primary and foreign keys on well-formed chunk rows, returning `checked` and `failed` counts per constraint."""
    tables = {
        table.name: get_valid_rows(parse_chunks(lines, table)) for table in CHUNK_TABLES
    }
    return audit_keys(tables, CHUNK_CONSTRAINTS).selectExpr(
        "name AS check_name", "checked", "failed"
    )


def audit_loaded_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count child rows, orphan rows and orphan keys for each foreign key `relation` among the `LOADED_TABLES`."""
    # Sales keys are unique, so pre-aggregation would not reduce them; keep only the sales that have a return.
    returned_sales_df = tables["channel_sales"].join(
        tables["channel_returns"], list(LINE_KEY), "left_semi"
    )
    return audit_keys(
        {**tables, "returned_sales": returned_sales_df}, LOADED_REFERENCES
    ).selectExpr(
        "name AS relation",
        "rows AS child_rows",
        "failed AS orphan_rows",
        "failed_keys AS orphan_keys",
    )
