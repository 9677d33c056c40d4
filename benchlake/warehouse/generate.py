"""Generate a sales fact table of any size in independent slices and write it as chunk files."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, date_add, expr, lit, pmod, xxhash64

from benchlake.operators.ordered import number_rows_without_shuffle
from benchlake.sources.chunks import ChunkTable, format_chunk_line
from benchlake.sources.files import PARTS_FOLDER
from benchlake.sources.snapshots import write_version

GENERATED_SALES = ChunkTable(
    "generated_sales",
    {"row_id": "bigint", "item_sk": "bigint", "quantity": "int", "sold_date": "date"},
    ("row_id",),
)
FIRST_DAY = date(2019, 1, 1)
LAST_DAY = date(2022, 12, 31)
MAX_QUANTITY = 100
ROWS_PER_TASK = 5_000_000


def generate_sales(
    items: DataFrame,
    num_rows: int,
    num_slices: int,
    seed: int,
    child: int | None = None,
) -> DataFrame:
    """Generate rows 1 to `num_rows`, with the slice number in a `child` column. Pass `child` for a single slice.

    Values are derived by hashing the row ID and the seed, so the output is deterministic regardless of
    slice count, task count or task retries.
    """
    partitioned_items = items.select(
        col("i_item_sk").alias("item_sk")
    ).repartitionByRange("item_sk")
    item_lookup, item_count = number_rows_without_shuffle(
        partitioned_items, ["item_sk"], "item_no"
    )
    if num_rows and not item_count:
        raise ValueError("there are no items to sell")

    def hash_to_bucket(salt: str, num_buckets: int) -> Column:
        return pmod(
            xxhash64("row_id", lit(seed).cast("bigint"), lit(salt)),
            lit(max(num_buckets, 1)),
        )

    def get_first_row_id(slice_number: int) -> int:
        return -(-(slice_number - 1) * num_rows // num_slices) + 1

    start, end = (
        (1, num_rows + 1)
        if child is None
        else (get_first_row_id(child), get_first_row_id(child + 1))
    )
    row_ids = items.sparkSession.range(
        start, end, 1, max(num_slices, (end - start) // ROWS_PER_TASK)
    ).toDF("row_id")
    generated = row_ids.select(
        "row_id",
        expr(f"int((row_id - 1) * {num_slices} div {max(num_rows, 1)} + 1) AS child"),
        (hash_to_bucket("item", item_count) + 1).alias("item_no"),
        (hash_to_bucket("quantity", MAX_QUANTITY) + 1).cast("int").alias("quantity"),
        date_add(
            lit(FIRST_DAY),
            hash_to_bucket("day", (LAST_DAY - FIRST_DAY).days + 1).cast("int"),
        ).alias("sold_date"),
    )
    return generated.join(item_lookup, "item_no").select(
        "row_id", "child", "item_sk", "quantity", "sold_date"
    )


def write_chunks(df: DataFrame, table: ChunkTable, num_slices: int, target: str) -> str:
    """Write each `child` slice of `df` as the chunk `<table>_<child>_<num_slices>.dat`, replacing earlier chunks.

    Each chunk is a directory of part files, so large chunks are written in parallel. Returns the output directory.
    """
    chunk_name = concat(lit(f"{table.name}_"), "child", lit(f"_{num_slices}.dat"))
    lines = df.select(
        chunk_name.alias(PARTS_FOLDER),
        format_chunk_line(df, list(table.fields)).alias("line"),
    )
    return write_version(lines, target, file_format="text", partition_by=[PARTS_FOLDER])
