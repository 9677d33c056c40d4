"""Field-level reconciliation of a table against the files it should match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline_outer, isnull, lit, struct, when

from benchlake.functions.json_text import build_struct


def reconcile(
    table_df: DataFrame, file_df: DataFrame, join_key: str, fields: Sequence[str]
) -> DataFrame:
    """Return the discrepancies between two DataFrames that share a non-null `join_key` and the numeric `fields`.

    Matched rows produce one `differs` row per mismatched field, with `table_value` and `file_value`. Unmatched
    rows are reported as `only_table` or `only_file`. The table's other columns are passed through.
    """
    passthrough_cols = [
        column
        for column in table_df.columns
        if column != join_key and column not in fields
    ]
    left = table_df.select(join_key, *passthrough_cols, struct(*fields).alias("_table"))
    right = file_df.select(join_key, struct(*fields).alias("_file"))
    value_pairs = [
        build_struct(
            field=lit(field),
            table_value=col("_table")[field].cast("double"),
            file_value=col("_file")[field].cast("double"),
        )
        for field in fields
    ]
    issue = (
        when(isnull("_file"), "only_table")
        .when(isnull("_table"), "only_file")
        .otherwise("differs")
    )
    mismatches = F.filter(
        array(*value_pairs), lambda pair: ~pair.table_value.eqNullSafe(pair.file_value)
    )
    return (
        left.join(right, join_key, "full")
        .select(
            join_key,
            *passthrough_cols,
            issue.alias("issue"),
            inline_outer(when(issue == "differs", mismatches))
        )
        .where("issue != 'differs' OR field IS NOT NULL")
    )
