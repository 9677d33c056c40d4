"""Find chunk files that violate a primary key when files are loaded atomically in file name order.

Only conflicts with *loaded* files count, so each rejection can depend on earlier ones. Keys are grouped once across
all tables, which reduces the problem to the few sets of files that share a key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, inline, sha2, struct, to_json

from benchlake.operators.frames import union_all
from benchlake.session import stage, stage_and_count
from benchlake.sources.chunks import ChunkTable


def _find_key_conflicts(
    parsed_dfs: Sequence[DataFrame], tables: Sequence[ChunkTable]
) -> DataFrame:
    """Return the distinct sets of files that contain a duplicate key, as (clash, file_name, twice)."""
    keys = union_all(
        df.where("well_formed").select(
            "table_name", to_json(struct(*table.key)).alias("key"), "file_name"
        )
        for df, table in zip(parsed_dfs, tables, strict=True)
        if table.key
    )
    keys_per_file = keys.groupBy("table_name", "key", "file_name").agg(
        (count("*") > 1).alias("twice")
    )
    files_per_key = keys_per_file.groupBy("table_name", "key").agg(
        expr("sort_array(array_agg(struct(file_name, twice))) files")
    )
    conflicts = (
        files_per_key.where("size(files) > 1 OR files[0].twice")
        .select("files")
        .distinct()
    )
    return conflicts.select(sha2(to_json("files"), 256).alias("clash"), inline("files"))


def find_files_with_duplicate_keys(
    parsed_dfs: Sequence[DataFrame],
    tables: Sequence[ChunkTable],
    rejected_files: DataFrame,
) -> DataFrame:
    """Return (file_name, reason) for files with a key duplicated internally or in a loaded file.

    Ignores `rejected_files`. Each pass accepts files that sort first in all their conflict sets and rejects the
    other files in those sets.
    """
    conflicts = stage(
        _find_key_conflicts(parsed_dfs, tables).join(
            rejected_files, "file_name", "left_anti"
        )
    )
    rejections = [
        conflicts.where("twice")
        .selectExpr("file_name", "'repeats_own_key' AS reason")
        .distinct()
    ]
    while True:
        conflicts = conflicts.join(rejections[-1], "file_name", "left_anti").select(
            "clash", "file_name"
        )
        for window_expr in (
            "file_name = min(file_name) OVER (PARTITION BY clash) AS leads",
            "bool_and(leads) OVER (PARTITION BY file_name) AS loads",
            "bool_or(loads) OVER (PARTITION BY clash) AND NOT loads AS loses",
        ):
            conflicts = conflicts.selectExpr("*", window_expr)
        conflicts, rejected_count = stage_and_count(conflicts, "loses")
        if not rejected_count:
            return union_all(rejections)
        rejections.append(
            conflicts.where("loses")
            .selectExpr("file_name", "'repeats_loaded_key' AS reason")
            .distinct()
        )
