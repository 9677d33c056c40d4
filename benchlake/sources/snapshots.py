"""Versioned snapshot tables, fully replaced on each write.

Each write goes to a new version folder, and readers use the latest complete version. An interrupted
write therefore leaves the previous snapshot intact, and a job can read the table it is replacing. Nothing
is deleted: expiring superseded versions is left to the storage retention policy.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from benchlake.session import run_concurrently
from benchlake.sources.files import exists, list_names_descending

_VERSION_PATTERN = re.compile(r"v(\d{8})(?:-(.+))?")
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _list_versions_descending(spark: SparkSession, table: str) -> Iterator[re.Match]:
    return filter(
        None,
        map(_VERSION_PATTERN.fullmatch, list_names_descending(spark, table, "v[0-9]*")),
    )


def _find_latest_complete_version(spark: SparkSession, table: str) -> re.Match | None:
    versions = _list_versions_descending(spark, table)
    return next(
        (
            version
            for version in versions
            if exists(spark, f"{table}/{version[0]}/_SUCCESS")
        ),
        None,
    )


def write_version(
    rows: DataFrame,
    table: str,
    *,
    label: str | None = None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> str:
    """Write `rows` as a new version of `table`, creating the table if needed, and return the version's folder."""
    next_version = 1 + next(
        (
            int(version[1])
            for version in _list_versions_descending(rows.sparkSession, table)
        ),
        0,
    )
    folder = f"{table}/v{next_version:08d}" + (f"-{label}" if label else "")
    rows.write.save(
        folder,
        file_format,
        "errorifexists",
        list(partition_by) or None,
        **_SUCCESS_MARKER_OPTIONS,
        **options,
    )
    return folder


def publish(
    rows: DataFrame, table: str, *, label: str | None = None, **options: str
) -> DataFrame:
    """Write `rows` as a new version of the Parquet table `table` and read that version back."""
    folder = write_version(rows, table, label=label, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def publish_all(target_dir: str, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Publish several tables concurrently under `target_dir` and return them in input order."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        *(partial(publish, df, f"{target_dir}/{name}") for name, df in tables.items()),
    )


def get_current_folder(spark: SparkSession, table: str) -> str | None:
    """Return the folder of the latest complete version, or None if there is none."""
    version = _find_latest_complete_version(spark, table)
    return f"{table}/{version[0]}" if version else None


def get_current_label(spark: SparkSession, table: str) -> str | None:
    """Return the label of the latest complete version, if any."""
    version = _find_latest_complete_version(spark, table)
    return version[2] if version else None


def read_current(
    spark: SparkSession, table: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read the latest complete version of a Parquet table. If `schema` is given, a missing table reads as empty."""
    folder = get_current_folder(spark, table)
    if schema is not None:
        return spark.read.schema(schema).parquet(*([folder] if folder else []))
    if folder is None:
        raise FileNotFoundError(f"{table} has no complete version")
    return spark.read.parquet(folder)
