"""Table layout for data skipping: in place of an index, lookups prune sorted files by their statistics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from benchlake.sources.snapshots import write_version

MIN_FILES = 16
MAX_FILE_ROWS = 20_000_000


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort `df`. End `columns` with a unique key so that a skewed value can span partitions."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def bloom_filter_options(columns: Iterable[str]) -> dict[str, str]:
    """Return Bloom filter writer options, so that point lookups on unsorted columns can skip row groups."""
    column_options = {
        f"parquet.bloom.filter.enabled#{column}": "true" for column in columns
    }
    return {"parquet.bloom.filter.adaptive.enabled": "true", **column_options}


def rewrite_clustered(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Publish `df` as files with disjoint ranges, targeting at least `MIN_FILES`, and verify the row count."""
    expected_count = df.count()
    rows_per_file = max(1, min(MAX_FILE_ROWS, expected_count // MIN_FILES + 1))
    folder = write_version(
        cluster_by_range(df, columns), table, maxRecordsPerFile=str(rows_per_file)
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    actual_count = written_df.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"{folder} holds {actual_count} rows instead of {expected_count}"
        )
    return written_df
