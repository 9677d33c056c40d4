"""Merge-on-read tables that support streaming upserts without a full rewrite on every batch."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from benchlake.sources.snapshots import (
    get_current_folder,
    get_current_label,
    write_version,
)

COMPACT_AFTER = 32


@dataclass(frozen=True)
class MergedTable:
    """A base snapshot plus per-batch deltas, which `merge` reduces to one row per key on read.

    Each batch writes only its own delta. Every `COMPACT_AFTER` batches the deltas are compacted into a new base,
    which bounds the merge cost for readers.
    """

    location: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def _changes(self, batch_id: int) -> str:
        return f"{self.location}/changes/{batch_id}"

    def _folded_batches(self, spark: SparkSession) -> int:
        return int(get_current_label(spark, f"{self.location}/base") or 0)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the merged table, which is empty before the first batch."""
        delta_folders = (
            get_current_folder(spark, self._changes(batch_id))
            for batch_id in count(self._folded_batches(spark))
        )
        folders = [
            get_current_folder(spark, f"{self.location}/base"),
            *takewhile(bool, delta_folders),
        ]
        return self.merge(
            spark.read.schema(self.schema).parquet(*filter(None, folders))
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changes. Batch ids must be consecutive from 0; a replayed batch overwrites its delta."""
        spark = changes.sparkSession
        write_version(changes, self._changes(batch_id))
        if batch_id + 1 - self._folded_batches(spark) >= COMPACT_AFTER:
            write_version(
                self.read(spark), f"{self.location}/base", label=str(batch_id + 1)
            )
