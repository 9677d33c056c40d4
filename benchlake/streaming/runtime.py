"""Shared streaming utilities: landing folder sources, micro-batch processing and deduplication.

Rows can arrive days late or more than once, and no data may be lost, so a watermark can't be used to expire state.
A state store would therefore grow without bound. Deduplication keys are kept in a journal instead, and each batch
reads only the dates it contains.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from benchlake.session import materialize, run_concurrently
from benchlake.sources.files import (
    FILES_PER_BATCH,
    is_file,
    find_missing_files,
    read_small_text,
)
from benchlake.sources.journals import Journal, get_distinct_unseen_rows
from benchlake.sources.tables import SCHEMAS

# A foreachBatch callback that takes the batch DataFrame and batch id.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Landing:
    """A landing folder of uniquely named Parquet files, or a single file. `files_per_batch` caps the batch size."""

    location: str
    files_per_batch: int = FILES_PER_BATCH

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Read this source as a stream, using the schema of `table`.

        Files are included regardless of age.
        """
        folder, _, name = self.location.rpartition("/")
        # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
        source_path = (
            f"{folder or '.'}/{{{name}}}"
            if is_file(spark, self.location)
            else self.location
        )
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        return (
            spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(source_path)
        )


def _read_source_offsets(
    spark: SparkSession, progress: str, batch_id: int
) -> list[int]:
    """Read a batch's end offset for each source from the checkpoint offset log, skipping the two header lines."""
    lines = read_small_text(spark, f"{progress}/offsets/{batch_id}").splitlines()[2:]
    return [-1 if line == "-" else json.loads(line)["logOffset"] for line in lines]


def _list_batch_files(spark: SparkSession, progress: str, batch_id: int) -> list[str]:
    end_offsets = _read_source_offsets(spark, progress, batch_id)
    start_offsets = (
        _read_source_offsets(spark, progress, batch_id - 1)
        if batch_id
        else [-1] * len(end_offsets)
    )
    files = []
    for source_id, (start, end) in enumerate(
        zip(start_offsets, end_offsets, strict=True)
    ):
        for offset in range(start + 1, end + 1):
            log_glob = f"{progress}/sources/{source_id}/{{{offset},{offset}.compact}}"
            log_entries = spark.read.json(
                log_glob, "path string, batchId bigint"
            ).where(col("batchId") == offset)
            files += [row.path for row in log_entries.collect()]
    return files


def drain(
    stream: DataFrame, progress: str, handle: BatchHandler, mode: str = "append"
) -> None:
    """Process all available batches with `handle`, then stop. The next call resumes from the `progress` checkpoint.

    The last batch is replayed after an interruption, so `handle` must be idempotent. A batch fails if any of its
    source files is missing, because Spark would otherwise skip the file silently, regardless of its options.
    """

    def check_and_process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = stream.sparkSession
        if missing := find_missing_files(
            spark, _list_batch_files(spark, progress, batch_id)
        ):
            raise FileNotFoundError(
                f"{len(missing)} files went before they were processed, such as {missing[0]}"
            )
        handle(batch, batch_id)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(check_and_process_batch)
        .option("checkpointLocation", progress)
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def drain_deduplicated(
    stream: DataFrame, key: Sequence[str], target: str, handle: BatchHandler
) -> None:
    """Like `drain`, but deduplicate rows on `key` within and across batches.

    The stream must have a date column `day`. The checkpoint and seen keys are stored in `target`. A replayed batch
    ignores the keys from its earlier attempt, so it passes the same rows to `handle` again.
    """
    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in stream.select(*key).dtypes
    )
    seen_keys = Journal(
        f"{target}/seen", f"{key_schema}, day date, batch_id bigint", "day"
    )

    def process_new_rows(batch: DataFrame, batch_id: int) -> None:
        new_rows = materialize(
            get_distinct_unseen_rows(
                batch, key, seen_keys, where=f"batch_id < {batch_id}"
            )
        )
        run_concurrently(
            batch.sparkSession,
            lambda: seen_keys.append(
                new_rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
            ),
            lambda: handle(new_rows, batch_id),
        )

    drain(stream, f"{target}/progress", process_new_rows)
