"""Run table inspection: duplicate detection, job parsing, and field profiling of its schemaless documents."""

import json
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, struct, to_json

from benchlake.functions.dates import from_epoch_seconds
from benchlake.functions.text import fingerprint
from benchlake.operators.joins import hot_key_join
from benchlake.session import materialize
from benchlake.sources.documents import DIRECTIONS, explode_jobs, with_jobs

# Mapping from output column suffix to source field in each read and write block.
BLOCK_COLUMNS = {
    "bw": "bw",
    "iops": "iops",
    "bytes": "io_bytes",
    "mean_ns": "clat_ns.mean",
}


def find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Find runs that match a lower-id run on all other columns, with the lowest id (`kept_id`) and count (`copies`)."""
    metadata_json = to_json(struct(*runs.drop("id", "data").columns))
    fingerprints_df = materialize(
        runs.select("id", fingerprint(concat(metadata_json, "data")).alias("content"))
    )
    groups_df = fingerprints_df.groupBy("content").agg(
        F.min("id").alias("kept_id"), F.count("*").alias("copies")
    )
    duplicates_df = hot_key_join(
        fingerprints_df, groups_df.where("copies > 1"), ["content"], spread_by=["id"]
    )
    return duplicates_df.where("id != kept_id").select("id", "kept_id", "copies")


def parse_result_jobs(runs: DataFrame) -> DataFrame:
    """Parse each run's document into one typed row per job."""
    parsed_df = with_jobs(
        runs,
        block_fields="bw: bigint, iops: double, io_bytes: bigint, clat_ns: struct<mean: double>",
        job_fields="jobname: string, error: int, `job options`: struct<rw: string>",
    )
    return explode_jobs(parsed_df).select(
        col("id").alias("run_id"),
        "job_no",
        from_epoch_seconds(col("timestamp")).alias("run_time"),
        "job.jobname",
        "job.error",
        "job.`job options`.rw",
        *(
            col(f"job.{direction}.{field}").alias(f"{direction}_{suffix}")
            for direction in DIRECTIONS
            for suffix, field in BLOCK_COLUMNS.items()
        ),
    )


def profile_json_fields(
    runs: DataFrame, opaque_fields: Sequence[str] = ("bins",)
) -> DataFrame:
    """Count `occurrences` and containing `documents` per tool version, field path and JSON type.

    Fields in `opaque_fields` are counted but not traversed, since their keys are data. Built-in functions
    can't traverse to arbitrary depth, so this runs in Python. Each batch is pre-aggregated where it is read,
    and only the partial counts are shuffled. Documents that aren't JSON objects are skipped.
    """
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }
    arrow_schema = pa.schema(
        {
            "tool_version": pa.string(),
            "path": pa.string(),
            "kind": pa.string(),
            "occurrences": pa.int64(),
            "documents": pa.int64(),
        }
    )

    # Both functions are nested so that they are pickled by value and executors don't need this package installed.
    def iter_fields(document: dict) -> Iterator[tuple[str, str]]:
        stack = [(None, document)]
        while stack:
            path, container = stack.pop()
            if isinstance(container, list):
                stack.extend(
                    (f"{path}[]", element)
                    for element in container
                    if isinstance(element, dict | list)
                )
                continue
            for key, value in container.items():
                field_path = key if path is None else f"{path}.{key}"
                yield field_path, json_types.get(type(value), "null")
                if isinstance(value, dict | list) and key not in opaque_fields:
                    stack.append((field_path, value))

    def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            field_counts, doc_counts = Counter(), Counter()
            for text in batch["data"].to_pylist():
                try:
                    document = json.loads(text or "")
                except (ValueError, RecursionError):
                    continue
                if isinstance(document, dict):
                    version = document.get("tool version")
                    version = (
                        version
                        if version is None or isinstance(version, str)
                        else json.dumps(version)
                    )
                    field_keys = [(version, *field) for field in iter_fields(document)]
                    field_counts.update(field_keys)
                    doc_counts.update(set(field_keys))
            rows = [
                dict(zip(arrow_schema.names, (*key, count, doc_counts[key])))
                for key, count in field_counts.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    partial_counts_df = runs.select("data").mapInArrow(
        count_fields,
        "tool_version string, path string, kind string, occurrences bigint, documents bigint",
    )
    return partial_counts_df.groupBy("tool_version", "path", "kind").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")
    )
