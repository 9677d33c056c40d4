"""Tests for the output and failure recovery of the result store's jobs, using synthetic landing data."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import isnull

from benchlake.sources import files
from benchlake.sources.journals import Journal
from benchlake.sources.snapshots import publish, read_current
from benchlake.sources.tables import read_table, read_tables, table_path
from benchlake.store import dimensions, inspection, landing
from benchlake.store.ingest import ResultStore, ingest_folder
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    write_table,
)

STAGING_ROWS = awkward.tables(seed=7)["run_staging"]


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    lookups = read_tables(spark, awkward_dir, "vm_types", "disk_types", "config_files")
    return ResultStore(str(tmp_path / "runs"), str(tmp_path / "quarantine"), *lookups)


def test_replace_dimension_stores_valid_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    candidates_df = dimensions.build_vm_candidates(
        read_table(spark, awkward_dir, "config_files")
    )
    snapshots = []
    for _ in range(2):
        dimensions.replace_dimension(candidates_df, str(tmp_path), "vm_types")
        snapshots.append(
            collect_sorted_rows(read_table(spark, str(tmp_path), "vm_types"))
        )
    assert snapshots[0] == snapshots[1]
    assert [row[:2] for row in snapshots[0]] == [
        (1, "New"),
        (2, "Zürich"),
        (3, "small"),
    ]

    rejected_df = read_current(spark, table_path(str(tmp_path), "vm_types_rejected"))
    violations = dict(rejected_df.select("instance_type", "violations.field").collect())
    assert violations["large"] == ["default_queue_depth"] and violations["twice"] == [
        "default_scheduler"
    ]


def test_merge_vm_limits_is_idempotent(spark, awkward_dir, tmp_path):
    vm_types_df, config_files_df = read_tables(
        spark, awkward_dir, "vm_types", "config_files"
    )
    first_merge_df = publish(
        dimensions.merge_vm_limits(vm_types_df, config_files_df), str(tmp_path)
    )
    second_merge_df = publish(
        dimensions.merge_vm_limits(first_merge_df, config_files_df), str(tmp_path)
    )
    assert collect_sorted_rows(second_merge_df.drop("action")) == collect_sorted_rows(
        first_merge_df.drop("action")
    )
    assert {row.action for row in second_merge_df.collect()} == {"unchanged", "kept"}
    assert (
        second_merge_df.where("instance_type = 'New'").first().default_nr_requests
        == 128
    )


def test_ingest_deduplicates_overlapping_batches_and_preserves_raw_json(
    spark, store, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "archive"
    for batch in (STAGING_ROWS[:300], STAGING_ROWS[200:], STAGING_ROWS):
        write_table(landing_dir / "results.parquet", "run_staging", batch)
        ingest_folder(spark, str(landing_dir), store, str(archive_dir))
    ingest_folder(spark, str(landing_dir), store, str(archive_dir))

    assert_matches_sql(
        store.outcomes(spark).drop("landed_day"), "ingest_results", awkward_dir
    )
    staging_by_id = {row["landing_id"]: row for row in STAGING_ROWS}
    runs = store.runs.read(spark).collect()
    assert sorted(run.id for run in runs) == list(range(1, len(runs) + 1))
    assert all(run.data == staging_by_id[run.landing_id]["run_data"] for run in runs)
    assert all(
        row.index_data == staging_by_id[row.landing_id]["index_data"]
        for row in store.rejects.read(spark).collect()
    )
    assert (
        not list(landing_dir.glob("*.parquet"))
        and len(list(archive_dir.glob("*/*.parquet"))) == 3
    )


def test_partial_write_skips_archiving_and_retry_adds_no_duplicates(
    spark, store, awkward_dir, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    archive_dir = str(tmp_path / "archive")
    write_table(landing_dir / "results.parquet", "run_staging", STAGING_ROWS)
    original_append = Journal.append

    def fail_quarantine_append(journal, df):
        if journal.location == store.quarantine:
            raise OSError("stopped")
        original_append(journal, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", fail_quarantine_append)
        ingest_folder(spark, str(landing_dir), store, archive_dir)
    stored_rows = collect_sorted_rows(store.runs.read(spark).select("id", "landing_id"))
    assert stored_rows and (landing_dir / "results.parquet").exists()

    ingest_folder(spark, str(landing_dir), store, archive_dir)
    assert_same_rows(store.runs.read(spark).select("id", "landing_id"), stored_rows)
    assert_matches_sql(
        store.outcomes(spark).drop("landed_day"), "ingest_results", awkward_dir
    )
    assert store.rejects.read(spark).where(isnull("reason")).isEmpty()


def test_id_sequence_continues_from_externally_populated_runs_table(
    spark, store, awkward_dir, tmp_path
):
    staging_df = read_table(spark, awkward_dir, "run_staging")
    store.add(staging_df.where("landing_id < 100"))
    store_copy = replace(store, target=str(tmp_path / "copy"))
    store_copy.runs.append(store.runs.read(spark))
    store_copy.add(staging_df)
    ids = [run.id for run in store_copy.runs.read(spark).collect()]
    assert (
        sorted(ids) == list(range(1, len(ids) + 1))
        and len(ids) > store.runs.read(spark).count() > 0
    )


def test_files_are_stored_and_archived_in_bounded_batches(
    spark, store, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "FILES_PER_BATCH", 2)
    for file_no in range(3):
        write_table(
            tmp_path / "landing" / f"{file_no}.parquet",
            "run_staging",
            STAGING_ROWS[file_no::3],
        )
    ingest_folder(spark, str(tmp_path / "landing"), store, str(tmp_path / "archive"))
    assert sorted(
        len(list(batch_dir.glob("*.parquet")))
        for batch_dir in (tmp_path / "archive").iterdir()
    ) == [1, 2]
    assert_matches_sql(
        store.outcomes(spark).drop("landed_day"), "ingest_results", awkward_dir
    )


def test_sweep_files_are_staged_and_indexed_exactly_once_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = read_tables(
        spark, awkward_dir, "result_files", "planned_runs", "bench_hosts"
    )
    output_dirs = str(tmp_path / "landing"), str(tmp_path / "index")

    def fail_append(journal, df):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", fail_append)
        landing.land_sweep_files(*tables, *output_dirs)
    for _ in range(2):
        index = {
            row.file_id: row
            for row in landing.land_sweep_files(*tables, *output_dirs).collect()
        }

    body_by_id = dict(tables[0].select("file_id", "body").collect())
    staged_rows = spark.read.parquet(output_dirs[0]).collect()
    for row in staged_rows:
        assert json.loads(row.index_data) == {
            field: index[row.landing_id][field] for field in landing.INDEX_FIELDS
        }
        assert row.run_data == body_by_id[row.landing_id]
    skipped_rows = collect_sorted_rows(
        spark.read.parquet(f"{output_dirs[1]}/set_aside").select("file_id", "status")
    )
    assert sorted(
        [*skipped_rows, *((row.landing_id, "indexed") for row in staged_rows)]
    ) == sorted((file_id, row.status) for file_id, row in index.items())


def test_json_profiling_skips_invalid_and_non_object_documents(spark):
    documents_df = spark.createDataFrame(
        [('{"a": 1}',), ('{"a":',), (None,), ("[]",)], "data string"
    )
    assert_same_rows(
        inspection.profile_json_fields(documents_df), [(None, "a", "number", 1, 1)]
    )
