"""Tests that streaming jobs match their batch results regardless of batch boundaries, ordering, replays and failures."""

import random
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from benchlake.sources.journals import Journal
from benchlake.sources.tables import read_table, read_tables
from benchlake.store.ingest import ResultStore
from benchlake.streaming import merged, results, runtime, sweeps, timings
from benchlake.streaming.runtime import Landing
from tests import awkward
from tests.support import assert_matches_sql, assert_same_rows, write_table

TABLES = awkward.tables(seed=7)


def ingest(spark, data_dir, landing, target):
    lookups = read_tables(spark, data_dir, "vm_types", "disk_types", "config_files")
    store = ResultStore(f"{target}/runs", f"{target}/bad", *lookups)
    results.ingest_landed(
        spark, landing, store, f"{target}/progress", f"{target}/archive"
    )
    return results.count_daily_outcomes(spark, store)


def alert(spark, data_dir, landing, target):
    return timings.raise_slowdown_alerts(
        spark, landing, read_table(spark, data_dir, "timing_logs"), target
    )


def follow_sweeps(spark, data_dir, landing, target):
    return sweeps.track_sweeps(spark, [landing], target)


@contextmanager
def stopped_in_a_batch(monkeypatch, after_writing):
    """Make the enclosed job fail during its next micro-batch, before the batch is committed."""
    original_drain = runtime.drain

    def drain_with_failure(stream, progress, handle, **options):
        def fail_batch(batch_df, batch_id):
            if after_writing:
                handle(batch_df, batch_id)
            raise OSError("stopped")

        original_drain(stream, progress, fail_batch, **options)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        for module in (runtime, results, timings):
            patch.setattr(module, "drain", drain_with_failure)
        yield


JOBS = {
    "stream_ingest_results": ("run_staging", ingest),
    "stream_sweep_sessions": ("run_staging", follow_sweeps),
    "stream_best_run_upsert": (
        "runs",
        lambda spark, _, *job_args: results.track_best_runs(spark, *job_args),
    ),
    "stream_timing_windows": (
        "timing_logs",
        lambda spark, _, *job_args: timings.track_daily_totals(spark, *job_args),
    ),
    "stream_slowdown_alerts": ("timing_logs", alert),
}


def make_input_batches(table):
    """Split the table's rows into three out-of-order batches, which overlap if the table allows redelivery."""
    rows = random.Random(1).sample(TABLES[table], len(TABLES[table]))
    return [
        rows[batch_no::3] + ([] if table == "runs" else rows[:40])
        for batch_no in range(3)
    ]


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_restarts_and_replay(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    table, job = JOBS[name]
    landing = Landing(str(tmp_path / "landing"), files_per_batch=1)
    target = str(tmp_path / "target")
    monkeypatch.setattr(merged, "COMPACT_AFTER", 2)
    first_batch, *remaining_batches = make_input_batches(table)
    write_table(tmp_path / "landing" / "0.parquet", table, first_batch)
    job(spark, awkward_dir, landing, target)
    for batch_no, rows in enumerate(remaining_batches, 1):
        write_table(tmp_path / "landing" / f"{batch_no}.parquet", table, rows)

    with stopped_in_a_batch(monkeypatch, after_writing=True):
        job(spark, awkward_dir, landing, target)

    assert_matches_sql(job(spark, awkward_dir, landing, target), name, awkward_dir)
    assert_matches_sql(job(spark, awkward_dir, landing, target), name, awkward_dir)
    if name == "stream_ingest_results":
        assert not list((tmp_path / "landing").glob("*.parquet"))
        assert len(list((tmp_path / "target").glob("archive/*/*.parquet"))) == 3


@pytest.mark.parametrize("name", JOBS)
def test_file_deleted_before_batch_commit_raises(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    table, job = JOBS[name]
    job_args = Landing(str(tmp_path / "landing")), str(tmp_path / "target")
    write_table(tmp_path / "landing" / "0.parquet", table, TABLES[table])
    with stopped_in_a_batch(monkeypatch, after_writing=False):
        job(spark, awkward_dir, *job_args)
    (tmp_path / "landing" / "0.parquet").unlink()
    with pytest.raises(StreamingQueryException, match="0.parquet"):
        job(spark, awkward_dir, *job_args)


def test_missing_file_is_detected_in_compaction_batch_and_processed_once_restored(
    spark, tmp_path
):
    landing = Landing(str(tmp_path / "landing"), files_per_batch=1)
    seen_ids = []

    def write_landing_file(landing_id):
        write_table(
            tmp_path / "landing" / f"{landing_id} +.parquet",
            "run_staging",
            [{"landing_id": landing_id}],
        )

    def process_batch(batch_df, batch_id):
        seen_ids.extend(row.landing_id for row in batch_df.collect())
        # Spark first compacts its file source log on the tenth batch, so delete that batch's file.
        if batch_id == 8:
            (
                tmp_path
                / "landing"
                / f"{min(set(range(10)) - set(seen_ids))} +.parquet"
            ).unlink()

    for landing_id in range(10):
        write_landing_file(landing_id)
    with pytest.raises(StreamingQueryException, match="1 files went"):
        runtime.drain(
            landing.stream(spark, "run_staging"),
            str(tmp_path / "progress"),
            process_batch,
        )
    write_landing_file(min(set(range(10)) - set(seen_ids)))
    runtime.drain(
        landing.stream(spark, "run_staging"), str(tmp_path / "progress"), process_batch
    )
    assert sorted(seen_ids) == list(range(10))


def test_sweep_tracking_from_store_is_unaffected_by_archiving(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sources = [Landing(f"{tmp_path}/store/{table}") for table in ("runs", "bad")]
    for batch_no, rows in enumerate(make_input_batches("run_staging")):
        write_table(tmp_path / "landing" / f"{batch_no}.parquet", "run_staging", rows)
        ingest(spark, awkward_dir, Landing(f"{tmp_path}/landing"), f"{tmp_path}/store")
        with stopped_in_a_batch(monkeypatch, after_writing=batch_no == 1):
            sweeps.track_sweeps(spark, sources, f"{tmp_path}/sweeps")
    assert not list((tmp_path / "landing").glob("*.parquet"))
    assert_matches_sql(
        sweeps.track_sweeps(spark, sources, f"{tmp_path}/sweeps"),
        "stream_sweep_sessions",
        awkward_dir,
    )


def test_failure_after_recording_batch_keys_causes_no_data_loss(
    spark, awkward_dir, tmp_path, monkeypatch
):
    write_table(
        tmp_path / "landing" / "0.parquet", "timing_logs", TABLES["timing_logs"]
    )
    job_args = Landing(str(tmp_path / "landing")), str(tmp_path / "target")
    original_append = Journal.append

    def append_then_fail(journal, df):
        original_append(journal, df)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Journal, "append", append_then_fail)
        timings.track_daily_totals(spark, *job_args)
    assert_matches_sql(
        timings.track_daily_totals(spark, *job_args),
        "stream_timing_windows",
        awkward_dir,
    )


def test_late_file_merges_sweep_sessions_across_month_boundary(spark, tmp_path):
    midnight = datetime(2024, 8, 1)
    gap = timedelta(minutes=30)
    batches = [
        [("a", midnight - gap), ("a", midnight + gap), ("b", midnight)],
        [("a", midnight)],
    ]
    for batch_no, events in enumerate(batches):
        rows = [
            {
                "landing_id": 10 * batch_no + index,
                "file_name": f"{host}-1.json",
                "landed_at": landed_at,
            }
            for index, (host, landed_at) in enumerate(events)
        ]
        write_table(tmp_path / "landing" / f"{batch_no}.parquet", "run_staging", rows)
        result = sweeps.track_sweeps(
            spark, [Landing(str(tmp_path / "landing"))], str(tmp_path / "target")
        )
    assert_same_rows(
        result, [("a", midnight - gap, midnight + gap, 3), ("b", midnight, midnight, 1)]
    )
    assert (
        spark.read.parquet(str(tmp_path / "target" / "sweeps"))
        .where("batch_id = 1 AND NOT retired")
        .count()
        == 1
    )


def test_missing_landing_dir_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        timings.track_daily_totals(
            spark, Landing(str(tmp_path / "misspelt")), str(tmp_path / "target")
        )
