"""End-to-end tests for the CLI commands, using plain files as input."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from benchlake.catalog import get_all_queries
from benchlake.cli import main
from benchlake.functions.settings import KERNEL_COLUMNS
from benchlake.sources.snapshots import read_current
from benchlake.sources.tables import read_table, table_path
from benchlake.streaming.results import best_run_table
from benchlake.streaming.sweeps import read_sweeps
from benchlake.streaming.timings import daily_totals_table
from benchlake.timings.collect import read_timings
from tests.support import assert_matches_sql, assert_same_rows, write_table


@pytest.fixture
def run(spark):
    def run_command(command, /, **options):
        main(
            [
                command,
                *(
                    f"--{option.replace('_', '-')}={value}"
                    for option, value in options.items()
                ),
            ]
        )

    return run_command


@pytest.fixture
def config(sample_dir, tmp_path):
    for file in pq.read_table(table_path(sample_dir, "config_files")).to_pylist():
        path = tmp_path / "config" / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["body"].encode())
    return tmp_path / "config"


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_all_queries())


def test_pipeline_from_ingestion_to_scoring(spark, run, sample_dir, config, tmp_path):
    data_dir = tmp_path / "data"
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    paths = {
        "landing": landing_dir,
        "target": data_dir / "runs.parquet",
        "quarantine": tmp_path / "bad",
    }
    ingest_options = {**paths, "data": data_dir, "config": config}
    run("build-dimensions", config=config, data=data_dir)
    run("refresh-machines", config=config, data=data_dir)
    shutil.copyfile(
        table_path(sample_dir, "run_staging"), landing_dir / "first.parquet"
    )
    run("ingest-results", **ingest_options, archive=tmp_path / "archive")
    run_count = read_table(spark, str(data_dir), "runs").count()
    shutil.copyfile(
        table_path(sample_dir, "run_staging"), landing_dir / "again.parquet"
    )
    run("drain-results", **ingest_options, progress=tmp_path / "progress")
    assert read_table(spark, str(data_dir), "runs").count() == run_count > 0

    run("query", name="limit_utilisation", data=data_dir, output=tmp_path / "answer")
    assert read_current(spark, str(tmp_path / "answer")).count() == run_count
    run("track-best-runs", landing=data_dir / "runs.parquet", target=tmp_path / "best")
    run(
        "track-sweeps",
        landing=paths["target"],
        quarantine=paths["quarantine"],
        target=tmp_path / "sweeps",
    )
    assert_matches_sql(
        read_sweeps(spark, str(tmp_path / "sweeps")),
        "stream_sweep_sessions",
        sample_dir,
    )
    assert not best_run_table(str(tmp_path / "best")).read(spark).isEmpty()

    run("train-models", data=data_dir, model=tmp_path / "model")
    run(
        "score-runs",
        planned=data_dir / "runs.parquet",
        data=data_dir,
        model=tmp_path / "model",
        output=tmp_path / "scored",
    )
    assert (
        read_current(spark, str(tmp_path / "scored"))
        .where("predicted_bw > 0 AND risk < 1")
        .count()
        == run_count
    )


def test_planning_commands_read_config_directory(
    spark, run, sample_dir, config, tmp_path
):
    fleet_options = {
        "inventory": table_path(sample_dir, "bench_hosts"),
        "config": config,
    }
    run("plan-sweep", **fleet_options, target=tmp_path / "sweep")
    assert_matches_sql(
        read_current(spark, str(tmp_path / "sweep" / "plan")), "sweep_plan", sample_dir
    )
    run("resume-sweep", **fleet_options, data=sample_dir, target=tmp_path / "rest")
    run("plan-settings", **fleet_options, target=tmp_path / "keyed")
    run(
        "plan-calculated",
        inventory=fleet_options["inventory"],
        formula_id=19,
        target=tmp_path / "script",
    )
    run("prepare-hosts", **fleet_options, target=tmp_path / "hosts")
    run(
        "convert-settings",
        config=table_path(sample_dir, "config_files"),
        target=tmp_path / "lookup",
    )
    for table in (
        "rest",
        "keyed/plans",
        "script/plans",
        "hosts/job_files/jobs",
        "lookup/problems",
    ):
        assert not read_current(spark, str(tmp_path / table)).isEmpty()


@pytest.fixture
def one_host(spark, run, config, tmp_path):
    """Return a data directory with the dimension tables and a single-host inventory that matches them."""
    data_dir = tmp_path / "data"
    inventory_path = tmp_path / "hosts.parquet"
    run("build-dimensions", config=config, data=data_dir)
    vm_type, disk_type = (
        read_table(spark, str(data_dir), name).first()
        for name in ("vm_types", "disk_types")
    )
    host = {
        "host_id": 1,
        "host_name": "a b",
        "formula_id": 4,
        "workload_id": 11,
        "agenda": "quick",
        "lun": 2,
    }
    host |= {"instance_type": vm_type.instance_type, "disk_size_gb": disk_type.size_gb}
    write_table(inventory_path, "bench_hosts", [host])
    return data_dir, inventory_path


def test_land_keyed_stores_planned_run_and_quarantines_unplanned_result(
    spark, config, one_host, tmp_path
):
    data_dir, inventory_path = one_host
    paths = {
        option: tmp_path / option
        for option in ("results", "output", "quarantine", "archive")
    }
    paths |= {
        "inventory": inventory_path,
        "config": config,
        "data": data_dir,
        "target": data_dir / "runs.parquet",
    }
    # The result documents are synthetic.
    paths["results"].mkdir()
    for name in ("a b-4.json", "[stray].json", "notes.txt"):
        (paths["results"] / name).write_text('{"jobs":\n[]}')
    for _ in range(2):
        main(
            [
                "land-keyed",
                "--schedtool",
                "--nr-hw-queues=8",
                *(f"--{key}={value}" for key, value in paths.items()),
            ]
        )

    [plan] = read_current(spark, str(paths["output"] / "plans")).collect()
    expected = (
        plan.result_file,
        True,
        8,
        '{"jobs":\n[]}',
        *(plan[column] for column in KERNEL_COLUMNS),
    )
    stored_df = spark.read.parquet(str(paths["target"]))
    assert_same_rows(
        stored_df.select(
            "file_name", "schedtool", "nr_hw_queues", "data", *KERNEL_COLUMNS
        ),
        [expected],
    )
    rejected_df = spark.read.parquet(str(paths["quarantine"])).select(
        "file_name", "reason"
    )
    assert_same_rows(rejected_df, [("[stray].json", "unplanned")])
    assert [path.name for path in paths["results"].iterdir()] == ["notes.txt"]


def test_loads_and_generates_chunk_files(spark, run, sample_dir, tmp_path):
    (tmp_path / "chunks").mkdir()
    for line in (
        pq.read_table(table_path(sample_dir, "dat_lines"))
        .sort_by("line_no")
        .to_pylist()
    ):
        with open(tmp_path / "chunks" / line["file_name"], "ab") as file:
            file.write(line["raw"] + b"\n")
    run("load-tables", folder=tmp_path / "chunks", target=tmp_path / "loaded")
    assert_matches_sql(
        read_current(spark, str(tmp_path / "loaded" / "report")),
        "load_benchmark_tables",
        sample_dir,
    )
    run("generate-data", data=sample_dir, rows=10, slices=2, target=tmp_path / "made")
    assert len(list(tmp_path.glob("made/*/file=generated_sales_?_2.dat"))) == 2


def test_run_suite_with_and_without_data_load(run, sample_dir, tmp_path):
    paths = {"data": tmp_path / "data", "output": tmp_path / "csv"}
    options = {**paths, "revision": "next", "scale_gb": 1, "queries": "top_customers"}
    run("run-suite", **options, load_from=sample_dir)
    run("run-suite", **options, load_from=sample_dir)
    run("run-suite", **options)
    assert len(list(tmp_path.glob("csv/*/*/*.csv"))) == 3


def test_timing_commands(spark, run, sample_dir, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "3.out").write_text("Time: 1.5 ms\n")
    paths = {
        "logs": tmp_path / "logs",
        "output": tmp_path / "csv",
        "quarantine": tmp_path / "bad",
    }
    run(
        "collect-logs",
        **paths,
        session_id=1,
        host_name="host",
        revision="next",
        scale_gb=1,
    )
    assert [
        row[:2] for row in read_timings(spark, str(tmp_path / "csv")).collect()
    ] == [(3, 1.5)]
    with pytest.raises(SystemExit):
        run("collect-logs", **paths, session_id=1)

    (tmp_path / "shipped").mkdir()
    shutil.copyfile(
        table_path(sample_dir, "timing_logs"), tmp_path / "shipped" / "lines.parquet"
    )
    run("track-timings", landing=tmp_path / "shipped", target=tmp_path / "daily")
    run(
        "alert-slowdowns",
        landing=tmp_path / "shipped",
        data=sample_dir,
        target=tmp_path / "alerts",
    )
    assert_matches_sql(
        daily_totals_table(str(tmp_path / "daily")).read(spark),
        "stream_timing_windows",
        sample_dir,
    )
