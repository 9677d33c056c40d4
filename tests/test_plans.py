"""Tests for the side outputs that the planning jobs write alongside their main result."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from benchlake.operators.frames import create_literal_df
from benchlake.plans import hosts, job_files, queries, settings, sweeps
from benchlake.sources.snapshots import get_current_folder, read_current
from benchlake.sources.tables import read_tables
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def fleet(spark, awkward_dir):
    return read_tables(spark, awkward_dir, "bench_hosts", "config_files")


def read_json_lines(spark, table_dir, pattern="part-*"):
    paths = Path(get_current_folder(spark, str(table_dir))).glob(pattern)
    return [
        json.loads(line)
        for path in paths
        for line in path.read_text("utf-8").split("\n")
        if line
    ]


def test_writes_lookup_documents_and_problem_report(spark, fleet, tmp_path):
    settings.write_lookup_documents(fleet[1], str(tmp_path))
    [document] = read_json_lines(spark, tmp_path / "documents", "formula_id=1/part-*")
    assert list(document) == ["large_16", "large_8", "small_8"]
    assert (
        document["small_8"]["kernel_mqdeadline_fifo_batch"] == 0
        and "kernel_queue_depth" not in document["small_8"]
    )
    problems_df = read_current(spark, str(tmp_path / "problems")).select(
        "line_no", "problem"
    )
    expected = {
        2: "repeated_key",
        4: "field_count",
        7: "no_key",
        8: "no_key",
        9: "field_count",
        10: "blank",
    }
    assert_same_rows(problems_df, expected.items())


def test_invalid_and_unreadable_plans_are_quarantined(spark, fleet, tmp_path):
    settings.write_keyed_plan(*fleet, str(tmp_path / "keyed"))
    schedulers_df = (
        read_current(spark, str(tmp_path / "keyed" / "invalid_plans"))
        .select("kernel_io_scheduler")
        .distinct()
    )
    assert_same_rows(schedulers_df, [("kyber",), ("noop",)])
    assert (
        read_current(spark, str(tmp_path / "keyed" / "plans"))
        .where("NOT valid")
        .isEmpty()
    )

    settings.write_calculated_plan(fleet[0], 5, str(tmp_path / "script"))
    unreadable_rows = read_current(
        spark, str(tmp_path / "script" / "unreadable")
    ).collect()
    stdout_by_host = dict(fleet[0].select("host_id", "calc_stdout").collect())
    assert unreadable_rows and all(
        row.calc_stdout == stdout_by_host[row.host_id] for row in unreadable_rows
    )
    assert all(row.result_file.endswith("-5.json") for row in unreadable_rows)


def test_apply_settings_formula_supports_custom_formulas(spark, awkward_dir):
    plan_df = queries.apply_settings_formula(
        spark, awkward_dir, lambda facts: {"wbt_lat_usec": facts.burst_iops * 0 + 5}
    )
    assert_same_rows(
        plan_df.drop("host_id").distinct(),
        [(True, 64, 128, 128, 512, 5), (False, 64, 128, 128, 512, 0)],
    )
    with pytest.raises(ValueError, match="queue_dept"):
        queries.apply_settings_formula(
            spark, awkward_dir, lambda _: {"queue_dept": lit(1)}
        )


def test_large_grid_contains_each_combination_once(spark):
    axis_lengths = {
        "nr_requests": 30,
        "queue_depth": 40,
        "read_ahead_kb": 7,
        "mqdeadline_fifo_batch": 2,
    }
    agenda = {
        f"disk_kernel_{name}": list(range(length))
        for name, length in axis_lengths.items()
    }
    agenda["disk_kernel_io_scheduler"] = ["none", "mq-deadline"]
    config_df = create_literal_df(
        spark, [("agendas/a.json", json.dumps(agenda))], "path string, body string"
    )
    grid_df = sweeps.build_settings_grid(config_df)
    assert (
        grid_df.count()
        == grid_df.distinct().count()
        == 30 * 40 * 7 * 3
        > 2 * sweeps.POSITIONS_PER_BLOCK
    )
    assert grid_df.agg(F.sum("copies")).first()[0] == math.prod(
        map(len, agenda.values())
    )


def test_sweep_problems_are_reported(spark, fleet, tmp_path):
    sweeps.write_sweep_plan(*fleet, str(tmp_path))
    expected = [
        ("mixed", "refused", "kyber", 84),
        ("mixed", "refused", "BFQ", 84),
        ("illegal", "refused", "kyber", 2),
        ("foreign_empty", "empty_list", None, None),
        ("list", "unreadable", None, None),
        ("trailing", "unreadable", None, None),
        ("gone", "missing", None, None),
    ]
    assert_same_rows(read_current(spark, str(tmp_path / "problems")), expected)


def test_remaining_plan_excludes_measured_settings(spark, fleet, awkward_dir, tmp_path):
    measured_df = sweeps.get_measured_settings(
        *read_tables(spark, awkward_dir, "runs", "vm_types", "disk_types")
    )
    sweeps.write_remaining_plan(*fleet, measured_df, str(tmp_path))
    completed = set(collect_sorted_rows(measured_df))
    setups = {
        host.host_id: (host.instance_type, host.disk_size_gb, host.workload_id)
        for host in fleet[0].collect()
    }
    full_plan = collect_sorted_rows(queries.sweep_plan(spark, awkward_dir))
    pending = [
        row for row in full_plan if (*setups[row[0]], *row[1:11]) not in completed
    ]
    assert 0 < len(pending) < len(full_plan)
    assert_same_rows(read_current(spark, str(tmp_path)), pending)


def test_writes_job_files_and_problem_report(spark, fleet, tmp_path):
    job_files.write_job_files(*fleet, str(tmp_path))
    job_texts = {
        row.job_text for row in read_current(spark, str(tmp_path / "jobs")).collect()
    }
    assert job_texts == {
        "[job]\r\nf=write_job1_data $1 \\ read_job4_data }} {{\r\n\r\n",
        "3\n[a]\nn=3",
        "1\n[a]\nn=1",
        "",
    }
    problems_df = read_current(spark, str(tmp_path / "problems"))
    assert {row.status for row in problems_df.collect()} == {
        "no_template",
        "unresolved",
        "no_workers",
    }


def test_writes_nested_host_facts_and_reports_unknown_hosts(spark, fleet, tmp_path):
    facts = {
        row.host_id: row
        for row in hosts.write_host_facts(*fleet, str(tmp_path)).collect()
    }
    documents = read_json_lines(spark, tmp_path / "documents")
    assert sorted(document["host_id"] for document in documents) == sorted(facts)
    for document in documents:
        row = facts[document["host_id"]]
        instance_info = document["vm_instance_info"]
        assert instance_info["specs"]["memory_GiB"] == row.memory_gib
        assert (
            instance_info["default_kernel_device_parameters"]["default_scheduler"]
            == row.default_scheduler
        )
        assert document["vm_data_disk_specs"]["device"] == row.device
    unknown_ids = {
        row.host_id
        for row in read_current(spark, str(tmp_path / "unknown_hosts")).collect()
    }
    known_ids = {
        host_id
        for host_id, row in facts.items()
        if row.known_type and row.disk_size_gb in (4, 8, 16, 1024)
    }
    assert unknown_ids == set(facts) - known_ids


def test_run_metadata_matches_host_attributes_and_limits(spark, fleet, tmp_path):
    instance_limits = json.loads(awkward.CONFIG_FILES["limits/instance_limits.json"])
    disk_limits = json.loads(awkward.CONFIG_FILES["limits/disk_limits.json"])

    def parse_limit(limits, name):
        try:
            return int(float(str(limits[name])))
        except (KeyError, TypeError, ValueError):
            return 0

    expected = {
        host.host_id: {
            "postgres": {"revision": host.revision, "repository": host.repository},
            "host": {
                "instance": {
                    "type": host.instance_type,
                    "limits": {
                        name: parse_limit(instance_limits[host.instance_type], name)
                        for name in hosts.RECORDED_LIMITS
                    },
                },
                "disk": {
                    "size_gb": host.disk_size_gb,
                    "caching": host.caching,
                    "limits": disk_limits.get(str(host.disk_size_gb)),
                },
            },
        }
        for host in fleet[0].collect()
        if host.instance_type in instance_limits
    }
    rows = hosts.write_run_metadata(*fleet, str(tmp_path)).collect()
    assert {row.host_id: json.loads(row.document) for row in rows} == expected
    assert all(
        list(row[1:6])
        == list(expected[row.host_id]["host"]["instance"]["limits"].values())
        for row in rows
    )
    assert {
        record["host_id"]: record["metadata"]
        for record in read_json_lines(spark, tmp_path)
    } == expected


def test_host_capacity_computes_expected_huge_pages(spark, awkward_dir):
    assert (58983, 3, True) in set(
        collect_sorted_rows(queries.host_capacity(spark, awkward_dir).drop("host_id"))
    )


def test_footprints_count_named_files_once_and_unnamed_files_per_worker(
    spark, tmp_path
):
    template = """[global]\nsize=1G\nruntime=2m
        [log]\nfilename={{ data }}\nnumjobs=3
        [scan]\nfilename={{data}}\nfilesize=2048MB\nruntime=150
        [probe]\nnumjobs={{ fio_ncpu|int - 1 }}"""
    config_files = {
        "workloads/1_large.j2": template,
        "limits/instance_limits.json": '{"four": {"ncpu": 4}}',
    }
    workload = {"workload_id": 1, "workload_size": "large"}
    host_specs = [("four", 5), ("four", 4), ("unknown", 5)]
    tables = {
        "config_files": [
            {"path": path, "body": body} for path, body in config_files.items()
        ],
        "bench_hosts": [
            workload
            | {
                "host_id": host_id,
                "instance_type": instance_type,
                "disk_size_gb": disk_size_gb,
            }
            for host_id, (instance_type, disk_size_gb) in enumerate(host_specs)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    result_df = queries.workload_footprints(spark, data_dir)
    expected = [
        (0, 3, 7, 150, 5 * 2**30, True),
        (1, 3, 7, 150, 5 * 2**30, False),
        (2, 3, None, 150, None, None),
    ]
    assert_same_rows(result_df, expected)
    assert_matches_sql(result_df, "workload_footprints", data_dir)


def test_footprints_handle_multiple_files_serial_jobs_and_unparseable_values(
    spark, tmp_path
):
    gib = 2**30
    expected = {
        "[a]\nfilesize=5G\nnrfiles=6": (1, 1, 60, 30 * gib, False),
        "[a]\nsize=6G\nnrfiles=6": (1, 1, 60, 6 * gib, True),
        "[a]\nfilename=x:y\nfilesize=4GiB\nnrfiles=6\n[b]\nfilename=x:y": (
            2,
            2,
            60,
            8 * gib,
            True,
        ),
        "[a]\nsize=500GiB": (1, 1, 60, 500 * gib, False),
        "[a]\nsize=1G\n[b]\nsize=50%": (2, 2, 60, None, None),
        "[a]\nfilename=x\nsize=1G\n[b]\nfilename=x\nsize=lots": (2, 2, 60, None, None),
        "[a]\nrw=read": (1, 1, 60, None, None),
        "[a]\nsize=1G\nnumjobs=some": (1, None, 60, None, None),
        "size=1k\n[a]\nrw=read\n[b]\nruntime=long": (2, 2, None, 2048, True),
        "size=1k\n[z]\nrw=read\n[b]\nstonewall\n[c]\nruntime=90\nstonewall=0": (
            3,
            3,
            150,
            3072,
            True,
        ),
    }
    tables = {
        "config_files": [
            {
                "path": f"workloads/{index}_large.j2",
                "body": f"[global]\nruntime=60\n{job_sections}",
            }
            for index, job_sections in enumerate(expected)
        ],
        "bench_hosts": [
            {
                "host_id": index,
                "workload_id": index,
                "workload_size": "large",
                "disk_size_gb": 8,
            }
            for index in range(len(expected))
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    result_df = queries.workload_footprints(spark, data_dir)
    assert_same_rows(
        result_df,
        [(index, *metrics) for index, metrics in enumerate(expected.values())],
    )
    assert_matches_sql(result_df, "workload_footprints", data_dir)


def test_sweep_plan_and_resume_are_independent_of_block_size(
    spark, fleet, awkward_dir, tmp_path, monkeypatch
):
    store_dfs = read_tables(spark, awkward_dir, "runs", "vm_types", "disk_types")
    remaining_plans = []
    for block_size in (sweeps.POSITIONS_PER_BLOCK, 3):
        monkeypatch.setattr(sweeps, "POSITIONS_PER_BLOCK", block_size)
        progress_df = sweeps.write_remaining_plan(
            *fleet, sweeps.get_measured_settings(*store_dfs), str(tmp_path)
        )
        remaining_plans.append(collect_sorted_rows(read_current(spark, str(tmp_path))))
    assert remaining_plans[0] == remaining_plans[1]
    assert_matches_sql(progress_df, "sweep_resume", awkward_dir)
    assert_matches_sql(
        queries.sweep_plan(spark, awkward_dir), "sweep_plan", awkward_dir
    )
