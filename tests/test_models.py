"""Tests for model accuracy on held-out runs, data leakage and determinism."""

import json
import math
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from benchlake.catalog import discover_queries
from benchlake.functions.settings import (
    DEFAULTS,
    KERNEL_COLUMNS,
    SCHEDULER_BY_OPTION,
    kernel_column,
)
from benchlake.models import forecasts, queries, recommend, shapes
from benchlake.models.linear import LinearModel
from benchlake.operators.frames import create_literal_df
from benchlake.plain_sql import load_plain_sql
from benchlake.plans.queries import valid_settings_grid
from benchlake.plans.sweeps import get_measured_settings
from benchlake.sources.tables import read_tables, table_path
from tests import awkward
from tests.support import (
    MULTI_PARTITION_CONF,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    settings,
    write_tables,
)

CUTOFF = queries.HELD_OUT_FROM.timestamp()


def outcomes(data_dir):
    columns = "id, workload_id, bandwidth, failed, epoch_seconds, json_array_length(data, 'jobs')"
    statement = f"SELECT {columns} FROM ({load_plain_sql('run_outcomes')}) WHERE epoch_seconds IS NOT NULL"
    return connect_duckdb(data_dir).sql(statement).fetchall()


def read_store_tables(data_dir):
    return {
        name: pq.read_table(table_path(data_dir, name)).to_pylist()
        for name in ("runs", "vm_types", "disk_types")
    }


@pytest.fixture
def many_workloads_dir(sample_dir, tmp_path):
    """Replicate the sample runs to expand each workload into 30 variants, each with its own synthetic bandwidth."""

    def make_variant(run, variant_index):
        document = json.loads(run["data"])
        workload_id = 30 * run["workload_id"] + variant_index
        bandwidth_factor = math.exp(random.Random(workload_id).gauss(0, 1))
        for io_stats in (
            job[direction]
            for job in document.get("jobs", [])
            for direction in ("read", "write")
            if direction in job
        ):
            io_stats["bw"] = round(io_stats.get("bw", 0) * bandwidth_factor)
        return run | {
            "id": 30 * run["id"] + variant_index,
            "workload_id": workload_id,
            "data": json.dumps(document),
        }

    tables = read_store_tables(sample_dir)
    tables["runs"] = [
        make_variant(run, index)
        for run in tables["runs"]
        for index in range(run["id"] % 3, 30, 3)
    ]
    assert len({run["workload_id"] for run in tables["runs"]}) >= 200
    return write_tables(tmp_path, tables)


@pytest.mark.parametrize("tables", ["sample_dir", "many_workloads_dir"])
def test_bandwidth_error_is_under_half_of_workload_mean_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    runs = [run for run in outcomes(data_dir) if run[2]]
    log_bandwidths = defaultdict(list)
    for _, workload_id, bandwidth, _, epoch_seconds, _ in runs:
        if epoch_seconds < CUTOFF:
            log_bandwidths[workload_id].append(math.log(bandwidth))
    held_out = {run[0]: run for run in runs if run[4] >= CUTOFF}
    rows = queries.bandwidth_model(spark, data_dir).collect()
    assert {row.run_id: row.actual_bw for row in rows} == {
        run_id: run[2] for run_id, run in held_out.items()
    }
    baseline_error = fmean(
        abs(fmean(log_bandwidths[run[1]]) - math.log(run[2]))
        for run in held_out.values()
    )
    assert (
        fmean(abs(math.log(row.predicted_bw / row.actual_bw)) for row in rows)
        < baseline_error / 2
    )


def test_failure_model_meets_auc_threshold(spark, sample_dir):
    rows = queries.run_failure_model(spark, sample_dir).collect()
    expected = {
        run[0]: run[3] for run in outcomes(sample_dir) if run[4] >= CUTOFF and run[5]
    }
    assert {row.run_id: row.failed for row in rows} == expected
    failed_risks, successful_risks = (
        [row.risk for row in rows if row.failed is outcome] for outcome in (True, False)
    )
    assert (
        fmean((a > b) + (a == b) / 2 for a in failed_risks for b in successful_risks)
        >= 0.75
    )


def test_forecasts_are_independent_of_held_out_documents_and_partitioning(
    spark, sample_dir, tmp_path
):
    tables = read_store_tables(sample_dir)
    for run in tables["runs"]:
        if json.loads(run["data"]).get("timestamp", 0) >= CUTOFF:
            run["data"] = json.dumps(
                {"timestamp": int(CUTOFF), "jobs": [{"error": 1, "read": {"bw": 1}}]}
            )
    modified_dir = write_tables(tmp_path, tables)
    for model in (queries.bandwidth_model, queries.run_failure_model):
        before = {row[0]: row[2] for row in model(spark, sample_dir).collect()}
        with settings(spark, MULTI_PARTITION_CONF):
            after = {row[0]: row[2] for row in model(spark, modified_dir).collect()}
        assert before == {run_id: after[run_id] for run_id in before}


def test_forecasts_are_in_range_on_edge_cases_and_without_training_data(
    spark, awkward_dir
):
    for held_out_from in (
        queries.HELD_OUT_FROM,
        queries.HELD_OUT_FROM.replace(year=1960),
    ):
        bandwidths = [
            row.predicted_bw
            for row in queries.bandwidth_model(
                spark, awkward_dir, held_out_from
            ).collect()
        ]
        risks = [
            row.risk
            for row in queries.run_failure_model(
                spark, awkward_dir, held_out_from
            ).collect()
        ]
        assert bandwidths and all(0 < bandwidth < math.inf for bandwidth in bandwidths)
        assert risks and all(0 <= risk <= 1 for risk in risks)


def test_save_and_load_preserves_predictions(spark, sample_dir, tmp_path):
    runs_df, *hardware_dfs = read_tables(
        spark, sample_dir, "runs", "vm_types", "disk_types"
    )
    fitted = forecasts.fit_forecast_models(forecasts.outcomes(runs_df), *hardware_dfs)
    for index, model in enumerate(fitted):
        model.save(spark, str(tmp_path / str(index)))
    loaded = [LinearModel.load(spark, str(tmp_path / str(index))) for index in range(2)]
    planned_df = runs_df.drop("data")
    before, after = (
        collect_sorted_rows(forecasts.forecast(planned_df, *hardware_dfs, *models))
        for models in (fitted, loaded)
    )
    assert after == before


def test_shape_clusters_are_compact_and_deterministic(spark, sample_dir):
    rows = collect_sorted_rows(queries.latency_shape_clusters(spark, sample_dir))
    points = np.array([row[3:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    within_cluster_sse = sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in range(4)
    )
    assert set(labels) == {0, 1, 2, 3}
    assert within_cluster_sse <= 0.35 * ((points - points.mean(0)) ** 2).sum()
    assert len({row[3:] for row in rows}) == len({row[3:5] for row in rows})
    with settings(spark, MULTI_PARTITION_CONF):
        assert (
            collect_sorted_rows(queries.latency_shape_clusters(spark, sample_dir))
            == rows
        )


def test_shape_features_match_reference_computed_from_bins(spark, awkward_dir):
    histograms = defaultdict(dict)
    for run_id, job_no, _, direction, latency, ios in (
        connect_duckdb(awkward_dir).sql(load_plain_sql("document_bins")).fetchall()
    ):
        histograms[run_id, job_no, direction][latency] = ios

    def compute_shape(bins):
        values = sorted(latency for latency, ios in bins.items() for _ in range(ios))
        p5, p50, p999 = (
            values[-(-per_mille * len(values) // 1000) - 1]
            for per_mille in (50, 500, 999)
        )
        return math.log2(p50 / p5), math.log2(p999 / p50)

    expected = [
        (*key, *compute_shape(bins))
        for key, bins in histograms.items()
        if 0 not in bins and sum(bins.values())
    ]
    assert_same_rows(
        queries.latency_shape_clusters(spark, awkward_dir).drop("cluster"), expected
    )


@pytest.mark.parametrize("points", [[], [(1.0, 1.0)] * 3, [(0.0, 1.0), (5.0, 0.0)]])
def test_clustering_handles_fewer_shapes_than_clusters(spark, points):
    clustered_df = shapes.cluster_shapes(
        create_literal_df(spark, points, "head double, tail double")
    )
    assert_same_rows(
        clustered_df, [(*point, sorted(set(points)).index(point)) for point in points]
    )


def test_recommendations_are_valid_untested_and_cover_unmeasured_instance_types(
    spark, sample_dir
):
    rows = queries.recommend_untested_settings(spark, sample_dir).collect()
    measured = set(
        collect_sorted_rows(
            get_measured_settings(
                *read_tables(spark, sample_dir, "runs", "vm_types", "disk_types")
            )
        )
    )
    valid_configurations = set(
        collect_sorted_rows(
            valid_settings_grid(spark, sample_dir).select(*KERNEL_COLUMNS)
        )
    )
    scores_by_setup = defaultdict(dict)
    for row in rows:
        configuration = tuple(row[column] for column in KERNEL_COLUMNS)
        assert (
            configuration in valid_configurations
            and (*row[:3], *configuration) not in measured
        )
        scores_by_setup[row[:3]][row.position] = row.predicted_bw * (1 - row.risk)
    assert all(
        scores[1] >= scores[2] >= scores[3] > 0 for scores in scores_by_setup.values()
    )
    assert {setup[0] for setup in scores_by_setup} - {run[0] for run in measured}
    gains = [
        row.expected_gain
        for row in rows
        if row.position == 1 and row.expected_gain is not None
    ]
    assert np.median(gains) > 1


def test_every_setup_gets_recommendations_even_if_its_workload_has_no_sweep(
    spark, sample_dir
):
    hosts_df, runs_df = read_tables(spark, sample_dir, "bench_hosts", "runs")
    lookup_dfs = read_tables(
        spark, sample_dir, "vm_types", "disk_types", "config_files"
    )
    hosts_df = hosts_df.where("agenda IS NULL OR workload_id % 2 = 0")
    setups = collect_sorted_rows(
        recommend.fleet_setups(hosts_df, *lookup_dfs).select(
            "instance_type", "disk_size_gb", "workload_id"
        )
    )
    recommendations_df = recommend.recommend_settings(
        hosts_df, runs_df, *lookup_dfs, top=1
    )
    assert any(workload_id % 2 for *_, workload_id in setups)
    assert_same_rows(
        recommendations_df.select("instance_type", "disk_size_gb", "workload_id"),
        setups,
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_models_train_on_a_single_configuration(spark, sample_dir, tmp_path, copies):
    tables = read_store_tables(sample_dir)
    timestamps = [0] * copies + [int(CUTOFF)]
    documents = [
        json.dumps({"timestamp": timestamp, "jobs": [{"read": {"bw": 500}}]})
        for timestamp in timestamps
    ]
    tables["runs"] = [
        tables["runs"][0] | {"id": run_id, "data": document}
        for run_id, document in enumerate(documents)
    ]
    data_dir = write_tables(tmp_path, tables)
    assert_same_rows(queries.bandwidth_model(spark, data_dir), [(copies, 500, 500.0)])
    assert_same_rows(
        queries.run_failure_model(spark, data_dir),
        [(copies, False, forecasts.FAILURE_FLOOR)],
    )


def test_untested_optimum_between_measured_values_ranks_first(spark, tmp_path):
    tables = awkward.tables(seed=7)
    setup = {"vm_id": 1, "disk_id": 1, "workload_id": 1}
    default_settings = {
        kernel_column(name): value
        for name, value in DEFAULTS.items()
        if name not in SCHEDULER_BY_OPTION
    }

    def make_run(queue_depth):
        bandwidth = round(20_000 * math.exp(-(math.log(queue_depth / 32) ** 2) / 8))
        document = json.dumps({"jobs": [{"read": {"bw": bandwidth}}]})
        return (
            setup
            | default_settings
            | {"id": queue_depth, "kernel_queue_depth": queue_depth, "data": document}
        )

    tables["runs"] = [
        *map(make_run, (4, 8, 16, 64, 128, 256)),
        make_run(1) | {"data": "[]"},
    ]
    agenda = json.dumps({"disk_kernel_queue_depth": [1, 2, 16, 32, 64, 1024]})
    tables["config_files"].append({"path": "agendas/depths.json", "body": agenda})
    tables["bench_hosts"] = [
        host | {"agenda": "depths"} for host in tables["bench_hosts"]
    ]
    result_df = queries.recommend_untested_settings(
        spark, write_tables(tmp_path, tables)
    )
    setup_df = result_df.where(
        "instance_type = 'small' AND disk_size_gb = 8 AND workload_id = 1"
    )
    assert_same_rows(
        setup_df.select("position", "kernel_queue_depth"), [(1, 32), (2, 2), (3, 1024)]
    )


@pytest.mark.parametrize("query", discover_queries(queries).values())
def test_model_queries_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
