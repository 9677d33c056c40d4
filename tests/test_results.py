"""Tests for run analytics, using small synthetic datasets with hand-computed expected results."""

import json

import pytest

from benchlake.functions.settings import DEFAULTS, SCHEDULER_BY_OPTION, kernel_column
from benchlake.results import choices, effects, queries, screening
from benchlake.session import stage
from benchlake.sources.documents import with_outcome
from benchlake.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    write_tables,
)

DEFAULT_KERNEL_CONFIG = {
    kernel_column(name): value
    for name, value in DEFAULTS.items()
    if name not in SCHEDULER_BY_OPTION
}
SETUP = {"vm_id": 1, "disk_id": 1, "workload_id": 1}


def run(bandwidth, bins=None, **settings):
    job = {"jobname": "scan", "read": {"bw": bandwidth, "clat_ns": {"bins": bins}}}
    overrides = {kernel_column(name): value for name, value in settings.items()}
    return (
        SETUP
        | DEFAULT_KERNEL_CONFIG
        | overrides
        | {"data": json.dumps({"jobs": [job]})}
    )


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes runs to a data directory, assigning sequential IDs starting at 1."""
    return lambda runs: write_tables(
        tmp_path, {"runs": [row | {"id": n} for n, row in enumerate(runs, start=1)]}
    )


def test_hill_climb_reaches_local_optimum_and_misses_disconnected_global_optimum(
    spark, stored
):
    chained_runs = [
        run(10 + step, nr_requests=step // 2, queue_depth=(step + 1) // 2)
        for step in range(21)
    ]
    result = queries.settings_hill_climb(
        spark, stored([*chained_runs, run(99, nr_requests=500, queue_depth=500)])
    )
    expected = [(start, 21, 21 - start, False) for start in range(1, 22)]
    assert_same_rows(
        result.select("start_id", "end_id", "moves", "reaches_best"),
        [*expected, (22, 22, 0, True)],
    )


def test_pareto_frontier_keeps_tied_runs(spark, stored):
    points = [(10, 100), (10, 100), (9, 100), (10, 101), (11, 10**9), (1, 5)]
    runs = [run(bandwidth, {str(latency): 1}) for bandwidth, latency in points]
    result = queries.throughput_latency_frontier(
        spark, stored([*runs, run(50, {"1": 0})])
    )
    assert sorted(row.run_id for row in result.collect()) == [1, 2, 5, 6]


def test_merged_quantiles_are_weighted_by_io_count(spark, stored):
    runs = [
        run(1, {"10": 989, "20": 1}),
        run(1, {"900": 9, "1000": 1}),
        run(1, {"5": 0}),
        run(1),
    ]
    result = queries.merged_latency_quantiles(spark, stored(runs))
    assert_same_rows(
        result.select("runs", "ios", "p50_ns", "p99_ns", "p999_ns"),
        [(2, 1000, 10, 20, 900)],
    )


def test_pairs_only_configurations_that_differ_in_one_setting(spark, stored):
    runs = [
        run(10, queue_depth=1),
        run(30, queue_depth=1),
        run(80, queue_depth=2),
        run(7, queue_depth=3, rotational=0),
    ]
    result = queries.paired_setting_changes(spark, stored(runs))
    assert_same_rows(result, [("kernel_queue_depth", 1, 2, 1, 1, 4.0)])


def test_run_exactly_at_threshold_is_not_an_outlier(spark, stored):
    result = queries.run_outliers(
        spark, stored([run(value) for value in (90, 98, 100, 100, 100, 102, 109)])
    )
    assert_same_rows(
        result.select("bandwidth", "median_bw", "mad_bw", "score"),
        [(90, 100.0, 2.0, -5.0)],
    )


def test_cpu_cost_is_cpu_time_per_request(spark, stored):
    def make_job(error):
        io_stats = {
            "read": {"runtime": 2000, "total_ios": 600},
            "write": {"runtime": 1000, "total_ios": 400},
        }
        return {"error": error, "usr_cpu": 1, "sys_cpu": 25.0, **io_stats}

    result = queries.scheduler_cpu_cost(
        spark,
        stored([run(0) | {"data": json.dumps({"jobs": [make_job(0), make_job(5)]})}]),
    )
    assert_same_rows(result, [(1, 1, "none", 1, 1000, 20.0, 500.0)])


@pytest.mark.parametrize(
    "query", [queries.config_effect, queries.latest_run, queries.run_latency_quantiles]
)
def test_each_document_is_parsed_once(spark, sample_dir, query):
    assert executed_plan(query(spark, sample_dir)).count("from_json(") == 1


def test_preparsed_outcomes_do_not_require_raw_json(spark, awkward_dir):
    outcomes_df = stage(
        with_outcome(read_table(spark, awkward_dir, "runs")).drop("data")
    )
    assert_matches_sql(
        effects.build_bandwidth_cube(outcomes_df), "config_effect", awkward_dir
    )
    assert_matches_sql(choices.get_latest_runs(outcomes_df), "latest_run", awkward_dir)
    assert_matches_sql(
        screening.find_outliers(outcomes_df), "run_outliers", awkward_dir
    )
