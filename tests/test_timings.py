"""Tests for timing jobs with no plain SQL equivalent, and for the timing collector's output."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, lit

from benchlake.operators.frames import create_literal_df
from benchlake.operators.ordered import range_blocks
from benchlake.plain_sql import load_plain_sql
from benchlake.sources.journals import Journal
from benchlake.sources.logs import read_session_logs
from benchlake.sources.tables import read_table
from benchlake.timings import collect, noise, queries, revision_fit, summaries, trends
from tests.support import (
    MULTI_PARTITION_CONF,
    assert_same_rows,
    connect_duckdb,
    executed_plan,
    settings,
    write_tables,
)

TIME_SCHEMA = "revision string, scale_gb int, query_no int, micros double"


def dense_fit(times):
    """Compute reference slowdowns with a dense least-squares fit over (revision, scale_gb, query_no, time) rows."""
    samples = [
        (revision, (scale, query), math.log(time))
        for revision, scale, query, time in times
        if time > 0
    ]
    connected = {"mainline"} & {revision for revision, _, _ in samples}
    for _ in {revision for revision, _, _ in samples}:
        query_keys = {
            query_key for revision, query_key, _ in samples if revision in connected
        }
        connected |= {
            revision for revision, query_key, _ in samples if query_key in query_keys
        }
    term_index = {
        term: index
        for index, term in enumerate({term for row in samples for term in row[:2]})
    }
    design_matrix = np.zeros((len(samples), len(term_index)))
    for row, (revision, query_key, _) in zip(design_matrix, samples, strict=True):
        row[term_index[revision]], row[term_index[query_key]] = (
            revision != "mainline",
            1,
        )
    effects = np.linalg.lstsq(
        design_matrix, [log_time for _, _, log_time in samples], rcond=None
    )[0]
    counts = Counter(revision for revision, _, _ in samples)
    return {
        name: (
            count,
            math.exp(effects[term_index[name]]) if name in connected else None,
        )
        for name, count in counts.items()
    }


def assert_fit(result_df, times):
    expected = dense_fit(times)
    actual = {row.revision: (row.points, row.slowdown) for row in result_df.collect()}
    assert actual.keys() == expected.keys()
    for revision, (sample_count, slowdown) in expected.items():
        assert actual[revision] == (
            sample_count,
            None if slowdown is None else pytest.approx(slowdown, rel=1e-7),
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_revision_effects_match_dense_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    times = (
        connect_duckdb(data_dir)
        .sql(
            f"SELECT revision, scale_gb, query_no, ms FROM ({load_plain_sql('query_times')})"
        )
        .fetchall()
    )
    assert_fit(queries.revision_effects_fit(spark, data_dir), times)


def test_revision_effects_are_transitive_and_require_baseline(spark):
    revisions = ["mainline", *(f"r{number}" for number in range(1, 7))]
    times = [
        (name, 1, n + step, 2.0**n * (n + step + 1))
        for n, name in enumerate(revisions)
        for step in (0, 1)
    ]
    assert_fit(
        revision_fit.fit_revision_slowdowns(
            create_literal_df(spark, times, TIME_SCHEMA)
        ),
        times,
    )
    assert_fit(
        revision_fit.fit_revision_slowdowns(
            create_literal_df(spark, times[2:], TIME_SCHEMA)
        ),
        times[2:],
    )


@pytest.fixture(scope="module")
def uneven_dir(tmp_path_factory):
    """Write skewed synthetic logs: one 600-session series and several short ones, with nulls, ties and duplicates."""
    start = datetime(2024, 8, 1)
    series = {
        ("mainline", 1, "1.out"): [10] * 400 + [20] * 200,
        (None, None, "2.out"): [1, 1, 1, 2, 4, 6],
        ("next", 1, "3.out"): [5, 5, 9, 9, 9],
        ("next", 1, "4.out"): [1, 1, 7, 7, 7],
    }
    lines = [
        (
            revision,
            scale_gb,
            file_name,
            session_id,
            1,
            start + timedelta(hours=session_id // 2),
            f"Time: {ms} ms",
        )
        for (revision, scale_gb, file_name), times in series.items()
        for session_id, ms in enumerate(times)
    ]
    null_timestamp = ("next", 1, "3.out", 9, 1, None, "Time: 2 ms")
    null_text = ("next", 1, "4.out", 9, 1, start, None)
    columns = (
        "revision",
        "scale_gb",
        "file_name",
        "session_id",
        "line_no",
        "logged_at",
        "line",
    )
    logs = [
        dict(zip(columns, line, strict=True))
        for line in [*lines, *lines[::3], null_timestamp, null_text]
    ]
    return write_tables(tmp_path_factory.mktemp("uneven"), {"timing_logs": logs})


def test_change_points_handle_skew_nulls_and_duplicates(spark, uneven_dir):
    expected = [
        ("mainline", 1, 1, 600, 400, 10.0, 20.0),
        (None, None, 2, 6, 3, 1.0, 4.0),
        ("next", 1, 3, 6, 2, 4.0, 9.0),
    ]
    with settings(spark, MULTI_PARTITION_CONF):
        assert_same_rows(queries.timing_change_points(spark, uneven_dir), expected)


def test_only_long_series_are_range_partitioned(spark, uneven_dir, monkeypatch):
    block_dfs = []

    def range_blocks_spy(df, order):
        block_dfs.append(range_blocks(df, order))
        return block_dfs[-1]

    monkeypatch.setattr(trends, "range_blocks", range_blocks_spy)
    with settings(spark, MULTI_PARTITION_CONF):
        queries.timing_change_points(spark, uneven_dir)
    assert_same_rows(
        block_dfs[0].groupBy("revision").agg(count_distinct("block") > 1),
        [("mainline", True)],
    )


def test_summary_handles_skew_nulls_and_duplicates(spark, uneven_dir):
    expected = [
        ("mainline", 1, 1, 600, 10.0, 40 / 3, 10.0, 20.0),
        (None, None, 2, 6, 1.0, 2.5, 1.5, 6.0),
        ("next", 1, 3, 6, 2.0, 6.5, 7.0, 9.0),
        ("next", 1, 4, 5, 1.0, 4.6, 7.0, 7.0),
    ]
    with settings(spark, MULTI_PARTITION_CONF):
        assert_same_rows(queries.timing_summary(spark, uneven_dir), expected)


def test_summary_shuffles_by_value_only_when_a_series_is_long(spark):
    def shuffles_by_value(times):
        plan = executed_plan(
            summaries.summarise_query_times(
                create_literal_df(spark, times, TIME_SCHEMA)
            )
        )
        return re.search(r"Exchange hashpartitioning\([^)]*micros", plan)

    short_series = [("next", 1, number % 100, float(number)) for number in range(800)]
    long_series = [("mainline", 1, 1, float(number)) for number in range(200)]
    assert not shuffles_by_value(short_series)
    assert shuffles_by_value(short_series + long_series)


def test_sigma_clipping_removes_outliers_iteratively_and_keeps_boundary_values(spark):
    outlier_series = [
        ("a", 1, 1, micros)
        for micros in [100.0] * 30 + [10.0**power for power in range(4, 12)]
    ]
    boundary_series = [("b", 1, 1, micros) for micros in [200.0] * 17 + [100.0, 300.0]]
    times = [
        (session_id, *row)
        for session_id, row in enumerate(outlier_series + boundary_series)
    ]
    result_df = summaries.compute_sigma_clipped_means(
        create_literal_df(spark, times, f"session_id bigint, {TIME_SCHEMA}")
    )
    assert_same_rows(
        result_df, [("a", 1, 1, 8, 8, 30, 0.1), ("b", 1, 1, 0, 0, 19, 0.2)]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_quantiles_have_rank_error_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    statement = f"SELECT scale_gb, query_no, elapsed::DOUBLE FROM ({load_plain_sql('logged_timings')}) ORDER BY elapsed"
    for scale_gb, query_no, elapsed in (
        connect_duckdb(data_dir).sql(statement).fetchall()
    ):
        groups[scale_gb, query_no].append(elapsed)
    rows = queries.approx_timing_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.timings for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        values = groups[row[:2]]
        for percentile, estimate in zip((50, 95, 99), row[3:], strict=True):
            min_rank = (percentile - 1) * len(values) // 100
            max_rank = -(-(percentile + 1) * len(values) // 100)
            assert values[max(min_rank, 1) - 1] <= estimate <= values[max_rank - 1]


def test_t_quantile_is_within_one_percent_of_reference_values(spark):
    expected = {2: 4.303, 4: 2.776, 10: 2.228, 120: 1.980}
    actual = (
        spark.range(1).select(*(noise.t_quantile(lit(dof)) for dof in expected)).first()
    )
    assert list(actual) == pytest.approx(list(expected.values()), rel=0.01)


def test_slowdown_confidence_intervals_have_95_percent_coverage(spark):
    rng = np.random.default_rng(5)
    times = [
        (revision, 1, query_no, micros * math.exp(rng.normal(0, sigma)))
        for query_no in range(2000)
        for revision, micros, sigma, num_sessions in (
            ("mainline", 1000, 0.05, 12),
            ("next", 1300, 0.2, 5),
        )
        for _ in range(num_sessions)
    ]
    intervals_df = noise.compute_slowdown_intervals(
        create_literal_df(spark, times, TIME_SCHEMA)
    )
    assert intervals_df.where(
        "1.3 BETWEEN low AND high"
    ).count() / 2000 == pytest.approx(0.95, abs=0.015)


def test_collector_rerun_appends_only_new_records(spark, awkward_dir, tmp_path):
    logs_df = read_table(spark, awkward_dir, "timing_logs")
    output_dir = str(tmp_path / "csv")
    quarantine_dir = str(tmp_path / "quarantine")
    for batch_df in (logs_df.where("session_id < 90"), logs_df, logs_df):
        statements_df = collect.collect_timings(batch_df, output_dir, quarantine_dir)

    valid_df = statements_df.where("elapsed_ms IS NOT NULL")
    assert_same_rows(
        collect.read_timings(spark, output_dir).select(*valid_df.columns),
        map(tuple, valid_df.collect()),
    )
    quarantined_df = Journal(quarantine_dir, collect.QUARANTINE_SCHEMA, "day").read(
        spark
    )
    assert quarantined_df.count() == statements_df.count() - valid_df.count()
    assert "Time: 12,5 ms" in {row.line for row in quarantined_df.collect()}
    partition_dirs = {str(path).lower() for path in tmp_path.glob("csv/*/scale_gb=*")}
    assert (
        len(partition_dirs)
        == valid_df.select("revision", "scale_gb").distinct().count()
    )


def test_statement_numbers_are_consecutive_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(collect, "LINES_PER_BLOCK", 4)
    (tmp_path / "7.out").write_text(
        "".join(f"NOTICE\nTime: {number}.5 ms\n" for number in range(1, 12))
    )
    (tmp_path / "7.out.bak").write_text("Time: 1 ms\n")
    statements_df = collect.parse_statement_timings(
        read_session_logs(spark, str(tmp_path), 1, "host", "mainline", 10)
    )
    expected = [(7, number, number + 0.5) for number in range(1, 12)]
    assert_same_rows(
        statements_df.select("query_no", "statement_no", "elapsed_ms"), expected
    )


def test_retry_after_partial_write_does_not_duplicate_timings(
    spark, awkward_dir, tmp_path, monkeypatch
):
    logs_df = read_table(spark, awkward_dir, "timing_logs")
    paths = (str(tmp_path / "csv"), str(tmp_path / "quarantine"))
    original_append = collect.append_timings

    def append_subset_then_fail(timings_df, output):
        original_append(timings_df.where("session_id % 2 = 0"), output)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(collect, "append_timings", append_subset_then_fail)
        collect.collect_timings(logs_df, *paths)
    valid_df = collect.collect_timings(logs_df, *paths).where("elapsed_ms IS NOT NULL")
    assert_same_rows(
        collect.read_timings(spark, paths[0]).select(*valid_df.columns),
        map(tuple, valid_df.collect()),
    )

    monkeypatch.setattr(
        collect,
        "read_timings",
        lambda *_: pytest.fail("the history was read without a doubt"),
    )
    collect.collect_timings(logs_df, *paths)


def test_rejects_timing_csv_with_mismatched_header(spark, tmp_path):
    partition_dir = tmp_path / "file_set=next" / "scale_gb=1"
    partition_dir.mkdir(parents=True)
    header = "query_no,session_id,elapsed_ms,file_name,line_no,statement_no,result_rows,revision"
    (partition_dir / "old.csv").write_text(f"{header}\n1,2,3,1.out,1,1,1,next\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        collect.read_stored_query_times(spark, str(tmp_path)).collect()


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(revision_fit, "MAX_STEPS_PER_REVISION", 0)
    times_df = create_literal_df(
        spark, [("mainline", 1, 1, 1.0), ("next", 1, 1, 2.0)], TIME_SCHEMA
    )
    with pytest.raises(ArithmeticError):
        revision_fit.fit_revision_slowdowns(times_df)
