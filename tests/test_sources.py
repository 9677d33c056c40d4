"""Tests for reading and writing files and tables, using synthetic file contents."""

import itertools
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from benchlake import session
from benchlake.operators.frames import create_literal_df
from benchlake.sources import chunks, config_files, files, snapshots, tables
from benchlake.sources.journals import Journal
from benchlake.sources.layout import MIN_FILES, rewrite_clustered
from benchlake.sources.tables import read_table
from benchlake.warehouse.definitions import CHUNK_TABLES, STORE_SALES
from benchlake.warehouse.generate import write_chunks
from tests.support import (
    MULTI_PARTITION_CONF,
    assert_same_rows,
    executed_plan,
    collect_sorted_rows,
    settings,
)


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in session.new_work_folder(
        spark, "job"
    )
    assert session.new_work_folder(spark, "job") != session.new_work_folder(
        spark, "job"
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    snapshots.publish(spark.range(3), table_dir, label="first")
    with pytest.raises(PySparkException):
        snapshots.publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id"),
            table_dir,
        )
    assert_same_rows(snapshots.read_current(spark, table_dir), [(0,), (1,), (2,)])
    assert snapshots.get_current_label(spark, table_dir) == "first"

    snapshots.publish(
        snapshots.read_current(spark, table_dir).where("id > 1"), table_dir
    )
    assert_same_rows(snapshots.read_current(spark, table_dir), [(2,)])


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert snapshots.read_current(spark, str(tmp_path / "none"), "id bigint").isEmpty()
    with pytest.raises(FileNotFoundError):
        snapshots.read_current(spark, str(tmp_path / "none"))


def test_journal_read_filters_by_day_and_prunes_partitions(spark, tmp_path):
    journal = Journal(str(tmp_path / "journal"), "id int, day date", "day")
    assert journal.read(spark).isEmpty()
    days = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 2)]
    journal.append(create_literal_df(spark, enumerate(days), "id int, day date"))
    filtered_df = journal.read(spark, days[1:2])
    assert_same_rows(filtered_df, [(1, days[1])])
    assert (
        "month"
        in filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("PartitionFilters")[1]
        .split("]")[0]
    )
    assert journal.read(spark, []).isEmpty()


def test_journal_rejects_append_to_unpartitioned_table(spark, tmp_path):
    df = create_literal_df(spark, [(1, date(2024, 1, 31))], "id int, day date")
    df.write.parquet(str(tmp_path / "flat"))
    with pytest.raises(ValueError, match="not filed by month"):
        Journal(str(tmp_path / "flat"), "id int, day date", "day").append(df)


def test_read_table_returns_only_declared_columns(spark, sample_dir, tmp_path):
    regions_df = read_table(spark, sample_dir, "region")
    regions_df.withColumn("month", lit(1)).write.parquet(
        tables.table_path(str(tmp_path), "region"), partitionBy="month"
    )
    assert read_table(spark, str(tmp_path), "region").columns == regions_df.columns


def test_raw_bytes_and_line_numbers_are_preserved_across_splits(spark, tmp_path):
    folder = tmp_path / "odd name+%20"
    (folder / "below").mkdir(parents=True)
    lines = [
        b"" if line_no % 9 == 0 else b"\xe9\x85|a\rb|%d" % line_no
        for line_no in range(1, 4000)
    ]
    (folder / "long.dat").write_bytes(b"\n".join(lines) + b"\n")
    (folder / "below" / "a b+c.dat").write_bytes(b"one\r\ntwo")
    with settings(spark, MULTI_PARTITION_CONF):
        lines_df = files.read_numbered_lines(spark, str(folder)).select(
            "path", "line_no", "raw"
        )
        expected = [
            ("long.dat", line_no, line) for line_no, line in enumerate(lines, 1)
        ]
        assert_same_rows(
            lines_df,
            [*expected, ("below/a b+c.dat", 1, b"one"), ("below/a b+c.dat", 2, b"two")],
        )


def test_read_whole_files_preserves_line_endings(spark, tmp_path):
    (tmp_path / "limits").mkdir()
    (tmp_path / "limits" / "a.ini").write_bytes("[größe]\r\nk=v\n".encode())
    assert_same_rows(
        files.read_whole_files(spark, str(tmp_path)),
        [("limits/a.ini", "[größe]\r\nk=v\n")],
    )


def test_chunks_round_trip(spark, tmp_path):
    fields = {"id": "bigint", "note": "string", "day": "date", "price": "decimal(7,2)"}
    table = chunks.ChunkTable("sample", fields, key=("id",))
    notes = [None, "", "NULL", " ß\x85ÿ ", 'a|"b"', '"', "|"]
    rows = [
        (
            n,
            note,
            date(2020, 2, 29) if n % 2 else None,
            Decimal("-0.05") if n % 3 else None,
        )
        for n, note in enumerate(notes)
    ]
    df = create_literal_df(
        spark, rows, "id bigint, note string, day date, price decimal(7,2)"
    ).repartition(3)
    folder = write_chunks(
        df.withColumn("child", col("id") % 2 + 1), table, 2, str(tmp_path)
    )

    parsed_df = chunks.get_valid_rows(
        chunks.parse_chunks(chunks.read_chunk_folder(spark, folder, [table]), table)
    )
    assert_same_rows(parsed_df.select(*table.fields), rows)
    line_counts_df = parsed_df.groupBy("file_name").agg(F.max("line_no"))
    assert_same_rows(line_counts_df, [("sample_1_2.dat", 4), ("sample_2_2.dat", 3)])
    written_bytes = b"".join(
        path.read_bytes() for path in Path(folder).glob("*/part-*")
    )
    assert b"3| \xdf\x85\xff |2020-02-29||\n" in written_bytes


def parse_fields(spark, data_type, fields):
    """Parse each string as a single-field line and map it to its value, or to None if the line is malformed."""
    table = chunks.ChunkTable("sample", {"value": data_type}, key=())
    lines = [
        ("sample_1_1.dat", line_no, field.encode())
        for line_no, field in enumerate(fields)
    ]
    routed_df = chunks.route_lines(
        create_literal_df(spark, lines, tables.SCHEMAS["dat_lines"]), [table]
    )
    values = {
        row.line_no: row.value
        for row in chunks.get_valid_rows(
            chunks.parse_chunks(routed_df, table)
        ).collect()
    }
    return {field: values.get(line_no) for line_no, field in enumerate(fields)}


def test_typed_fields_reject_lossy_or_incomplete_values(spark):
    decimal_cases = {
        "1.5": Decimal("1.50"),
        "-.25": Decimal("-0.25"),
        "1.230": Decimal("1.23"),
        '"7"': Decimal(7),
    }
    decimal_cases |= dict.fromkeys(
        ["1.234", "100000", ".", "-", "+.", "1e1", '""', '"7']
    )
    assert parse_fields(spark, "decimal(7,2)", decimal_cases) == decimal_cases
    int_cases = {"-7": -7, "+07": 7, **dict.fromkeys(["-", "1.0", " 1", "2147483648"])}
    assert parse_fields(spark, "int", int_cases) == int_cases
    date_cases = {
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(["2021-02-29", "2021-1-1", "2021", "2021-01-01 x"]),
    }
    assert parse_fields(spark, "date", date_cases) == date_cases
    with pytest.raises(ValueError):
        parse_fields(spark, "float", [""])


def read_by_hand(line):
    """Parse a line character by character into (number, note), or return None if it is malformed."""
    fields, in_quotes = [""], False
    for character in line.removesuffix("|"):
        in_quotes ^= character == '"'
        if character == "|" and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    if in_quotes or len(fields) != 2:
        return None
    number, note = (
        f[1:-1].replace('""', '"') if f[:1] == f[-1:] == '"' else f or None
        for f in fields
    )
    if number is not None and not re.fullmatch("-?7+", number):
        return None
    return number and int(number), note


def test_chunk_parser_matches_reference_parser_on_all_short_lines(spark):
    table = chunks.ChunkTable("sample", {"number": "int", "note": "string"}, key=())
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('|"7-é', repeat=length)
    ]
    lines = [
        ("sample_1_1.dat", line_no, text.encode("latin-1"))
        for line_no, text in enumerate(texts)
    ]
    routed_df = chunks.route_lines(
        session.stage(create_literal_df(spark, lines, tables.SCHEMAS["dat_lines"])),
        [table],
    )
    expected = [
        (line_no, *row) for line_no, row in enumerate(map(read_by_hand, texts)) if row
    ]
    assert_same_rows(
        chunks.get_valid_rows(chunks.parse_chunks(routed_df, table)).drop("file_name"),
        expected,
    )


def test_parse_chunks_scans_once_with_file_name_pushdown(spark, sample_dir):
    routed_df = chunks.route_lines(
        read_table(spark, sample_dir, "dat_lines"), CHUNK_TABLES
    )
    plan = executed_plan(chunks.parse_chunks(routed_df, STORE_SALES))
    assert (
        plan.count("FileScan") == 1
        and "StringStartsWith(file_name,store_sales)" in plan
    )


def test_table_is_repartitioned_only_when_cores_would_be_idle(
    spark, sample_dir, monkeypatch
):
    def count_partitions():
        return (
            tables.read_for_parsing(spark, sample_dir, "runs")
            .select(spark_partition_id())
            .distinct()
            .count()
        )

    assert count_partitions() == 1
    monkeypatch.setattr(tables, "MIN_DEALT_BYTES", 0)
    assert count_partitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 1)
    assert count_partitions() == 1


def test_format_chunk_line_rejects_embedded_newlines(spark):
    df = create_literal_df(spark, [("a\nb",)], "note string")
    with pytest.raises(PySparkException, match="line end"):
        df.select(chunks.format_chunk_line(df, ["note"])).collect()


def test_parse_formulas_supports_multiline_descriptions(spark):
    body = 'id,description\r\n1,"two\r\n2,lines"\r\n3,plain'
    files_df = create_literal_df(
        spark, [("formula.csv", body)], "path string, body string"
    )
    assert_same_rows(
        config_files.parse_formulas(files_df), [(1, "two\n2,lines"), (3, "plain")]
    )


def test_clustered_files_have_disjoint_ranges_and_all_rows(spark, sample_dir, tmp_path):
    sales_df = read_table(spark, sample_dir, "channel_sales")
    clustered_df = rewrite_clustered(
        sales_df, str(tmp_path), ["sales_price", "order_number", "item_sk"]
    )
    assert collect_sorted_rows(clustered_df) == collect_sorted_rows(sales_df)

    prices = [
        pq.read_table(path)["sales_price"].drop_null().to_pylist()
        for path in tmp_path.glob("*/*.parquet")
    ]
    ranges = sorted((min(values), max(values)) for values in prices if values)
    assert len(prices) >= MIN_FILES
    assert all(
        high <= low for (_, high), (low, _) in zip(ranges, ranges[1:], strict=False)
    )
    assert sum(low <= 100 and high >= 50 for low, high in ranges) < len(prices) / 2


def test_archiving_never_overwrites_files(spark, tmp_path):
    for content in ("first", "second"):
        (tmp_path / "a b.txt").write_text(content)
        files.archive_files(
            spark, [(tmp_path / "a b.txt").as_uri()], str(tmp_path / "archive")
        )
    assert sorted(path.read_text() for path in tmp_path.glob("archive/*/*.txt")) == [
        "first",
        "second",
    ]
    assert not (tmp_path / "a b.txt").exists()


def test_timestamps_are_read_without_time_zone(spark, awkward_dir):
    assert read_table(spark, awkward_dir, "run_staging").agg(
        F.min("landed_at")
    ).first()[0] == datetime(2024, 7, 29)


def test_release_deletes_only_files_staged_for_given_dataframe(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    retained_df = session.stage(source_df)
    released_df = session.stage(source_df)
    released_file = released_df.inputFiles()[0]
    session.release(source_df, retained_df.where("id > 0"), released_df, released_df)
    assert source_df.count() == retained_df.count() == 3 and not files.exists(
        spark, released_file
    )


def test_stage_with_cleanup_deletes_only_intermediate_files(spark):
    existing_df = session.stage(spark.range(3))
    intermediate_files = []

    def track_file(staged_df):
        intermediate_files.append(staged_df.inputFiles()[0])
        return staged_df

    def build_inner():
        return track_file(session.stage(existing_df)).where("id > 0")

    result = session.stage_with_cleanup(
        lambda: track_file(session.stage_with_cleanup(build_inner)).union(existing_df)
    )
    with pytest.raises(PySparkException):
        session.stage_with_cleanup(lambda: build_inner().select("absent"))
    assert (existing_df.count(), result.count()) == (3, 5)
    assert [files.exists(spark, path) for path in intermediate_files] == [False] * 3
