"""End-to-end tests that load a synthetic benchmark kit from its schema and chunk files and time its SQL statements."""

import re
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import lit

from benchlake.cli import main
from benchlake.functions.sql_text import in_spark_dialect, split_script
from benchlake.operators.frames import create_literal_df
from benchlake.sources.chunks import ChunkTable
from benchlake.sources.snapshots import get_current_folder, read_current
from benchlake.suite.queries import load_and_time_scripts, timed_sql_scripts
from benchlake.suite.scripts import (
    run_scripts,
    parse_script_statements,
    create_session_with_views,
)
from benchlake.timings.collect import read_timings, read_stored_query_times
from benchlake.timings.summaries import score_revisions
from benchlake.warehouse.definitions import parse_schema
from benchlake.warehouse.queries import load_with_schema_script
from tests.support import assert_same_rows, connect_duckdb, write_tables

TABLE_DDL = """
-- create table retired (id integer);
create table shop (
    shop_id     integer       not null,
    shop_name   char(16)              ,
    opening_time time                 ,
    primary key (shop_id)
);
CREATE TABLE shop_sale (sold_on DATE NOT NULL, shop_id INTEGER, note VARCHAR(200), paid DECIMAL(7,2));
"""
INDEX_DDL = """
create index by_day on shop_sale (sold_on desc, paid);
 CREATE INDEX by_shop ON shop_sale(shop_id);
"""
CHUNKS = {
    "shop_1_2.dat": "1|Café|09:00:00|\n2|Kiosk||\n",
    "shop_sale_1_2.dat": "2020-01-01|1||1.50|\n2020-01-31|2|a;b|2.00|\n",
    "shop_sale_2_2.dat": "2020-02-01|1||4.00|\n",
}
SCRIPTS = {
    "2.sql": """-- the first month; it's inclusive
        select shop_name, paid as "30 days" from shop, shop_sale
        where shop.shop_id = shop_sale.shop_id and sold_on <= (cast('2020-01-01' as date) + 30 days);
        select note, note from shop_sale where note = 'a;b';
        -- end
    """,
    "10.sql": "select * from shop_sale where sold_on > cast('2020-02-15' as date) - '14 days'::interval limit 100",
    "notes.txt": "select nothing;",
}


@pytest.fixture
def kit(spark, tmp_path):
    """Write the kit and return the CLI arguments for timing its statements, omitting those for loading its chunks."""
    files = {"tables.sql": TABLE_DDL, "indexes.sql": INDEX_DDL}
    files |= {f"chunks/{name}": text for name, text in CHUNKS.items()}
    files |= {f"scripts/{name}": text for name, text in SCRIPTS.items()}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, "latin-1")
    path_args = [
        f"--{option}={tmp_path / option}" for option in ("scripts", "target", "output")
    ]
    schema_args = [
        "--schema",
        str(tmp_path / "tables.sql"),
        str(tmp_path / "indexes.sql"),
    ]
    return ["run-scripts", "--revision=next", "--scale-gb=1", *path_args, *schema_args]


def write_kit_folder(folder, scripts, chunks):
    lines = [
        {"file_name": name, "line_no": line_no, "raw": line.encode("latin-1")}
        for name, text in chunks.items()
        for line_no, line in enumerate(text.split(), start=1)
    ]
    files = [{"path": path, "body": body} for path, body in scripts.items()]
    return write_tables(
        folder,
        {"suite_files": files, "dat_lines": lines[:2], "more_dat_lines": lines[2:]},
    )


def test_parse_schema_extracts_types_keys_and_indexes(spark):
    invalid_ddl = (
        "create index i on shop (shop_id, gone)",
        "create index j on gone (shop_id)",
    )
    (shop, sale), rejected_ddl = parse_schema(
        [TABLE_DDL, INDEX_DDL * 2, ";".join(invalid_ddl)]
    )
    fields = {"shop_id": "int", "shop_name": "string", "opening_time": "string"}
    assert shop == ChunkTable(
        "shop",
        fields,
        key=("shop_id",),
        required=("shop_id",),
        lengths={"shop_name": 16},
    )
    assert list(sale.fields.values()) == ["date", "int", "string", "decimal(7,2)"]
    assert (sale.key, sale.indexes, rejected_ddl) == (
        (),
        (("sold_on", "paid"), ("shop_id",)),
        invalid_ddl,
    )


def test_files_load_atomically_in_name_order_with_constraints_enforced(spark, tmp_path):
    scripts = {
        "schema/tables.sql": """CREATE TABLE IF NOT EXISTS T (K bigint, V varchar ( 2 ), primary key ( k ));
            create table bare (text text not null, d decimal( 3 , 1 ))""",
        "schema/indexes.sql": "create index a on t (v); create index b on bare (d, gone);",
    }
    # Files 10, 3, 5 and 9 are loaded: keys conflict with those of previously loaded files, but not rejected ones.
    chunks = {
        10: "1|é 2|é",
        2: "2|b 3|b",
        3: "3|| 4|cc",
        4: "4|d 5|d",
        5: "5|e",
        6: "6|f 6|f",
    }
    chunks |= {7: "7|ggg", 8: "8|h |h", 9: '6|"" 7|É 8|é'}
    data_dir = write_kit_folder(
        tmp_path,
        scripts,
        {f"t_{chunk_no}_10.dat": text for chunk_no, text in chunks.items()},
    )
    expected = [
        ("t", "k", 1, "bigint", False, False, 8, 0, 8),
        ("t", "v", 2, "string", True, True, 8, 1, 5),
        ("bare", "text", 1, "string", False, False, 0, 0, 0),
        ("bare", "d", 2, "decimal(3,1)", True, False, 0, 0, 0),
    ]
    assert_same_rows(load_with_schema_script(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("chunk", "rows", "total"), [("1|2.50 2||", 2, "2.50"), ("1|2.50 1|4", 0, "0.00")]
)
def test_end_to_end_results_reflect_loaded_chunks(spark, tmp_path, chunk, rows, total):
    scripts = {
        "schema/tables.sql": "create table t (k integer, paid decimal(7,2), primary key (k))",
        "schema_queries/1.sql": "select * from t; select * from item_dim",
    }
    result = load_and_time_scripts(
        spark, write_kit_folder(tmp_path, scripts, {"t_1_1.dat": chunk})
    )
    expected = [(1, "ok", rows, Decimal(total)), (2, "failed", None, None)]
    assert_same_rows(
        result.select("statement_no", "status", "result_rows", "control_total"),
        expected,
    )


def test_statements_run_as_ansi_queries_and_failures_are_isolated(spark, tmp_path):
    expected = {
        "select length('it''s \\n; -- + 1 days\\')": (1, 21),
        'select 1 as "a""b", 2 as "a""b"': (1, 2),
        "select 1 where date '2020-01-01' + /* /* */ 2 -- two\n days = '2020-01-03'": (
            1,
            1,
        ),
        "select 1e0": (1, None),
        'select "name"': (None, None),
        "select 1 / 0": (None, None),
        "selec 1": (None, None),
        "create temporary view made as select 1": (None, None),
        "select * from made": (None, None),
    }
    scripts_df = create_literal_df(
        spark, [("1.sql", ";\r\n".join(expected))], "path string, body string"
    )
    outcomes = sorted(
        run_scripts(
            create_session_with_views(spark, {}), scripts_df, "next", 1, str(tmp_path)
        ).collect()
    )
    assert [(row.result_rows, row.control_total) for row in outcomes] == list(
        expected.values()
    )
    assert all(
        (row.status == "failed") == bool(row.error) == (row.elapsed_ms is None)
        for row in outcomes
    )
    assert read_timings(spark, str(tmp_path)).count() == 4


def test_sample_script_row_counts_match_duckdb(spark, sample_dir):
    connection = connect_duckdb(sample_dir)
    expected = []
    for path, body in connection.sql(
        "FROM suite_files WHERE path LIKE 'generated_queries/%.sql'"
    ).fetchall():
        for statement_no, statement in enumerate(split_script(body), start=1):
            try:
                row_count = len(
                    connection.sql(
                        re.sub(r"(?i)([-+] \d+) days\)", r"\1)", statement)
                    ).fetchall()
                )
            except duckdb.BinderException:
                row_count = None
            expected.append((path, statement_no, row_count))
    assert_same_rows(
        timed_sql_scripts(spark, sample_dir).select(
            "path", "statement_no", "result_rows"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "query", [load_with_schema_script, load_and_time_scripts, timed_sql_scripts]
)
def test_returns_no_rows_without_scripts(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_statements_split_on_semicolons_outside_quotes_and_comments(spark):
    body = "select ';' /* ; */, \"a;\" -- b;\n;; select d+1 DAYS;\n/* end */ -- here\n"
    statements_df = parse_script_statements(
        create_literal_df(
            spark, [("kit/query_7.sql", body)], "path string, body string"
        )
    )
    expected = [(7, 1, "select ';'  , \"a;\""), (7, 2, "select d+ INTERVAL '1' DAY")]
    assert_same_rows(statements_df.drop("path"), expected)
    assert split_script(body) == [expected[0][2], "select d+1 DAYS"]


def test_day_offsets_are_rewritten_only_outside_quotes_and_comments(spark):
    unchanged_sql = (
        "select a \"31-60 days\", '+ 2 days', b - 3 daysold -- it's + 4 days\n"
        + " + c" * 20_000
    )
    statement = f"{unchanged_sql} (d + 5 days), d -'6 days'::interval {unchanged_sql}"
    rewritten_sql = (
        spark.range(1)
        .select(in_spark_dialect(lit(statement)).alias("text"))
        .first()
        .text
    )
    assert (
        rewritten_sql
        == f"{unchanged_sql} (d + INTERVAL '5' DAY), d - INTERVAL '6' DAY {unchanged_sql}"
    )


def test_kit_can_be_timed_again_without_reloading(spark, kit, tmp_path):
    main([*kit, f"--folder={tmp_path / 'chunks'}"])
    main([*kit, "--revision=mainline"])
    timings_df = read_timings(spark, str(tmp_path / "output")).where("elapsed_ms > 0")
    expected = [(2, "2.sql", 1, 2), (2, "2.sql", 2, 1), (10, "10.sql", 1, 0)]
    assert_same_rows(
        timings_df.select("query_no", "file_name", "statement_no", "result_rows"),
        expected * 2,
    )
    scores_df = score_revisions(
        read_stored_query_times(spark, str(tmp_path / "output"))
    )
    assert_same_rows(
        scores_df.select("revision", "timings", "compared"), [("next", 3, 2)]
    )
    for command in ("score-timings", "compare-timings"):
        main([command, f"--timings={tmp_path / 'output'}"])
    shops_df = read_current(spark, str(tmp_path / "target" / "shop"))
    assert_same_rows(shops_df, [(1, "Café", "09:00:00"), (2, "Kiosk", None)])
    assert not spark.catalog.tableExists("shop")


def test_indexed_columns_are_sorted_or_have_bloom_filters(spark, kit, tmp_path):
    sales_chunk = "".join(
        f"2021-01-{shop_id % 28 + 1:02d}|{shop_id}||1.00|\n" for shop_id in range(500)
    )
    (tmp_path / "chunks" / "shop_sale_2_2.dat").write_text(sales_chunk)
    main([*kit, f"--folder={tmp_path / 'chunks'}"])
    [part_file] = Path(
        get_current_folder(spark, str(tmp_path / "target" / "shop_sale"))
    ).glob("*.parquet")
    sale_dates = duckdb.sql(f"SELECT sold_on FROM '{part_file}'").fetchall()
    assert sale_dates == sorted(sale_dates)
    bloom_columns = duckdb.sql(
        f"SELECT path_in_schema FROM parquet_metadata('{part_file}') WHERE bloom_filter_offset > 0"
    )
    assert bloom_columns.fetchall() == [("shop_id",)]


def test_partial_load_aborts_before_timing(spark, kit, tmp_path):
    (tmp_path / "chunks" / "shop_sale_2_2.dat").write_text("|1||4.00|\n")
    with pytest.raises(SystemExit, match="rejected"):
        main([*kit, f"--folder={tmp_path / 'chunks'}"])
    quarantine_df = read_current(spark, str(tmp_path / "target" / "quarantine"))
    assert_same_rows(
        quarantine_df, [("shop_sale", "shop_sale_2_2.dat", 1, b"|1||4.00|")]
    )
    assert not (tmp_path / "output").exists()
