"""Parsing and formatting of a decision-support dataset's chunk files: `<table>_<child>_<children>.dat`.

Lines are pipe-delimited Latin-1 CSV, usually with a trailing delimiter. An unquoted empty field is null,
`""` is the empty string, and nothing is trimmed. Spark's CSV reader is too permissive and can't report line numbers
for malformed records, so each line is validated with a per-table regex and then split with built-in string functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    replace,
    when,
)

from benchlake.functions.text import (
    csv_field_pattern,
    csv_value,
    split_outside_quotes,
    exact_cast_pattern,
)
from benchlake.operators.frames import all_of, evaluate_once
from benchlake.sources.files import read_numbered_lines

ENCODING = "ISO-8859-1"
DELIMITER = "|"
CHUNK_NAME_PATTERN = r"\A([a-z_]+)_([0-9]+)_([0-9]+)\.dat\z"


@dataclass(frozen=True)
class ChunkTable:
    """Schema and constraints of a table loaded from chunk files.

    `fields` maps column names to types, in file order. A line is malformed if a `required` field is null or a string
    exceeds its limit in `lengths`. `key` is the primary key, and `indexes` lists the columns of each secondary index.
    """

    name: str
    fields: dict[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    indexes: tuple[tuple[str, ...], ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)


def route_lines(lines: DataFrame, tables: Sequence[ChunkTable]) -> DataFrame:
    """Add `table_name` to (file_name, line_no, raw) rows based on the file name; null for unrecognized files."""
    table_name_pattern = "|".join(table.name for table in tables)
    table_name = regexp_extract(
        "file_name", rf"\A({table_name_pattern})_[0-9]+_[0-9]+\.dat\z", 1
    )
    return lines.withColumn("table_name", nullif(table_name, lit("")))


def read_chunk_folder(
    spark: SparkSession, chunk_dir: str, tables: Sequence[ChunkTable]
) -> DataFrame:
    """Read the lines of the files under `chunk_dir` and tag each with its `table_name`."""
    return route_lines(
        read_numbered_lines(spark, chunk_dir).selectExpr(
            "path AS file_name", "line_no", "raw"
        ),
        tables,
    )


def _build_line_pattern(table: ChunkTable) -> str:
    def build_field_pattern(data_type: str) -> str:
        if data_type == "string":
            return csv_field_pattern(DELIMITER)
        return f'(?:{exact_cast_pattern(data_type)}|"{exact_cast_pattern(data_type)}")'

    # A trailing delimiter is always dropped, so it never introduces an empty last field.
    return (
        r"\A"
        + r"\|".join(map(build_field_pattern, table.fields.values()))
        + r"(?:\||(?<!\|))\z"
    )


def _parse_field(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return csv_value(text)
    return when(text != "", replace(text, lit('"')).try_cast(data_type))


def parse_chunks(lines: DataFrame, table: ChunkTable) -> DataFrame:
    """Parse the lines routed to `table` into typed columns, which are only valid if the line is `well_formed`.

    The `raw` bytes are kept only for malformed lines.
    """
    text = col("_text")
    # The file name prefix filter can be pushed down to skip row groups; the derived table_name filter can't.
    table_lines = lines.where(
        col("file_name").startswith(table.name) & (col("table_name") == table.name)
    )
    decoded = evaluate_once(table_lines, _text=decode("raw", ENCODING))
    tokenized = evaluate_once(
        decoded,
        _fields=when(
            text.rlike(_build_line_pattern(table)),
            split_outside_quotes(text, DELIMITER),
        ),
    )
    raw_fields = {
        name: get("_fields", index) for index, name in enumerate(table.fields)
    }
    parsed = tokenized.withColumns(
        {
            name: _parse_field(raw_fields[name], data_type)
            for name, data_type in table.fields.items()
        }
    )

    # The regex can't detect numeric overflow or invalid calendar dates.
    cast_checks = (
        isnotnull(name) | (raw_fields[name] == "")
        for name, data_type in table.fields.items()
        if data_type != "string"
    )
    length_checks = (
        isnull(name) | (length(name) <= max_length)
        for name, max_length in table.lengths.items()
    )
    well_formed = all_of(
        [
            isnotnull("_fields"),
            *cast_checks,
            *length_checks,
            *map(isnotnull, table.required),
        ]
    )
    return parsed.withColumn("well_formed", well_formed).selectExpr(
        "table_name",
        "file_name",
        "line_no",
        "well_formed",
        "if(well_formed, NULL, raw) AS raw",
        *table.fields,
    )


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the well-formed lines, with file_name, line_no and the table's fields."""
    return parsed.where("well_formed").drop("table_name", "well_formed", "raw")


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines, with table_name, file_name, line_no and raw."""
    return parsed.where("NOT well_formed").select(
        "table_name", "file_name", "line_no", "raw"
    )


def format_chunk_line(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build an expression that serializes a row as a chunk line with a trailing delimiter.

    The string contains Latin-1 bytes, which Spark's text writer outputs unchanged.
    """
    column_types = dict(df.dtypes)

    def format_field(name: str) -> Column:
        text = col(name)
        if column_types[name] == "string":
            quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
            escaped = (
                when(
                    text.rlike(r"[\r\n]"),
                    raise_error(f"{name} holds a line end, which a chunk can't"),
                )
                .when(text.rlike(r'\A\z|["|]'), quoted)
                .otherwise(text)
            )
            text = encode(escaped, ENCODING)
        return coalesce(text.cast("string"), lit(""))

    return concat_ws(DELIMITER, *map(format_field, columns), lit(""))
