"""Split SQL scripts into statements and rewrite their interval syntax for Spark SQL."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

_COMMENT = r"--[^\n]*+|/\*(?s:.*?)\*/"
_QUOTED = r""""[^"]*+"|'[^']*+'"""
_COMMENT_OR_QUOTED = f"{_COMMENT}|{_QUOTED}"
_STATEMENT = rf"(?:{_QUOTED}|[^;])++"


def split_script(script: str) -> list[str]:
    """Split a script into statements and strip comments. Quoted semicolons and dashes are treated as literal text."""
    uncommented_sql = re.sub(
        f"({_QUOTED})|{_COMMENT}", lambda match: match[1] or " ", script
    )
    return [
        statement
        for raw_statement in re.findall(_STATEMENT, uncommented_sql)
        if (statement := raw_statement.strip())
    ]


def split_script_column(script: Column) -> Column:
    """Split a script column into an array of statements, using the same rules as `split_script`."""
    uncommented_sql = regexp_replace(
        script, rf"(?s)\G((?:(?!{_COMMENT})(?:{_QUOTED}|.))*+)(?:{_COMMENT})", "$1 "
    )
    raw_statements = regexp_extract_all(uncommented_sql, lit(_STATEMENT), 0)
    return array_remove(
        transform(
            raw_statements, lambda statement: btrim(statement, lit(" \t\n\v\f\r"))
        ),
        "",
    )


def in_spark_dialect(statement: Column) -> Column:
    """Rewrite `day + 30 days` (the benchmark kit's syntax) and `day + '30 days'::interval` to use a standard interval.

    Comments and quoted text, such as the column name "31-60 days", are left unchanged.
    """
    cast_pattern = r"'\s*::\s*interval\b"
    offset_pattern = rf"[-+]\s*(?:[0-9]+\s+days?\b|'[0-9]+\s+days?{cast_pattern})"
    prefix_pattern = rf"\G((?:(?!{offset_pattern})(?:{_COMMENT_OR_QUOTED}|.))*+)"
    capture_pattern = rf"([-+])\s*'?([0-9]+)\s+days?(?:{cast_pattern})?"
    return regexp_replace(
        statement, f"(?is){prefix_pattern}{capture_pattern}", "$1$2 INTERVAL '$3' DAY"
    )
