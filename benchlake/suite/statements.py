"""Render query templates into runnable SQL scripts.

A `query<number>.tpl` template starts with parameter definitions. Three kinds are supported:

    define _LIMIT = 100;                        a constant
    define YEAR = random(2019, 2022, uniform);  a random integer from a range
    define CHANNEL = text('store', 'web');      a random choice of strings

In its statements, `[NAME]` is replaced with the parameter's value and `[_LIMITC]` with the LIMIT clause.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    col,
    concat,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    trim,
    when,
    xxhash64,
)

from benchlake.functions.json_text import build_struct
from benchlake.functions.sql_text import in_spark_dialect, split_script_column
from benchlake.operators.frames import evaluate_once

TEMPLATE_PATH_PATTERN = r"(?:\A|/)query([0-9]{1,9})\.tpl\z"
DEFINITION_PATTERN = r"(?is)\Adefine\s+(\w+)\s*=\s*(.*)\z"
RANDOM_RANGE_PATTERN = (
    r"(?i)\Arandom\s*\(\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)\s*,\s*uniform\s*\)\z"
)
PLACEHOLDER_PATTERN = r"\[[A-Za-z_]\w*\]"


def _sample_parameter(definition: Column, seed: int) -> Column:
    """Return a struct of the parameter's name and sampled value. The value is null if the definition is invalid."""
    name, expression = (
        regexp_extract(definition, DEFINITION_PATTERN, group) for group in (1, 2)
    )
    low, high = (
        regexp_extract(expression, RANDOM_RANGE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    choices = regexp_extract_all(expression, lit("'([^']*)'"))
    sample_hash = xxhash64(lit(seed), "query_no", name)
    value = (
        when(low <= high, (low + pmod(sample_hash, high - low + 1)).cast("string"))
        .when(
            expression.startswith("text(") & (size(choices) > 0),
            choices[pmod(sample_hash, size(choices))],
        )
        .when(expression.rlike(r"\A-?[0-9.]+\z"), expression)
    )
    return build_struct(name=name, value=value)


def _substitute_parameter(text: Column, parameter: Column) -> Column:
    return replace(
        text, concat(lit("["), parameter["name"], lit("]")), parameter["value"]
    )


def generate_scripts(files: DataFrame, seed: int) -> DataFrame:
    """Render each template in `files` (path, body), returning its sampled `parameters` and Spark SQL `query_text`.

    Sampling is deterministic: it hashes the seed, query number and parameter name. `runnable` is false if any
    placeholder has no valid definition.
    """
    templates_df = files.where(col("path").rlike(TEMPLATE_PATH_PATTERN)).select(
        "path",
        regexp_extract("path", TEMPLATE_PATH_PATTERN, 1).cast("int").alias("query_no"),
        "body",
    )
    parameters = transform(
        "pieces", lambda statement: _sample_parameter(statement, seed)
    )
    parsed_df = evaluate_once(
        evaluate_once(templates_df, pieces=split_script_column(col("body"))),
        drawn=F.filter(parameters, lambda parameter: parameter["value"].isNotNull()),
        text=array_join(
            F.filter("pieces", lambda statement: ~statement.rlike(DEFINITION_PATTERN)),
            ";\n",
        ),
    )
    limit_clause = when(
        array_contains("drawn.name", "_LIMIT"), "LIMIT [_LIMIT]"
    ).otherwise("")
    text_with_limit = replace(
        regexp_replace("text", r"\[_LIMIT[AB]\]", ""), lit("[_LIMITC]"), limit_clause
    )
    return parsed_df.select(
        "path",
        "query_no",
        expr(
            "array_join(transform(drawn, each -> each.name || '=' || each.value), ', ') AS parameters"
        ),
        trim(
            in_spark_dialect(aggregate("drawn", text_with_limit, _substitute_parameter))
        ).alias("query_text"),
    ).withColumn("runnable", ~col("query_text").rlike(PLACEHOLDER_PATTERN))
