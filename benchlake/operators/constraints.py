"""Declarative table constraints that report violations per row instead of failing the job."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, size, when

from benchlake.functions.json_text import build_struct


class Rule(NamedTuple):
    """A constraint on one field. As in SQL, a row fails only if `broken` is true; a null result passes."""

    name: str
    field: str
    broken: Column


def not_null(field: str) -> Rule:
    """Return a rule requiring the column to be non-null."""
    return Rule("not_null", field, col(field).isNull())


def positive(field: str) -> Rule:
    """Return a rule requiring the column's non-null values to be greater than 0."""
    return Rule("positive", field, col(field) <= 0)


def violations(rules: Iterable[Rule]) -> Column:
    """Return an array with a (rule, field) struct for each rule the row violates."""
    checks = (
        when(rule.broken, build_struct(rule=lit(rule.name), field=lit(rule.field)))
        for rule in rules
    )
    return array_compact(array(*checks))


def split_by_violations(
    df: DataFrame, column: str = "violations"
) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows and invalid rows with their violations. No rows are dropped."""
    has_violations = size(column) > 0
    return df.where(~has_violations).drop(column), df.where(has_violations)
