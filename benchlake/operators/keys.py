"""Audits of primary and foreign key constraints, which Parquet tables don't enforce."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline, isnotnull, lit

from benchlake.functions.json_text import build_struct
from benchlake.operators.frames import all_of, create_literal_df, union_all


class UniqueKey(NamedTuple):
    """Key columns of a table. When used as a constraint, the key must be non-null and unique."""

    table: str
    columns: tuple[str, ...]


class ForeignKey(NamedTuple):
    """A child table key whose values must exist in a parent table, unless any key column is null."""

    child: UniqueKey
    parent: UniqueKey


def audit_keys(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, UniqueKey | ForeignKey]
) -> DataFrame:
    """Count total `rows`, `checked` rows, `failed` rows and distinct `failed_keys` for each constraint `name`.

    Each table is scanned once and no tables are joined. The values of a key and of all foreign keys referencing
    it are counted in one aggregation, so hot keys and duplicate parent keys are combined before the shuffle.
    """
    # Role 0 is the parent key itself; higher roles are the foreign keys that reference it.
    roles_by_key: dict[UniqueKey, list[UniqueKey]] = {}
    constraint_rows = []
    for name, constraint in constraints.items():
        child, parent = (
            constraint
            if isinstance(constraint, ForeignKey)
            else (constraint, constraint)
        )
        roles = roles_by_key.setdefault(parent, [parent])
        if child not in roles:
            roles.append(child)
        constraint_rows.append(
            (name, list(roles_by_key).index(parent), roles.index(child))
        )

    values_df = _stack_key_values(tables, list(roles_by_key.values()))
    role_counts = array(
        *(
            count_if(col("role") == role)
            for role in range(max(map(len, roles_by_key.values())))
        )
    )
    metrics_df = (
        values_df.groupBy(*(column for column in values_df.columns if column != "role"))
        .agg(role_counts.alias("counts"))
        .selectExpr(
            "key", "complete", "counts[0] AS parents", "posexplode(counts) AS (role, n)"
        )
        .where("n > 0")
        .withColumn(
            "broken",
            expr("if(role = 0, n > 1 OR NOT complete, complete AND parents = 0)"),
        )
        .groupBy("key", "role")
        .agg(
            expr("sum(n) AS rows"),
            expr("sum(if(role = 0 OR complete, n, 0)) AS checked"),
            expr("sum(if(broken, n, 0)) AS failed"),
            expr("count_if(broken) AS failed_keys"),
        )
    )
    constraints_df = create_literal_df(
        values_df.sparkSession, constraint_rows, "name string, key int, role int"
    )
    return (
        constraints_df.join(metrics_df, ["key", "role"], "left")
        .drop("key", "role")
        .fillna(0)
    )


def _stack_key_values(
    tables: Mapping[str, DataFrame], roles_by_key: list[list[UniqueKey]]
) -> DataFrame:
    """Unpivot each table row into one narrow row per key role. Different keys share the same value columns."""
    entries = defaultdict(list)
    for key_index, roles in enumerate(roles_by_key):
        for role, (table, columns) in enumerate(roles):
            metadata = {
                "key": lit(key_index),
                "role": lit(role),
                "complete": all_of(map(isnotnull, columns)),
            }
            entries[table].append(metadata | _assign_key_slots(tables[table], columns))

    def unpivot_table(table: str) -> DataFrame:
        defaults = {name: lit(None) for entry in entries[table] for name in entry}
        return tables[table].select(
            inline(
                array(*(build_struct(**defaults | entry) for entry in entries[table]))
            )
        )

    return union_all(map(unpivot_table, entries))


def _assign_key_slots(df: DataFrame, columns: tuple[str, ...]) -> dict[str, Column]:
    dtypes = dict(df.dtypes)
    slot_counts = Counter()
    slots = {}
    for column in columns:
        slot_type = (
            "bigint"
            if dtypes[column] in ("tinyint", "smallint", "int", "bigint")
            else "string"
        )
        slots[f"{slot_type}_{slot_counts[slot_type]}"] = col(column).cast(slot_type)
        slot_counts[slot_type] += 1
    return slots
