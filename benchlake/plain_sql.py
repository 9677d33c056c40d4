"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

Each package keeps its statements in `sql/<name>.sql`. A `-- uses: a, b` line declares dependencies on other
statements, which are included as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Return the statement `name` with its dependencies as CTEs, ready to run on a data directory's tables."""
    ctes = {}

    def collect_ctes(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _SQL_FILES[cte_name].read_text("utf-8").strip()
            for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    collect_ctes(dependency)
            ctes[cte_name] = sql

    collect_ctes(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
