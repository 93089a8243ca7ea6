"""Independent DuckDB reference queries that define each job's expected output.

Each query is stored in the ``sql`` directory next to its job and reads the input tables through
views of the same names. A ``-- uses: a, b`` directive makes other queries available as CTEs.
"""

import re
from functools import cache
from importlib.resources import files

_USES_DIRECTIVE_RE = re.compile(r"-- uses: (.+)")


def load_expected_sql(name: str) -> str:
    """Return the named reference query with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statements()[cte_name]
        for dependencies in _USES_DIRECTIVE_RE.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every reference query, keyed by name."""
    sql_dirs = (package / "sql" for package in files("gaugeworks").iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
