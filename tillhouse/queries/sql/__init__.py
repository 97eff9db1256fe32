"""DuckDB SQL reference implementations of the queries, used in tests to verify Spark's results.

Each file contains one ``SELECT`` and may reference source tables and sibling files by name.
Files in ``shared`` define CTEs used by multiple queries; they cover both the prior and current
sources, distinguished by a ``snapshot`` column. Files in ``scalar`` define macros that take a
``$value`` argument and are called like functions: ``$tidy(name)``. Columns with
implementation-defined values, such as most surrogate keys, are omitted.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def query_names() -> list[str]:
    """Return the sorted names of queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str, *extra_dirs: Path) -> str:
    """Build self-contained SQL for a query or shared CTE in this package or ``extra_dirs``."""
    search_dirs = (_SQL_DIR, _SQL_DIR / "shared", *extra_dirs)
    sql_files = {
        path.stem: path for directory in search_dirs for path in directory.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = _expand_scalar_macros(sql_files[relation].read_text())
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _expand_scalar_macros(sql: str) -> str:
    def expand(match: re.Match) -> str:
        expression = (_SQL_DIR / "scalar" / f"{match[1]}.sql").read_text()
        return f"({_expand_scalar_macros(expression.replace('$value', match[2]))})"

    return re.sub(r"\$(\w+)\(([\w.]+)\)", expand, sql)
