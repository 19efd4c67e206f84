"""Reference implementations of the queries in plain DuckDB SQL, used as test oracles.

``<name>.sql`` corresponds to the query of that name. An optional first line ``-- uses: a, b`` lists
dependencies, here or in ``parts/``, that are prepended as common table expressions (CTEs);
``c as a`` substitutes ``c`` for ``a``. The statements favour simplicity, using windows and
self-joins that would not scale. They are never run on Spark.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def has_sql_statement(name: str) -> bool:
    """Return whether reference SQL exists for a query's full result."""
    return (_SQL_DIR / f"{name}.sql").exists()


def statement(name: str) -> str:
    """Build the SQL for a query or shared part, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_sql_dependencies(name, name, ctes)
    cte_definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_sql_dependencies(name: str, alias: str, ctes: dict[str, str]) -> None:
    if alias in ctes:
        return
    directory = _SQL_DIR if has_sql_statement(name) else _SQL_DIR / "parts"
    sql = (directory / f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        header, sql = sql.split("\n", 1)
        for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
            tokens = dependency.split()
            _collect_sql_dependencies(tokens[0], tokens[-1], ctes)
    ctes[alias] = sql
