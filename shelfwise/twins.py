"""Reference queries that define each report's expected output in plain, unoptimised DuckDB SQL.

Each query is a `.sql` file next to the report's code, and the tests compare their results. It reads
source tables and other reference queries by name. Two comment directives are supported:

    -- decimals: revenue, profit         columns computed exactly and cast to double in the result
    -- override: table = query           a reference query that replaces a source table everywhere
"""

import re
from pathlib import Path

SQL_QUERY_PATHS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))
}


def build_sql_query(name: str) -> str:
    """Build a self-contained statement for the named reference query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_sql_dependencies(name, ctes)
    decimal_columns = [
        column
        for line in re.findall(r"^-- decimals: (.+)$", ctes[name], re.M)
        for column in line.split(", ")
    ]
    casts = ", ".join(f'"{column}"::DOUBLE AS "{column}"' for column in decimal_columns)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * {casts and f'REPLACE ({casts})'} FROM {name}"
    )


def _collect_sql_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    sql = SQL_QUERY_PATHS[name].read_text(encoding="utf-8")
    for table, override in re.findall(r"^-- override: (\w+) = (\w+)$", sql, re.M):
        _collect_sql_dependencies(override, ctes)
        ctes[table] = f"FROM {override}"
    for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if table in SQL_QUERY_PATHS:
            _collect_sql_dependencies(table, ctes)
    ctes[name] = sql
