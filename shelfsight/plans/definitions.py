"""Reference DuckDB SQL for the queries, used by the tests to compute expected results.

Each file in ``sql/`` defines one relation and may reference the others by name.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in sql_dir.iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    references = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_statements()[name])
    dependencies = [
        dep
        for ref in references
        if has_sql_definition(ref)
        for dep in _resolve_dependencies(ref)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def has_sql_definition(name: str) -> bool:
    return name in _load_sql_statements()


def sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]}\n)"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
