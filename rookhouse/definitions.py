"""Reference SQL definitions of the job outputs.

In each package, ``sql/<name>.sql`` defines a result in DuckDB SQL, written for clarity rather than
scale. The tests compare every job with its definition. A first line of the form ``-- uses: a, b``
declares the definitions that a file depends on. ``@name`` inlines a full definition as a subquery,
with its input table names resolved in the enclosing scope.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _resolve_dependencies(name: str) -> list[str]:
    header = _SQL_FILES[name].read_text(encoding="utf-8").partition("\n")[0]
    direct_deps = (
        header.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if header.startswith(_USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def get_definition_names() -> set[str]:
    """Return the names of all SQL definitions, covering jobs and their shared intermediate results."""
    return set(_SQL_FILES)


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with the definition's dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_SQL_FILES[cte_name].read_text(encoding='utf-8')})"
        for cte_name in (*_resolve_dependencies(name), name)
    ]
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(
        r"(?<= )@(\w+)", lambda match: f"({build_definition_sql(match[1])})", query
    )
