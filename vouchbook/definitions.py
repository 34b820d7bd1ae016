"""Reference DuckDB SQL definitions of the queries, used to validate the Spark plans.

Each ``.sql`` file is stored next to the plan it describes and states the business rules literally,
using the default rules and run date, with no optimisation. A ``-- uses:`` line lists the
definitions it depends on. A ``${name}`` placeholder expands to that definition's full statement,
so a file can run it against tables it defines itself.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def list_sql_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_read_sql_files())


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement over the source tables for the named definition."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    statement = f"WITH {ctes}\nSELECT * FROM {name}"
    return re.sub(
        r"\$\{(\w+)\}", lambda match: build_definition_sql(match[1]), statement
    )


@cache
def _read_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies in topological order, followed by ``name`` itself."""
    uses = re.search(r"^-- uses: (.+)$", _read_sql_files()[name], re.MULTILINE)
    deps = [
        dep
        for direct_dep in (uses[1].split(", ") if uses else ())
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))
