"""Build executable DuckDB statements from the SQL definitions of the predefined queries.

A definition reads the raw tables by name. It declares dependencies on other definitions in a
``-- uses: first, second`` line, and these are prepended as common table expressions (CTEs).
``${name}`` expands to another definition's full SQL, so that it can be applied to different input.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_definition(name: str) -> bool:
    return name in _load_sql_sources()


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named definition."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_sources()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: build_definition_sql(match[1]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )


def _resolve_dependencies(name: str) -> list[str]:
    match = _USES_PATTERN.search(_load_sql_sources()[name])
    dependencies = (
        [
            dep
            for direct_dep in match[1].split(", ")
            for dep in _resolve_dependencies(direct_dep)
        ]
        if match
        else []
    )
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _load_sql_sources() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}
