"""Load the reference SQL statements (DuckDB dialect) that query results are tested against.

Each statement is stored in the ``sql`` directory of its query's package. Dependencies are declared in a
``-- uses: a, b`` header, where ``c as a`` substitutes statement ``c`` for ``a``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("pegflow.plans", "pegflow.jobs", "pegflow.streaming")


@cache
def _texts() -> dict[str, str]:
    entries = [
        entry
        for package in _PACKAGES
        for entry in files(package).joinpath("sql").iterdir()
    ]
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }


def _add_with_dependencies(ctes: dict[str, str], name: str, alias: str) -> None:
    """Add a statement to ``ctes`` after its dependencies, unless ``alias`` is already defined."""
    if alias in ctes:
        return
    header = re.search(r"^-- uses: (.+)$", _texts()[name], re.MULTILINE)
    for dependency in header.group(1).split(", ") if header else ():
        dep_name, _, dep_alias = dependency.partition(" as ")
        _add_with_dependencies(ctes, dep_name, dep_alias or dep_name)
    ctes[alias] = _texts()[name]


def has_statement(name: str) -> bool:
    return name in _texts()


def build_statement(name: str) -> str:
    """Build a self-contained statement, with dependencies as CTEs, over views named after the raw tables."""
    ctes: dict[str, str] = {}
    _add_with_dependencies(ctes, name, name)
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
