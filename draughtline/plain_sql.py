"""Reference implementations of the queries in plain DuckDB SQL, used to verify the Spark code independently.

Each statement lives in the ``sql`` folder next to the code it describes. Statements favour clarity over performance
and can reference each other by name, like tables. ``$name`` is a placeholder for a run parameter, and
``{{statement name=value}}`` expands to a subquery that evaluates a statement with different parameters.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path
from string import Template

from draughtline.settings import DEFAULT_RUN_TIME, GRAIN

_DEFAULT_PARAMETERS = {
    "commodity": GRAIN,
    "run_time": str(DEFAULT_RUN_TIME),
    "known_before": "infinity",
}


@cache
def statements() -> dict[str, str]:
    """Load the SQL text of every statement, keyed by name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def plain_sql(name: str, **parameters: str) -> str:
    """Render the named statement as a single query over the input tables."""
    return expand_sql(statements()[name], **parameters)


def expand_sql(text: str, **parameters: str) -> str:
    """Render SQL as a single query over the input tables, including the statements it references as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_referenced_statements(text)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_referenced_statements(statements()[name])
            pending += dependencies[name]
    ctes = [
        f"{name} AS MATERIALIZED (\n{statements()[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{text})" if ctes else text
    return re.sub(
        r"\{\{(.+?)\}\}",
        _render_subquery,
        Template(query).safe_substitute(_DEFAULT_PARAMETERS | parameters),
    )


def _find_referenced_statements(text: str) -> list[str]:
    return sorted(set(re.findall(r"\b(?:FROM|JOIN) (\w+)", text)) & statements().keys())


def _render_subquery(mention: re.Match[str]) -> str:
    name, *parameters = mention.group(1).split()
    return (
        "("
        + plain_sql(name, **dict(parameter.split("=") for parameter in parameters))
        + ")"
    )
