"""Look up the built-in queries and their SQL definitions by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from ledgerwatch.plans import DEFAULT_AS_OF

QUERY_MODULES = (
    "ingest",
    "metrics",
    "rules",
    "alerts",
    "anomalies",
    "dashboard",
    "tasks",
    "flows",
    "streams",
    "network",
    "estimates",
    "models",
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name and ordered by module."""
    modules = [
        import_module(f"{__package__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definition(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL over the input tables, or None if it has none.

    In a template, ``$now`` expands to ``DEFAULT_AS_OF`` and ``$other`` to a subquery loaded from
    ``other.sql``.
    """
    path = next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
    if path is None:
        return None
    template = Template(path.read_text())
    substitutions = {
        key: (
            f"TIMESTAMP '{DEFAULT_AS_OF}'"
            if key == "now"
            else f"(\n{load_sql_definition(key)})"
        )
        for key in template.get_identifiers()
    }
    return template.safe_substitute(substitutions)
