"""Reference SQL definitions of the named queries, in DuckDB's dialect.

A definition specifies a query's result without optimizing for scale, so it serves as both concise
documentation and an independent check. It is named after the query, lives in the ``sql``
directory of the query's package, and runs against views named after the input tables.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

# Shared CTEs that definitions can reference as tables. Each may depend on those listed before it.
_SHARED_RELATIONS = (
    ("playmart.sources", "json_lines"),
    ("playmart.sources", "json_fields"),
    ("playmart.sources", "catalog_records"),
    ("playmart.sources", "activity_records"),
    ("playmart.plans", "log_events"),
    ("playmart.plans", "log_plays"),
    ("playmart.plans", "play_times"),
    ("playmart.plans", "artist_pairs"),
    ("playmart.plans", "track_plays"),
    ("playmart.jobs", "file_events"),
    ("playmart.jobs", "file_pairs"),
)


def has_sql_definition(query: Callable) -> bool:
    """Return whether the query has a SQL definition. Approximate and model-based queries don't."""
    return _sql_file(*_get_sql_location(query)).is_file()


def get_sql_definition(query: Callable) -> str:
    """Return the SQL statement that defines a named query."""
    return load_sql(*_get_sql_location(query))


def load_sql(package: str, name: str) -> str:
    """Load a statement from a package's ``sql`` directory, prepending the shared CTEs it uses."""
    body = _sql_file(package, name).read_text(encoding="utf-8")
    ctes: list[str] = []
    for cte_package, relation in reversed(_SHARED_RELATIONS):
        if re.search(rf"\b{relation}\b", "".join([body, *ctes])):
            cte_body = _sql_file(cte_package, relation).read_text(encoding="utf-8")
            ctes.insert(0, f"{relation} AS (\n{cte_body})")
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})"


def _get_sql_location(query: Callable) -> tuple[str, str]:
    return query.__module__.rpartition(".")[0], query.__name__


def _sql_file(package: str, name: str) -> Traversable:
    return files(package).joinpath("sql", f"{name}.sql")
