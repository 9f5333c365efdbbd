"""Reference implementations of the relational jobs in plain DuckDB SQL.

These queries are not designed to scale. They define each result independently, and the tests
compare the Spark jobs against them. They expect the dataset's tables to be registered as views.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_VIEWS_NAME = "shared_views"


def list_query_names() -> list[str]:
    names = (
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(name for name in names if name != _SHARED_VIEWS_NAME)


def load_query(name: str) -> str:
    """Return the SQL for the named job, prefixed with the shared view definitions."""
    shared_sql, query_sql = (
        files(__name__).joinpath(f"{stem}.sql").read_text()
        for stem in (_SHARED_VIEWS_NAME, name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
