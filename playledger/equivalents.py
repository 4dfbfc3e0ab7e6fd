"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each query with an exact result has a file of the same name in its package's ``sql`` folder. The
SQL favours clarity over speed, reads the input tables by name, and serves as the test oracle.
A ``$name`` placeholder expands to the common table expressions in ``sources/sql/<name>.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from string import Template


def get_sql_equivalent(query: Callable) -> str | None:
    """Return the reference SQL for a ``queries`` function, or None if the query is approximate."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_ctes = {
        fragment.name.removesuffix(".sql"): fragment.read_text("utf-8").strip()
        for fragment in (files("playledger.sources") / "sql").iterdir()
    }
    return Template(sql_file.read_text("utf-8")).safe_substitute(shared_ctes)
