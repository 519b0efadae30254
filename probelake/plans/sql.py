"""Load the DuckDB reference SQL for a predefined query."""

import re
from collections.abc import Callable
from importlib.resources import files


def load_query_sql(query: Callable) -> str | None:
    """Return the query's SQL with the shared definitions prepended, or None if it has no ``.sql`` file."""
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    return (
        with_definitions(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_definitions(statement: str) -> str:
    """Prepend the CTEs from ``inputs.sql`` and ``log.sql`` to a statement.

    The log CTEs read from the ``log`` relation. It defaults to ``probe_log`` and can be overridden
    on the statement's first line, e.g. ``-- log: file_log``.
    """
    log_override = re.match(r"-- log: (\w+)", statement)
    input_ctes, log_ctes = (
        (files(__package__) / name).read_text(encoding="utf-8")
        for name in ("inputs.sql", "log.sql")
    )
    return f"WITH {input_ctes}, log AS (FROM {log_override[1] if log_override else 'probe_log'}),\n{log_ctes}FROM (\n{statement})"
