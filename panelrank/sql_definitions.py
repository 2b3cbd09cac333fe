"""Reference DuckDB queries that define each job's expected output for the tests.

Each query is a ``.sql`` file stored next to the jobs and named after what it computes. Within a query,
``$name`` is a placeholder for the result of the query with that name.
"""

import re
from importlib.resources import files

_FOLDERS = ("plans/sql", "streaming/sql")


def list_definition_names() -> list[str]:
    """Return the sorted names of all queries, including helpers used only by other queries."""
    return sorted(_find_sql_files())


def load_definition(name: str) -> str:
    """Load the query called ``name``, recursively inlining its dependencies as subqueries."""
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{load_definition(match[1])})",
        _find_sql_files()[name].read_text(),
    )


def _find_sql_files() -> dict:
    package = files("panelrank")
    return {
        file.name.removesuffix(".sql"): file
        for folder in _FOLDERS
        for file in (package / folder).iterdir()
    }
