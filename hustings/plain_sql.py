"""Plain SQL equivalents of the queries, used to cross-check their results on DuckDB.

Each statement is stored in the ``sql`` directory of its query's package. It references input
tables by name, and a ``$name`` placeholder expands to the statement in ``name.sql`` as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its references."""
    return expand_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each ``$name`` placeholder in ``sql`` with the named statement in parentheses."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )
