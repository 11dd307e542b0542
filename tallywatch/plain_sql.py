"""Reference DuckDB queries for each job's expected output, not optimized for scale.

The queries live in the `sql` folder next to each job's code, and the tests compare job output
against them. In a query, `${name}` expands to the contents of `name.sql` in parentheses, and
`${name:column}` also replaces `$1` in that file with the column.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)(?::([^}]+))?\}")


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _files()


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its includes."""
    return expand_includes(_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace include placeholders with the statements they reference."""

    def resolve_include(match: re.Match) -> str:
        name, column = match.groups()
        return f"({load_statement(name).strip().replace('$1', column or '$1')})"

    return _INCLUDE.sub(resolve_include, sql)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
