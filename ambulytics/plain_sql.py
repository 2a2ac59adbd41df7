"""Load the DuckDB reference queries that the tests compare each job's output against.

The statements live in the ``sql`` directory next to each job's code and favour clarity over speed.
A ``{{name}}`` placeholder expands to the full statement with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named statement with placeholders expanded, ready to run against the warehouse tables."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
