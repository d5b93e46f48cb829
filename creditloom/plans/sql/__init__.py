"""Reference implementations of the named queries in DuckDB SQL, for independent verification.

Each ``<query>.sql`` reads the input tables as views of the same name. The SQL favors simplicity,
using full-partition windows and pairwise comparisons, so it is only suitable for small datasets.
A ``{{name}}`` placeholder expands to ``shared/<name>.sql`` or to another query's SQL.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    file_names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Return a query's SQL with its subquery placeholders expanded recursively."""
    query_path = _SQL_DIR / f"{name}.sql"
    source_path = (
        query_path if query_path.is_file() else _SQL_DIR / "shared" / f"{name}.sql"
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_statement(match[1])})",
        source_path.read_text(),
    )
