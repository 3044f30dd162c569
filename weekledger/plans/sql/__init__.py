"""DuckDB reference queries for testing plan output with the default dates.

The queries are written for clarity, not scale. `baselines` holds the exact results used to
evaluate sketches and models, and `shared` holds common subqueries. A `{{name}}` placeholder
expands to another query as a subquery. The input tables must be registered as views.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent


def statement_names() -> list[str]:
    """Return the names of the plans that have a reference query."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def statement(name: str) -> str:
    """Load the named query, recursively expanding its subquery placeholders."""
    (path,) = _SQL_FOLDER.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
