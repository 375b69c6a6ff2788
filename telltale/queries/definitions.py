"""Reference DuckDB SQL for validating Spark query results on small tables.

``sql/NAME.sql`` defines the query NAME. A ``$name`` placeholder expands to the contents of ``sql/common/name.sql``.
"""

from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).parent / "sql"


def load_sql_definitions() -> dict[str, str]:
    """Return the reference SQL keyed by query name. The SQL expects views named after the input tables."""
    fragments = {
        path.stem: path.read_text().strip()
        for path in (SQL_DIR / "common").glob("*.sql")
    }
    fragments = {
        name: Template(text).substitute(fragments) for name, text in fragments.items()
    }
    return {
        path.stem: Template(path.read_text()).substitute(fragments)
        for path in sorted(SQL_DIR.glob("*.sql"))
    }
