"""Reference SQL (DuckDB dialect) defining each job's expected output under its default settings.

The statements are stored in ``sql`` folders next to the jobs, and the tests validate the jobs against them.
"""

import re
from pathlib import Path


def list_statement_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by job name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def load_sql_statement(name: str) -> str:
    """Load a job's SQL statement, recursively expanding each ``${other}`` reference into a subquery."""
    sql = list_statement_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)}", lambda match: f"({load_sql_statement(match[1])})", sql)
