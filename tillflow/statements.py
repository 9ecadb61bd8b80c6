"""Reference implementations of job results in DuckDB SQL, used to validate the Spark code independently.

The statements are in the `sql` folders next to the jobs and query the tables by name. Within a statement, `@name`
expands to the statement with that name. Names that start with an underscore are shared fragments, not jobs.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    return [name for name in _SQL_FILES if not name.startswith("_")]


def load_sql_statement(name: str) -> str:
    """Load the SQL for a job, recursively expanding `@name` references."""
    return re.sub(
        r"@(\w+)",
        lambda match: f"(\n{load_sql_statement(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
