"""Reference SQL queries for the jobs, in DuckDB's dialect.

Each file is named after its job, and the tests compare their results. The queries are written for
clarity rather than scale. `{{name}}` expands to the common table expressions in `shared/name.sql`.
"""

import re
from importlib.resources import files


def load_sql_statements() -> dict[str, str]:
    """Return the expanded SQL statement of every job that has one, keyed by job name."""
    sql_dir = files(__name__)

    def read_ctes(match: re.Match) -> str:
        return (sql_dir / "shared" / f"{match[1]}.sql").read_text("utf-8").strip()

    return {
        file.name.removesuffix(".sql"): re.sub(
            r"\{\{(\w+)\}\}", read_ctes, file.read_text("utf-8")
        )
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
