"""DuckDB reference queries for the jobs. Tests compare each job's output with its query's result.

A query reads the register's tables as views of the same name. It may also reference the queries in
``shared``, which are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(job: str) -> str:
    """Load a job's reference query, including the shared CTEs it depends on."""
    return _read_with_ctes(_SQL_DIR / f"{job}.sql")


def _read_with_ctes(path: Path) -> str:
    query = path.read_text()
    ctes = [
        f"{cte_path.stem} AS (\n{_read_with_ctes(cte_path)})"
        for cte_path in sorted(_SQL_DIR.glob("shared/*.sql"))
        if re.search(rf"\b{cte_path.stem}\b", query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n" if ctes else query
