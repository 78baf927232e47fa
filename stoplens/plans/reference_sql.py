"""Reference SQL for the queries, written independently in DuckDB's dialect.

Each `<query>.sql` file beside the code that computes the query states what
the query returns, over views named after the tables (`stop_ledger`,
`stop_log`, `stop_feed`, `outcome_requests`). Tests run it in DuckDB and compare
its rows with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
SQL_FOLDERS = [_PACKAGE / "plans" / "sql", _PACKAGE / "operators" / "sql", _PACKAGE / "streaming" / "sql"]


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text, for every query that has one."""
    out: dict[str, str] = {}
    for folder in SQL_FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
