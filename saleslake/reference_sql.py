"""Reference SQL for DuckDB: a plain join-then-aggregate statement of what each query returns.

The statements read the store's tables as views under their own names. They state results
independently of the Spark plans (which aggregate below joins and parse JSON with a different
parser), so comparing the two checks both.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def reference_sql() -> dict[str, str]:
    """Query name → DuckDB SQL, one statement per ``operators/sql/<name>.sql`` file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
