"""Reference SQL of the queries, for DuckDB over the input tables as views.

Each ``<query>.sql`` file beside the plan modules states what one query returns in
plain SQL, independently of the Spark code; the tests compare both results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
