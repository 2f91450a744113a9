"""DuckDB statements of what the jobs return, one ``sql/<query>.sql`` file each.

Each statement reads the landed tables as views named after them and states
the query's result independently of the Spark plan; the test suite compares
the two. Queries whose output depends on the clock, a random draw or a
trained model have no statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
