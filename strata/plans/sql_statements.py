"""Plain-SQL statements of what the exact queries return.

Each ``sql/<query>.sql`` file is the body of one query over the silver and
gold tables that ``sql/star_schema.sql`` defines from the bronze tables. They
are written for an embedded SQL engine (DuckDB dialect) with the bronze,
manifest and listing tables registered as views under their names, and serve
as an independent statement of each query's result for testing.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX_FILE = "star_schema.sql"


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != PREFIX_FILE)


def statement(name: str) -> str:
    """The full SQL statement for query ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    prefix = (SQL_DIR / PREFIX_FILE).read_text()
    return prefix + "\n" + body
