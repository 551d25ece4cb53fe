"""DuckDB statements that state what some queries return, one .sql file per query.

They read the shop tables as views named like the tables and serve as an
independent check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLES = load()
