"""Reference SQL (DuckDB dialect) stating what the jobs return, kept beside the plans.

Each file in `sql/` computes one job's expected output directly from the source tables,
registered as views under their own names; tests compare the Spark jobs with it.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def load_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
