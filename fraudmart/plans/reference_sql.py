"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file continues the shared prefix ``sql/_inputs.sql``,
which types the feeds as the loaders do and picks the default batch date.
The SQL reads the input tables as views named after them and is used to
check the Spark jobs on small data; it is not how the jobs run.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX = "_inputs"


def names() -> list[str]:
    """Jobs with a reference query."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PREFIX)


def with_inputs(body: str) -> str:
    """A query body (starting with ``, name AS (...)`` or ``SELECT``) after the shared prefix."""
    prefix = (SQL_DIR / f"{PREFIX}.sql").read_text(encoding="utf-8")
    return prefix.rstrip() + "\n" + body.lstrip("\n")


def reference_sql(name: str) -> str:
    """The complete reference query of a job."""
    return with_inputs((SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
