"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the jobs.

Each ``sql/<query>.sql`` file holds one query over the raw source tables,
registered as views under their own names. The staged and cleaned tables and
the star-schema views it refers to are shared common table expressions in
``sql/clean_tables.sql`` and ``sql/star_tables.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED = ("clean_tables", "star_tables")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one query, shared views included."""
    shared = ",\n".join(_read(s).strip() for s in SHARED)
    body = _read(name).strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {shared},\n{body[5:]}"
    return f"WITH {shared}\n{body}"


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {
        p.stem: reference_sql(p.stem)
        for p in sorted(SQL_DIR.glob("*.sql"))
        if p.stem not in SHARED
    }
