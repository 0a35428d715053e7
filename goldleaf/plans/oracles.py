"""Expected-result SQL for the queries whose result is fixed, for DuckDB over the raw tables.

Each query's SQL lives in ``sql/<query>.sql`` and reads the raw tables by
name; ``sql/curated_tables.sql`` holds the shared CTEs (bronze typing,
silver cleansing, dimension contents) written independently of the Spark
code, so tests can compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "curated_tables"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def with_curated_tables(body: str) -> str:
    """Prefix a query over the curated CTEs (silver_orders, dim_customers, ...) with their definitions."""
    prelude = "\n".join(line for line in _read(PRELUDE).splitlines() if not line.startswith("--"))
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {prelude},\n{body[5:]}"
    return f"WITH {prelude}\n{body}"


def oracle_sql(name: str) -> str:
    """Full SQL text of one query: shared CTEs, then the query."""
    return with_curated_tables(_read(name))


def oracle_queries() -> dict[str, str]:
    return {p.stem: oracle_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != PRELUDE}
