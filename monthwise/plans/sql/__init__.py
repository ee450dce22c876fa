"""DuckDB statements that state what several jobs compute, used to test the Spark jobs.

Each ``<job>.sql`` reads the raw tables as views named after them; statements over the enriched rows
read a view ``e``, which :func:`statement` defines from ``enriched_rows.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "enriched_rows")


def statement(name: str) -> str:
    """Full SQL text of a job's statement, with the enriched rows defined when it reads them."""
    body = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    if "FROM e" not in body and "JOIN e" not in body:
        return body
    enriched = (_HERE / "enriched_rows.sql").read_text(encoding="utf-8")
    return f"WITH e AS (\n{enriched}\n)\nSELECT * FROM (\n{body}\n)"
