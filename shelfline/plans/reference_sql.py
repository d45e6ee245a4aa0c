"""Reference SQL of the queries, for checking the Spark plans against DuckDB.

Each ``sql/<query>.sql`` file states what one query returns over the raw
tables (registered as views under their own names); ``sql/derived.sql``
holds the shared derived tables they build on.  The files are plain SQL so
that a reader can check a query's rules without reading Spark code.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "derived")


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for query ``name``: shared tables, then its own SQL."""
    body = _read(name).strip()
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    head = "\n".join(lines).lstrip()
    derived = _read("derived").strip()
    derived = "\n".join(ln for ln in derived.splitlines() if not ln.lstrip().startswith("--"))
    if head.upper().startswith("WITH "):
        return "WITH " + derived + ",\n" + head[len("WITH "):]
    return "WITH " + derived + "\n" + head
