"""DuckDB SQL stating what several queries return, over the input tables registered as views.

Each ``sql/<query>.sql`` file computes the same rows as the query of that name;
the tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
