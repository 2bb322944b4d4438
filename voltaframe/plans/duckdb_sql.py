"""DuckDB SQL stating what several queries return, used to test the Spark plans.

Each file in ``sql/`` is named after the query it states and reads the tables
as views named usage_records, usage_lines and result_lines.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_duckdb_sql() -> dict[str, str]:
    """Query name -> SQL text, for every file in ``sql/``."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
