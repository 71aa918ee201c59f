"""DuckDB SQL that states what some queries return, for cross-checking the Spark jobs.

Each query's SQL is the shared model prelude (`plans/sql/order_models.sql`)
followed by the query's own file, over views named after the source tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
PRELUDE = "order_models"


def reference_sql() -> dict[str, str]:
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    return {
        path.stem: prelude + "\n" + path.read_text()
        for path in sorted(SQL_DIR.glob("*.sql"))
        if path.stem != PRELUDE
    }
