"""Reference SQL (DuckDB dialect) stating what reports and checks return.

Each ``sql/<query>.sql`` states one query over the raw tables and the library's
relations, under their own names.  The statements are used to test the Spark
plans and are not part of them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
RELATION = re.compile(r"\b(?:stg|int|fct|dim)_[a-z_]+|\bcurrent_items\b")


def reference_sql() -> dict[str, str]:
    """The statement of each query that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def raw_table_sql() -> dict[str, str]:
    """The statements that read only the raw tables."""
    return {name: sql for name, sql in reference_sql().items() if not RELATION.search(sql)}
