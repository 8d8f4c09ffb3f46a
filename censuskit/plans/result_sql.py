"""SQL statements of what some jobs return, for checking them in tests.

Each ``sql/<job>.sql`` file states a job's result in plain SQL over the
survey tables (registered as views under their names).  They are written for
DuckDB and are used only to verify the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
