"""Independent SQL statements of what the jobs compute, for cross-checking.

Each ``sql/NAME.sql`` file states, in plain SQL over the stored tables
registered as views under their own names, the result of the job ``NAME``.
A first line ``-- with: PART`` prepends the shared common table expressions
of ``sql/PART.sql``, which can name a part of its own.  The statements are written for DuckDB and are used by
the test suite to check the Spark jobs on real data.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str | None:
    """The SQL statement of job ``name``, or None when it has none."""
    path = os.path.join(_SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        body = fh.read()
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- with:"):
        body = reference_sql(first.split(":", 1)[1].strip()) + "\n" + body
    return body


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
