"""DuckDB reference SQL for jobs whose result plain SQL can state.

Each ``cardmill/jobs/sql/<job>.sql`` and each entry of
``cardmill.jobs.reference_sql.REFERENCE_SQL`` computes the same rows as the job of that
name, over the input tables registered as views under their own names. The
test suite runs both and compares them as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "jobs" / "sql"


def reference_sql() -> dict[str, str]:
    from cardmill.jobs.reference_sql import REFERENCE_SQL

    out = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    out.update(REFERENCE_SQL)
    return out
