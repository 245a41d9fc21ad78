"""Plain reference SQL of the jobs, for DuckDB over the landed feed tables.

Each ``<job>.sql`` file states what one job returns, written independently of the Spark
plans (for example with positional NAV joins and one dividend sum per horizon, where the
Spark plan uses windows and a single interval join).  Tests run both and compare.

A file may start with ``-- include: <name>`` to prepend the shared common table
expressions of ``<name>.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent
INCLUDE = "-- include:"


def reference_sql(name: str) -> str:
    """The full SQL text of job ``name``, with its includes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    lines = text.splitlines()
    parts = []
    for line in lines:
        if line.startswith(INCLUDE):
            parts.append(reference_sql(line[len(INCLUDE):].strip()))
        else:
            parts.append(line)
    return "\n".join(parts)


def available() -> list[str]:
    """Names of the jobs that have reference SQL (shared include files excluded)."""
    shared = {"etf_inputs", "margin_inputs"}
    return sorted(path.stem for path in SQL_DIR.glob("*.sql") if path.stem not in shared)
