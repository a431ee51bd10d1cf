"""Reference SQL (DuckDB dialect) stating what each job returns, kept beside the jobs as tests.

A file in ``sql/`` whose first line is ``-- requires: NAME`` continues the WITH clause of the
shared fragment ``sql/parts/NAME.sql``. A later line ``-- include: OTHER`` appends another fragment to the same
WITH clause; a common table expression named like a table shadows that table, which lets the
models read staged rows instead of the stored tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
REQUIRES = "-- requires: "
INCLUDE = "-- include: "


def _fragment(name: str) -> str:
    return (SQL_DIR / "parts" / f"{name.strip()}.sql").read_text().rstrip()


def _continued(fragment: str) -> str:
    """A fragment placed after other common table expressions: its WITH becomes a comma."""
    lines = fragment.splitlines()
    for i, line in enumerate(lines):
        if line.startswith("WITH "):
            lines[i] = ", " + line[len("WITH "):]
            break
    return "\n".join(lines)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if not first.startswith(REQUIRES):
        return text
    out = [_fragment(first[len(REQUIRES):])]
    for line in rest.splitlines():
        out.append(_continued(_fragment(line[len(INCLUDE):])) if line.startswith(INCLUDE) else line)
    return "\n".join(out) + "\n"
