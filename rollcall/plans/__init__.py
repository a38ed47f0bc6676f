"""Named jobs: each reads the stored tables from a data folder and returns one result.

Beside the jobs lie ``<job>.sql`` files: the same result written as plain SQL
over the tables (DuckDB dialect), used by the test suite as an independent
statement of what each job returns.  A first line ``-- with: a, b`` names shared
fragments (``a.sql``, ``b.sql``) that open the statement's ``WITH`` clause.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statement(name: str) -> str:
    """The SQL statement stored as ``<name>.sql``, with its shared fragments."""
    body = (_HERE / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    parts = []
    if first.startswith("-- with:"):
        for frag in first[len("-- with:"):].split(","):
            parts.append((_HERE / f"{frag.strip()}.sql").read_text())
    parts.append(body)
    return "\n".join(parts)


def sql_statement_names() -> list[str]:
    """Jobs that have a stored SQL statement (fragments excluded)."""
    fragments = {"facts", "timeframes"}
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in fragments)
