"""DuckDB SQL that states what the jobs return, used to test the Spark plans.

Each ``sql/<job>.sql`` file is a complete statement over views named like
the input tables. Shared steps live in ``sql/_<name>.sql`` fragments (a list
of common table expressions) that a job file pulls in with a first line
``-- with: _<name>, ...``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _fragment(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(",")


def load(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    parts = [p.strip() for p in first[len("-- with:"):].split(",") if p.strip()]
    body = rest.lstrip()
    ctes = ",\n".join(_fragment(p) for p in parts)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job with a SQL statement."""
    return {p.stem: load(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
