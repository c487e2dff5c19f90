"""Reference SQL (DuckDB dialect) stating what several jobs return.

The SQL reads the project's tables registered as views under their names.
Shared steps live in their own files: ``parsed_trips.sql`` decodes the
message topic and ``enriched_trips.sql`` applies the cleaning and
enrichment rules; per-job files read the CTE ``kept`` (enriched trips).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def sql_file(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def with_kept_trips(query: str, *, from_files: bool = False) -> str:
    """Prefix ``query`` with the CTEs ``parsed_trips`` and ``kept``.

    ``parsed_trips`` decodes the message topic, or with ``from_files`` takes
    the month-filtered trip files (broker time = drop-off).
    """
    parsed = _strip_comments(sql_file("file_trips" if from_files else "parsed_trips"))
    enriched = _strip_comments(sql_file("enriched_trips"))
    return f"WITH parsed_trips AS (\n{parsed}\n),\nkept AS (\n{enriched}\n)\n{_strip_comments(query)}"


def reference_sql(name: str) -> str:
    """Complete reference SQL of job ``name`` (its ``.sql`` file plus shared CTEs)."""
    body = sql_file(name)
    if re.search(r"\b(kept|parsed_trips)\b", _strip_comments(body)):
        return with_kept_trips(body, from_files="-- reads: file trips" in body)
    return _strip_comments(body)


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    shared = {"parsed_trips", "enriched_trips", "file_trips"}
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in shared)
