"""Reference SQL (DuckDB dialect) stating what each query returns.

Each query's SQL lives in ``sql/<query>.sql`` and reads the raw tables
(``allocation_rows``, ``time_entry_rows``, ``log_files``, ``log_lines``) as
views of those names. Shared steps (the sheet cleaning, the log parse) are
common table expressions in ``sql/cleaned_sheets.sql`` and
``sql/parsed_logs.sql``, prefixed to a query's SQL when it refers to them.
The statements describe results, not plans.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

SHARED = {
    "cleaned_sheets": ["allocation_cells", "allocation_typed", "cleaned_allocations", "time_entry_cells",
                       "cleaned_time_entries", "load_allocations", "load_time_entries", "stage_allocations",
                       "stage_time_entries"],
    "parsed_logs": ["log_file_lines", "log_fields", "parsed_lines", "parsed_logs"],
}

# Queries whose result equals another query's statement.
SAME_AS = {
    "ingest_allocations_incremental": "load_allocations",
    "ingest_time_entries_incremental": "load_time_entries",
    "log_counts_streaming": "log_component_hour_counts",
}


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(body: str) -> str:
    """Prefix the shared CTEs a statement refers to."""
    body = _strip_comments(body)
    ctes = []
    for shared, names in SHARED.items():
        if any(re.search(rf"\b{n}\b", body) for n in names):
            ctes.append(_strip_comments((SQL_DIR / f"{shared}.sql").read_text()))
    if not ctes:
        return body
    recursive = re.match(r"(?i)^with\s+recursive\b", body)
    prefix = ("WITH RECURSIVE " if recursive else "WITH ") + ",\n".join(ctes)
    if recursive:
        return prefix + ",\n" + re.sub(r"(?i)^with\s+recursive\b", "", body, count=1)
    if re.match(r"(?i)^with\b", body):
        return prefix + ",\n" + re.sub(r"(?i)^with\b", "", body, count=1)
    return prefix + "\n" + body


def query_sql(name: str) -> str:
    """The composed reference SQL of one query."""
    return compose((SQL_DIR / f"{SAME_AS.get(name, name)}.sql").read_text())


def reference_sql() -> dict[str, str]:
    """Reference SQL for every query that has one, by query name."""
    names = {p.stem for p in SQL_DIR.glob("*.sql")} - set(SHARED)
    return {name: query_sql(name) for name in sorted(names | set(SAME_AS))}
