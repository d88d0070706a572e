"""Order-insensitive comparison of query results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["allocation_rows", "time_entry_rows", "log_files", "log_lines"]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e12 else float(f"{f:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalize(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def duckdb_rows(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6) if isinstance(x, float) and isinstance(y, float) else x == y
               for x, y in zip(a, b))


def differences(got: Counter, want: Counter) -> tuple[list[tuple], list[tuple]]:
    """Rows missing and rows unexpected. Numbers are rounded first, and two rows whose numbers were rounded apart still match."""
    missing, extra = list((want - got).elements()), list((got - want).elements())
    for row in list(missing):
        match = next((other for other in extra if _close(row, other)), None)
        if match is not None:
            missing.remove(row)
            extra.remove(match)
    return missing, extra


def assert_same_bag(spark_df, expected_rows, label=""):
    columns = spark_df.columns
    missing, extra = differences(normalize([r.asDict() for r in spark_df.collect()], columns), normalize(expected_rows, columns))
    assert not missing and not extra, (f"{label}: {len(missing)} rows missing, {len(extra)} unexpected\n"
                                       f"missing: {missing[:5]}\nunexpected: {extra[:5]}")
