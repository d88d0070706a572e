"""Cleaning of exported allocation and time-entry sheets.

Each export file is one sheet and is cleaned on its own: duplicates collapse
only within a file, so the per-file column is part of every deduplication key.
Everything is a single lazy plan with one shuffle (the per-file distinct), so
it scales with the number of rows, not with the number or size of files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.parsing import parse_date, to_int, to_number, yes_no
from worklens.functions.text import MISSING_TOKENS, null_if_missing, strip, title
from worklens.operators.fences import computed

ALLOCATION_COLUMNS = ["client", "project", "role", "name", "task", "start_date", "end_date", "estimated_hours"]
TIME_ENTRY_COLUMNS = ["client", "project", "name", "task", "date", "hours", "note", "billable"]

ALLOCATION_TEXT = ["client", "project", "role", "name", "task"]
TIME_ENTRY_TEXT = ["client", "project", "name", "task", "note"]
TIME_ENTRY_REQUIRED = ["client", "project", "name", "task", "date", "hours"]

DEFAULT_NOTE = "No Note"


def normalize_header(name: str) -> str:
    """Strip, lower-case, and turn each space into '_'; other punctuation stays."""
    return name.strip().lower().replace(" ", "_")


def normalize_headers(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Rename every column (except those in ``keep``) to its normalized header."""
    keep = set(keep)
    return df.toDF(*[c if c in keep else normalize_header(c) for c in df.columns])


def transform_present(df: DataFrame, cols: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to those of ``cols`` that exist; absent ones are skipped, not added."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: fn(c) for c in present}) if present else df


def fill_defaults(df: DataFrame, mapping: dict) -> DataFrame:
    """Replace NULL per column with a default, for the columns that exist."""
    present = {c: v for c, v in mapping.items() if c in df.columns}
    return df.fillna(present) if present else df


def drop_incomplete(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL; a missing required column is an error."""
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"required sheet columns missing: {missing}")
    return df.dropna(how="any", subset=cols)


def valid_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Keep rows whose end is on or after their start; a NULL on either side drops the row."""
    return df.where(F.col(end) >= F.col(start))


def _sheet_columns(df: DataFrame, file_col: str | None, carry: Iterable[str]) -> list[str]:
    skip = set(carry) | ({file_col} if file_col else set())
    return [c for c in df.columns if c not in skip]


def clean_text_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip and title-case the given columns that exist.

    Title-casing names a value many times, so the stripped texts are computed first;
    the plan stays small however many columns are cleaned.
    """
    return transform_present(computed(transform_present(df, cols, strip)), cols, title)


def _distinct_per_file(df: DataFrame, file_col: str | None, sheet_cols: list[str],
                       carry: list[str]) -> DataFrame:
    # Carry columns are constant per file, so adding them to the key changes
    # nothing, and it keeps them in every plan that reuses the cleaned rows.
    key = ([file_col] if file_col else []) + carry + sheet_cols
    return df.dropDuplicates(key)


def clean_allocations(raw: DataFrame, file_col: str | None = "export_file", carry: Iterable[str] = ("landed_at",),
                      tokens=MISSING_TOKENS, distinct: bool = True) -> DataFrame:
    """Clean allocation sheet rows, each file on its own.

    In order: normalize headers; missing-value tokens become NULL; parse both
    dates and keep rows whose range is valid; read the estimate as a whole
    number (junk gives 0); drop exact duplicates within the file; finally strip
    and title-case the text columns. Because deduplication happens before the
    text is normalized, rows that only differed in padding or case all stay.

    ``raw`` holds the sheet's text columns plus ``file_col`` (the export file)
    and ``carry`` columns that are constant per file (such as its landing time).
    ``distinct=False`` keeps duplicates, for callers that remove them over all files.
    """
    carry = [c for c in carry if c in raw.columns]
    keep = carry + ([file_col] if file_col else [])
    df = normalize_headers(raw, keep)
    sheet_cols = _sheet_columns(df, file_col, carry)
    df = df.withColumns({c: null_if_missing(c, tokens) for c in sheet_cols})
    df = df.withColumns({"start_date": parse_date("start_date"), "end_date": parse_date("end_date")})
    # Dates are parsed once, not again in the range filter.
    df = valid_range(computed(df), "start_date", "end_date")
    df = df.withColumn("estimated_hours", to_int("estimated_hours", 0))
    if distinct:
        df = _distinct_per_file(df, file_col, sheet_cols, carry)
    return clean_text_columns(df, ALLOCATION_TEXT)


def clean_time_entries(raw: DataFrame, file_col: str | None = "export_file", carry: Iterable[str] = ("landed_at",),
                       tokens=MISSING_TOKENS, distinct: bool = True) -> DataFrame:
    """Clean time-entry sheet rows, each file on its own.

    In order: normalize headers; missing-value tokens become NULL; strip and
    title-case client, project, name, task and note (whitespace-only text
    becomes '' and stays); parse the date, the hours (junk is NULL, zero and
    negatives stay) and the billable flag (yes/no, anything else NULL); drop
    rows missing any required field; default a NULL note; and last, drop exact
    duplicates within the file. Note and billable are optional: when a sheet
    lacks them their steps are skipped and no column is added. ``distinct=False``
    keeps duplicates, for callers that remove them over all files.
    """
    carry = [c for c in carry if c in raw.columns]
    keep = carry + ([file_col] if file_col else [])
    df = normalize_headers(raw, keep)
    sheet_cols = _sheet_columns(df, file_col, carry)
    df = df.withColumns({c: null_if_missing(c, tokens) for c in sheet_cols})
    parsers = {"date": parse_date, "hours": to_number, "billable": yes_no}
    df = df.withColumns({c: fn(c) for c, fn in parsers.items() if c in df.columns})
    # Stripping and title-casing keep NULL as NULL and non-NULL as non-NULL, so
    # incomplete rows can go before the (costly) text normalization. Dates and
    # hours are parsed once, not again in that filter.
    df = drop_incomplete(computed(df), TIME_ENTRY_REQUIRED)
    df = clean_text_columns(df, TIME_ENTRY_TEXT)
    df = fill_defaults(df, {"note": DEFAULT_NOTE})
    return _distinct_per_file(df, file_col, sheet_cols, carry) if distinct else df
