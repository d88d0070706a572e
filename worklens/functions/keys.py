"""Hash keys of the warehouse: MD5 hex of text, NULL-skipping composites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens.functions.text import _col


def surrogate_key(c: Column | str) -> Column:
    """MD5 of the value's UTF-8 text as 32 lower-case hex digits; NULL gives NULL."""
    return F.md5(_col(c).cast("string"))


def composite_key(*cols: Column | str) -> Column:
    """MD5 of the values' text joined with no separator, NULLs skipped.

    With every value NULL this is the MD5 of the empty string.
    """
    return F.md5(F.concat_ws("", *[_col(c).cast("string") for c in cols]))
