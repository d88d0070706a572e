"""Tolerant parsing of sheet text into numbers, dates and flags.

Each rule is a guarded native expression: a regular expression decides what is
acceptable and a ``try_`` conversion turns it into a value, so junk becomes NULL
(or a stated default) instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens.functions.text import _col, strip

# A plain decimal: optional sign, digits with an optional point (or a leading
# point), optional exponent. ASCII digits only, so "1d", "2,5", "NaN" and "inf"
# are not numbers.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Accepted date forms: yyyy-M-d with an optional " H:mm" or " H:mm:ss" time
# (ignored), and M/d/yyyy.
_ISO_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?\z"
_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
# The form of most dates, which a plain cast reads faster and alike.
_PLAIN_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def is_number(c: Column | str) -> Column:
    """True when the stripped text is a plain decimal number."""
    return F.coalesce(strip(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(c: Column | str) -> Column:
    """Stripped text as a double when it is a plain decimal, else NULL."""
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def to_int(c: Column | str, default: int = 0) -> Column:
    """A plain decimal truncated toward zero as a bigint; anything else gives ``default``."""
    return F.coalesce(to_number(c).try_cast("long"), F.lit(default).cast("long"))


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def _parse_date_sql(name: str) -> str:
    x = "`" + name.replace("`", "``") + "`"

    def ymd(pattern: str, y: int, m: int, d: int) -> str:
        part = [f"regexp_extract({x}, r'{pattern}', {i})" for i in (y, m, d)]
        return f"try_to_date(concat_ws('-', {part[0]}, lpad({part[1]}, 2, '0'), lpad({part[2]}, 2, '0')), 'yyyy-MM-dd')"

    return (f"CASE WHEN {x} RLIKE r'{_PLAIN_DATE}' THEN try_cast({x} AS date) "
            f"WHEN {x} RLIKE r'{_ISO_DATE}' THEN {ymd(_ISO_DATE, 1, 2, 3)} "
            f"WHEN {x} RLIKE r'{_US_DATE}' THEN {ymd(_US_DATE, 3, 1, 2)} END")


def parse_date(c: Column | str) -> Column:
    """The date a sheet cell names, or NULL.

    The whole text must be ``yyyy-M-d`` (optionally followed by `` H:mm`` or
    `` H:mm:ss``, which is dropped) or ``M/d/yyyy``, and name a real day: so
    ``2023-02-30``, ``31/12/2023`` and ``07.03.2023`` give NULL.
    """
    if isinstance(c, str):
        return F.expr(_parse_date_sql(c))
    s = c
    iso = _ymd(F.regexp_extract(s, _ISO_DATE, 1), F.regexp_extract(s, _ISO_DATE, 2), F.regexp_extract(s, _ISO_DATE, 3))
    us = _ymd(F.regexp_extract(s, _US_DATE, 3), F.regexp_extract(s, _US_DATE, 1), F.regexp_extract(s, _US_DATE, 2))
    return F.when(s.rlike(_PLAIN_DATE), s.try_cast("date")).when(s.rlike(_ISO_DATE), iso).when(s.rlike(_US_DATE), us)


def yes_no(c: Column | str) -> Column:
    """Stripped, lower-cased ``yes`` is true and ``no`` false; anything else is NULL."""
    s = F.lower(strip(c))
    return F.when(s == "yes", F.lit(True)).when(s == "no", F.lit(False))


def flag_or_false(c: Column | str) -> Column:
    """A nullable flag as strictly true or false: only true stays true."""
    return F.coalesce(_col(c), F.lit(False))
