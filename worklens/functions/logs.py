"""Log-line field extraction and timestamp building.

A well-formed line holds ``yy/MM/dd HH:mm:ss LEVEL component content`` with one
whitespace character between fields, possibly after a prefix. The pattern runs
once per line: the leftmost match is extracted whole; date and time are cut
out by position, level and component by short patterns anchored at the start
of the rest, and the content is what follows, which is exactly how the
grammar's groups split a match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens.functions.text import _col

# The log grammar: date, time, upper-case level, component (non-space, keeps a
# trailing colon) and content, separated by single whitespace characters.
LOG_PATTERN = r"(\d{2}/\d{2}/\d{2})\s(\d{2}:\d{2}:\d{2})\s([A-Z]+)\s([^\s]+)\s(.*)"

# The same grammar with content running to the end of the line whatever
# characters it holds (DOTALL), used for extraction.
_LOG_PATTERN_DOTALL = "(?s)" + LOG_PATTERN

LOG_TIME_FORMAT = "yy/MM/dd HH:mm:ss"


def log_matches(value: Column | str) -> Column:
    """The matches of the log grammar in the line: an empty array when there is none,
    otherwise one element, the leftmost match (its content runs to the end of
    the line, so no second match can follow)."""
    return F.regexp_extract_all(_col(value), F.lit(_LOG_PATTERN_DOTALL), 0)


def log_match(value: Column | str) -> Column:
    """The leftmost match of the log grammar in the line, or '' when there is none."""
    return F.regexp_extract(_col(value), _LOG_PATTERN_DOTALL, 0)


def log_fields(match: Column | str) -> dict[str, Column]:
    """The five grammar fields of a match, by name.

    Date and time have fixed widths. In the rest of the match the level is the
    leading run of capitals and the component the run of non-whitespace after
    the next whitespace character; both are read by short anchored patterns,
    and the content is everything after the whitespace that follows the
    component.
    """
    m = _col(match)
    rest = F.substring(m, 19, 1 << 30)
    level = F.regexp_extract(rest, r"^([A-Z]+)", 1)
    component = F.regexp_extract(rest, r"^[A-Z]+\s(\S+)", 1)
    return {
        "log_date": F.substring(m, 1, 8),
        "log_time": F.substring(m, 10, 8),
        "level": level,
        "component": component,
        "content": F.substring(rest, F.length(level) + F.length(component) + 3, F.lit(1 << 30)),
    }


def log_day(log_date: Column | str) -> Column:
    """The calendar day ``yy/MM/dd`` names (year 20yy), NULL when no such day exists."""
    d = _col(log_date)
    text = F.concat(F.lit("20"), F.substring(d, 1, 2), F.lit("-"), F.substring(d, 4, 2), F.lit("-"), F.substring(d, 7, 2))
    return F.try_to_date(text, "yyyy-MM-dd")


def log_timestamp(log_date: Column | str, log_time: Column | str) -> Column:
    """The UTC instant of ``yy/MM/dd`` and ``HH:mm:ss``, or NULL when either names
    no real moment (month 13, day 32, 19/02/30, hour 24, second 60).

    Built with an explicit UTC zone, so the result does not depend on the
    session time zone, and never raises.
    """
    d, t = _col(log_date), _col(log_time)
    ts = F.try_make_timestamp(
        F.substring(d, 1, 2).cast("int") + 2000,
        F.substring(d, 4, 2).cast("int"),
        F.substring(d, 7, 2).cast("int"),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 4, 2).cast("int"),
        F.substring(t, 7, 2).cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    # make_timestamp reads second 60 as the next minute; a clock never shows it.
    return F.when(F.substring(t, 7, 2) < F.lit("60"), ts)


def log_hour(log_time: Column | str, ts: Column | str) -> Column:
    """Hour of day 0-23 in UTC of a parsed timestamp, NULL when the timestamp is NULL."""
    return F.when(_col(ts).isNotNull(), F.substring(_col(log_time), 1, 2).cast("int"))


def regex_fields(c: Column | str, pattern: str, names: list[str]) -> list[Column]:
    """One column per capture group of ``pattern``; no match gives ''."""
    return [F.regexp_extract(_col(c), pattern, i + 1).alias(n) for i, n in enumerate(names)]


def timestamp_from(date: Column | str, time: Column | str, fmt: str = LOG_TIME_FORMAT) -> Column:
    """Join date and time text with a space and parse with ``fmt``; NULL when invalid.

    Uses the session time zone; ``log_timestamp`` is the zone-independent form
    for the log grammar.
    """
    return F.try_to_timestamp(F.concat_ws(" ", _col(date), _col(time)), F.lit(fmt))
