"""Calendar expressions: ISO weekday, weekend flag, padded names, ISO text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens.functions.text import _col

# Day and month names are blank-padded to the width of the longest English
# name ("Wednesday", "September"), as a fixed-width calendar report prints them.
NAME_WIDTH = 9


def iso_weekday(c: Column | str) -> Column:
    """Monday is 1 and Sunday 7."""
    return (F.weekday(_col(c)) + 1).cast("int")


def is_weekend(c: Column | str) -> Column:
    """Saturday or Sunday."""
    return iso_weekday(c).isin(6, 7)


def weekday_name(c: Column | str) -> Column:
    """English weekday name, blank-padded to nine characters."""
    return F.rpad(F.date_format(_col(c), "EEEE"), NAME_WIDTH, " ")


def month_name(c: Column | str) -> Column:
    """English month name, blank-padded to nine characters."""
    return F.rpad(F.date_format(_col(c), "MMMM"), NAME_WIDTH, " ")


def utc_date(ts: Column | str) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def iso_date(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")
