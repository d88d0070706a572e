"""Text cleaning expressions that match the sheet-cleaning rules exactly.

Spark's ``trim`` only removes spaces and ``initcap`` only starts a word after a
space, so both would change the hash keys derived from cleaned names. These
expressions stay JVM-side (regular expressions and a higher-order ``transform``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point Python's str.strip() removes: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, NEL \x85, and the Unicode separator classes
# (Zs spaces including NBSP, Zl line and Zp paragraph separators).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"

_STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# Letters for title-casing: upper, lower and title case.
_LETTER = r"\p{Lu}\p{Ll}\p{Lt}"
_RUNS_PATTERN = rf"[{_LETTER}]+|[^{_LETTER}]+"
_STARTS_WITH_LETTER = rf"^[{_LETTER}]"

# Lower-casing a dotted capital I leaves this combining mark behind the i. It is no
# letter, so it would start a new run when the text is cleaned again.
_DOT_ABOVE = "\u0307"

# Cell texts a sheet export uses for an empty cell; they read as NULL.
MISSING_TOKENS = ("", "N/A", "n/a", "NA", "<NA>", "NULL", "null", "nan", "NaN", "-nan", "-NaN", "None", "#N/A", "#N/A N/A", "#NA",
                  "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The ASCII members of the whitespace class above.
ASCII_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "


def is_ascii(c: Column | str) -> Column:
    """True when every character is ASCII (one UTF-8 byte per character)."""
    col = _col(c)
    return F.length(col) == F.octet_length(col)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner whitespace stays.

    ASCII text takes a character-set trim; other text a regular expression.
    """
    if isinstance(c, str):
        x = _quoted(c)
        return F.expr(f"CASE WHEN length({x}) = octet_length({x}) THEN btrim({x}, {_sql_literal(ASCII_WHITESPACE)}) "
                      f"ELSE regexp_replace({x}, r'{_STRIP_PATTERN}', '') END")
    return F.when(is_ascii(c), F.btrim(c, F.lit(ASCII_WHITESPACE))).otherwise(
        F.regexp_replace(c, _STRIP_PATTERN, ""))


# ASCII text with this has words that begin after something else than a space.
_NOT_ONLY_WORDS = "[^A-Za-z ]"


def _ascii_title(col: Column) -> Column:
    # initcap starts a word only after a space. Where other characters occur, a space is put after
    # every non-letter, the text is capitalized, and the added spaces are removed.
    marked = F.regexp_replace(col, "([^A-Za-z])", "$1 ")
    return F.when(col.rlike(_NOT_ONLY_WORDS), F.regexp_replace(F.initcap(marked), "([^A-Za-z]) ", "$1")).otherwise(F.initcap(col))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _title_sql(name: str) -> str:
    x = _quoted(name)
    runs = f"regexp_extract_all({x}, r'{_RUNS_PATTERN}', 0)"
    cased = (f"transform({runs}, run -> CASE WHEN run RLIKE r'{_STARTS_WITH_LETTER}' "
             f"THEN replace(initcap(run), '{_DOT_ABOVE}', '') ELSE run END)")
    ascii_title = f"regexp_replace(initcap(regexp_replace({x}, '([^A-Za-z])', '$1 ')), '([^A-Za-z]) ', '$1')"
    return (f"CASE WHEN length({x}) != octet_length({x}) THEN array_join({cased}, '') "
            f"WHEN {x} RLIKE '{_NOT_ONLY_WORDS}' THEN {ascii_title} ELSE initcap({x}) END")


def title(c: Column | str) -> Column:
    """Title-case: each maximal run of letters gets an upper-case first letter and
    a lower-case rest; digits, punctuation and whitespace are left as they are.

    ``o'neil mary-jane 3d ux/UI`` becomes ``O'Neil Mary-Jane 3D Ux/Ui``.
    ASCII text is handled by native string functions inside generated code;
    other text by splitting into letter and non-letter runs. Given a column
    name, the same expression is built from one SQL text (one call into the
    JVM instead of dozens).
    """
    if isinstance(c, str):
        return F.expr(_title_sql(c))
    return F.when(is_ascii(c), _ascii_title(c)).otherwise(_unicode_title(c))


def _unicode_title(col: Column) -> Column:
    runs = F.regexp_extract_all(col, F.lit(_RUNS_PATTERN), 0)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(_STARTS_WITH_LETTER),
            F.replace(F.initcap(run), F.lit(_DOT_ABOVE), F.lit("")),
        ).otherwise(run),
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def clean_text(c: Column | str) -> Column:
    """Strip, then title-case: the normal form of every name-like sheet column."""
    return title(strip(c))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_missing(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """NULL for a cell that is NULL or exactly one of the missing-value tokens."""
    token_list = ", ".join(_sql_literal(t) for t in tokens)
    if isinstance(c, str):
        x = _quoted(c)
        return F.expr(f"CASE WHEN {x} IN ({token_list}) THEN NULL ELSE {x} END")
    return F.when(~F.array_contains(F.expr(f"array({token_list})"), c), c)
