"""Log message templates: mask the variable parts of a message.

Masks are applied in order, most specific first, so that an address is
masked as a whole before its numbers would be. Quantifiers are possessive and masks
begin at the start of a token, so time and stack stay bounded on very long lines. The result groups messages that
differ only in ids, numbers, sizes, paths or quoted values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (pattern, replacement) pairs applied left to right: quoted values, UUIDs,
# addresses with optional port, host:port, paths of two or more segments,
# hexadecimal literals, plain numbers, and last any other token holding a digit
# (block ids, host names, generated names).
TEMPLATE_MASKS = [
    (r"'[^']*+'|\"[^\"]*+\"", "<STR>"),
    (r"\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b", "<UUID>"),
    (r"\b(?:\d{1,3}\.){3}\d{1,3}(?::\d+)?\b", "<IP>"),
    (r"(?<![\w.-])[A-Za-z][\w-]*+(?:\.[A-Za-z][\w-]*+)++:\d++\b", "<HOST>"),
    (r"(?:(?<![a-z0-9+.-])[a-z][a-z0-9+.-]*+://)?(?:/[^\s/]++){2,}+/?", "<PATH>"),
    (r"\b0x[0-9a-fA-F]++\b", "<HEX>"),
    (r"[-+]?\b\d++(?:\.\d++)?(?:[eE][-+]?\d++)?\b", "<NUM>"),
    (r"(?<![\w.-])(?=[A-Za-z_.-]*+\d)[\w.-]++", "<ID>"),
]


def message_template(content: Column) -> Column:
    """The content with every variable part replaced by a placeholder."""
    out = content
    for pattern, token in TEMPLATE_MASKS:
        out = F.regexp_replace(out, pattern, token)
    return out
