"""Text expressions: Unicode whitespace, normalization, edge stripping."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.split() and str.strip() see it: ASCII
# blanks and separators, next line, no-break space and the Unicode space
# separators.  Java's and RE2's \s are ASCII-only, so the class is explicit;
# it is written so that both Spark (Java regex) and DuckDB (RE2) accept it.
WS_CLASS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}"
            r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (Python's ``strip()``).

    Both ends are measured with start-anchored patterns (the tail on the
    reversed text), which stop at the first non-blank character, instead of
    an end-anchored search that would try every position of a long text.
    """
    n = F.length(col)
    lead = F.length(F.regexp_extract(col, f"^{WS_CLASS}*", 0))
    trail = F.length(F.regexp_extract(F.reverse(col), f"^{WS_CLASS}*", 0))
    return F.when(lead >= n, F.lit("")).otherwise(F.substring(col, lead + 1, n - lead - trail))


def collapse_ws(col: Column) -> Column:
    """Lower-case, turn every whitespace run into one space, trim.

    After the replacement the only whitespace left is single ASCII spaces,
    so a plain space trim (one reference to the replaced text, evaluated
    once) strips exactly what ``strip_ws`` would.
    """
    return F.trim(F.regexp_replace(F.lower(col), f"{WS_CLASS}+", " "))


def is_blank(col: Column) -> Column:
    """True for a text that is empty or only whitespace (null stays null)."""
    return col.rlike(f"^{WS_CLASS}*$")


def strip_chars(col: Column, chars: str) -> Column:
    """Remove any of ``chars`` from both ends, like Python's ``strip(chars)``."""
    cls = "[" + "".join("\\" + c if c in "[]\\^-" else c for c in chars) + "]"
    return F.regexp_replace(col, f"^{cls}+|{cls}+$", "")


def like_escape(text: str) -> str:
    """Escape a backslash so a user's text is safe inside ILIKE."""
    return re.sub(r"\\", r"\\\\", text)
