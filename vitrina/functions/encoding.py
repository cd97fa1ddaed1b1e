"""Repair of UTF-8 text that was decoded as Latin-1 (mojibake such as ``rÃ¡pida``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token boundaries: text splits into runs of blanks and runs of non-blanks,
# and the blanks (space, tab, CR, LF) are kept as they are.
_BLANK = "[ \\t\\r\\n]"
_NOT_BLANK = "[^ \\t\\r\\n]"
_BOUNDARY = f"(?<={_BLANK})(?={_NOT_BLANK})|(?<={_NOT_BLANK})(?={_BLANK})"
# Characters a Latin-1 byte can stand for.
_LATIN1_ONLY = "^[\\x{00}-\\x{FF}]+$"
# A UTF-8 lead byte followed by a continuation byte, both read as Latin-1
# characters.  Any token whose bytes decode to non-ASCII UTF-8 contains such a
# pair, so a text without one is returned untouched.
_MOJIBAKE_PAIR = "[\\x{C2}-\\x{F4}][\\x{80}-\\x{BF}]"
ROUNDS = 3


def _repair_token(tok: Column) -> Column:
    """One round: the token's Latin-1 bytes read as UTF-8, when that is valid."""
    raw = F.encode(tok, "ISO-8859-1").cast("string")
    fixable = tok.rlike(_MOJIBAKE_PAIR) & tok.rlike(_LATIN1_ONLY)
    return F.when(fixable & F.is_valid_utf8(raw), raw).otherwise(tok)


def repair_encoding(col: Column, rounds: int = ROUNDS) -> Column:
    """Undo up to ``rounds`` layers of UTF-8-read-as-Latin-1, token by token.

    A token that holds a character above U+00FF, or whose bytes are not valid
    UTF-8, stays as it is.  Texts without a lead-byte/continuation-byte pair
    (all correct Spanish text) are returned untouched without being split.
    """
    def fix(tok: Column) -> Column:
        for _ in range(rounds):
            tok = _repair_token(tok)
        return tok

    repaired = F.array_join(F.transform(F.split(col, _BOUNDARY), fix), "")
    return F.when(col.rlike(_MOJIBAKE_PAIR), repaired).otherwise(col)


# Leftover marks of mojibake that a validated batch must not contain.
MOJIBAKE_MARKERS = "Ã|Â|â€"
