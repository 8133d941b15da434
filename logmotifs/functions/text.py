"""String expressions: whitespace stripping, tokens and verbatim phrases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a log line: the Unicode whitespace set of
# Python's str.strip(), which is what the log producer applies.
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
OUTER_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A piece is one token together with the spaces in front of it.  Joining
# consecutive pieces and dropping the leading spaces cuts a phrase out of the
# line verbatim, so doubled spaces inside a phrase survive.
PIECE_PATTERN = " *[^ ]+"


def strip_whitespace(line: Column) -> Column:
    """Remove outer Unicode whitespace; inner characters are untouched and blank lines become ''."""
    return F.btrim(line, F.lit(OUTER_WHITESPACE))


def pieces(log: Column) -> Column:
    """Array of a line's tokens, each with its leading run of U+0020 spaces."""
    return F.regexp_extract_all(log, F.lit(PIECE_PATTERN), 0)


def token_of(piece: Column) -> Column:
    """A token from its piece: Spark's ltrim removes only U+0020, exactly the separator."""
    return F.ltrim(piece)


def phrase(pieces_col: Column, start: Column, length: Column) -> Column:
    """The verbatim phrase of ``length`` tokens starting at 1-based token ``start``."""
    return F.ltrim(F.array_join(F.slice(pieces_col, start, length), ""))


def token_count(pattern: Column) -> Column:
    """Number of space-separated tokens in a phrase; runs of spaces separate once."""
    return F.size(pieces(pattern))


def contains_literal(text: Column, pattern: Column) -> Column:
    """Case-sensitive literal containment; the empty pattern is in every string."""
    return text.contains(pattern)
