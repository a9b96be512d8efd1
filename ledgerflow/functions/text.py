"""Token and word expressions.

Tokens are maximal runs of characters that are neither Unicode white space
nor the information separators U+001C to U+001F, which is how Python's
``str.split()`` cuts text.  Words in names are maximal runs of characters that
are not Unicode white space.  ``(?U)`` turns on Unicode classes in Java regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
WORD_PATTERN = r"(?U)\S+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Array of whitespace-separated tokens; NULL text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def dot_split(text: str | Column) -> Column:
    """The text with every full stop turned into a space."""
    return F.translate(_col(text), ".", " ")


def word_at(text: str | Column, index: int) -> Column:
    """The word at a 0-based index, or NULL when the text is NULL or too short."""
    words = F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)
    return F.get(words, index)


def contains_any(token: str | Column, chars: list[str]) -> Column:
    """True when the token holds at least one of the given substrings."""
    t = _col(token)
    cond = t.contains(chars[0])
    for ch in chars[1:]:
        cond = cond | t.contains(ch)
    return cond


def contains_none(token: str | Column, chars: list[str]) -> Column:
    """True when the token holds none of the given substrings."""
    return ~contains_any(token, chars)


def folded_name(name: str | Column) -> Column:
    """The name in lower case, without white space at its ends."""
    return F.lower(F.regexp_replace(_col(name), r"(?U)\A\s+|\s+\z", ""))
