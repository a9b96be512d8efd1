"""Typed views of landed people lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number written with ASCII digits only, nothing around it.
DIGITS_PATTERN = r"\A[0-9]+\z"

# A valid phone: the Russian country prefix and twelve characters in all.
PHONE_PREFIX = "+7"
PHONE_LENGTH = 12


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_from_text(age: str | Column) -> Column:
    """Integer age when the text is one or more ASCII digits, else NULL (``'07'`` gives 7)."""
    a = _col(age)
    return F.when(a.rlike(DIGITS_PATTERN), a.try_cast("int"))


def age_text_is_bad(age: str | Column) -> Column:
    """True for a non-NULL age text that is not a whole number (ASCII digits only)."""
    a = _col(age)
    return a.isNotNull() & ~a.rlike(DIGITS_PATTERN)


def phone_is_valid(phone: str | Column, prefix: str = PHONE_PREFIX,
                   length: int = PHONE_LENGTH) -> Column:
    """Not NULL, starts with the prefix and has exactly ``length`` characters."""
    p = _col(phone)
    return F.coalesce(p.startswith(prefix) & (F.char_length(p) == length), F.lit(False))


def repaired_phone(phone: str | Column) -> Column:
    """The phone as ``+7`` and ten digits, or NULL when it is no such number.

    White space, hyphens and brackets are dropped; ``8`` and ``7`` stand for the same prefix.
    """
    digits = F.regexp_extract(F.regexp_replace(_col(phone), r"(?U)[\s()-]+", ""), r"\A(?:\+7|7|8)([0-9]{10})\z", 1)
    return F.when(digits != "", F.concat(F.lit(PHONE_PREFIX), digits))
