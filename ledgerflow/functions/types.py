"""Types that fit text columns, decided by every value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# From the narrowest to the widest; every value that fits one fits those after it.
TYPES = ("int", "bigint", "double", "string")
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf(?:inity)?))\z"


def known_text(text: Column) -> Column:
    """The text, with an empty one as NULL."""
    return F.when(text != "", text)


def _narrowest(text: Column) -> Column:
    """Place in ``TYPES`` of the first type that fits the value."""
    whole = text.rlike(INTEGER_PATTERN)
    return (F.when(text.isNull(), None)
            .when(whole & text.try_cast("int").isNotNull(), 0)
            .when(whole & text.try_cast("bigint").isNotNull(), 1)
            .when(text.rlike(NUMBER_PATTERN), 2).otherwise(3))


def fitting_types(texts: DataFrame) -> list[tuple[str, str, int]]:
    """Name, type and number of values of every text column, found in one pass.

    NULL and empty text are no value; a column without values is ``string``.
    """
    columns = [known_text(F.col(f"`{name}`")) for name in texts.columns]
    found = texts.agg(*(F.max(_narrowest(c)) for c in columns), *(F.count(c) for c in columns)).first()
    widest, counts = found[:len(columns)], found[len(columns):]
    return [(name, TYPES[-1 if place is None else place], count)
            for name, place, count in zip(texts.columns, widest, counts)]
