"""Balance bands and the flag used by the balance marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closed balance ranges of the mart, in order; each is labelled "lo-hi".
# Amounts below the first range are "<500"; anything that falls in no range,
# including NULL and fractions just above a thousand (1000.50), is ">6000".
GAP_BANDS = [(500, 1000), (1001, 2000), (2001, 3000), (3001, 4000), (4001, 5000), (5001, 6000)]
BELOW_LABEL = "<500"
ABOVE_LABEL = ">6000"
UNKNOWN_LABEL = "unknown"

# The flag: a male customer with an account in a foreign bank (exact text).
FLAG_GENDER = "Male"
FLAG_ACCOUNT = "Has Account in foreign bank"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gap_band(amount: str | Column) -> Column:
    """Band label with the mart's closed ranges; gaps and NULL fall to ``>6000``."""
    a = _col(amount)
    expr = F.when(a < 500, F.lit(BELOW_LABEL))
    for lo, hi in GAP_BANDS:
        expr = expr.when(a.between(lo, hi), F.lit(f"{lo}-{hi}"))
    return expr.otherwise(F.lit(ABOVE_LABEL))


def contiguous_band(amount: str | Column) -> Column:
    """Band label with no gaps: each range runs from just above the previous bound.

    ``500 <= a <= 1000`` is ``500-1000``, then ``1000 < a <= 2000`` is
    ``1001-2000`` and so on; above 6000 is ``>6000`` and NULL is ``unknown``.
    """
    a = _col(amount)
    expr = F.when(a.isNull(), F.lit(UNKNOWN_LABEL)).when(a < 500, F.lit(BELOW_LABEL))
    previous = None
    for lo, hi in GAP_BANDS:
        cond = (a >= lo) if previous is None else (a > previous)
        expr = expr.when(cond & (a <= hi), F.lit(f"{lo}-{hi}"))
        previous = hi
    return expr.otherwise(F.lit(ABOVE_LABEL))


def foreign_male_flag(gender: str | Column = "gender", account: str | Column = "account") -> Column:
    """True for a male with a foreign-bank account; NULL in either gives false."""
    g, acc = _col(gender), _col(account)
    return F.coalesce((g == FLAG_GENDER) & (acc == FLAG_ACCOUNT), F.lit(False))


def whole_percent(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100`` in doubles, divided first, rounded half away from zero."""
    return F.round(_col(part).cast("double") / _col(whole).cast("double") * 100, 0)
