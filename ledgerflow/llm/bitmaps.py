"""Leaving out rows without a partner before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap has 2 ** 26 bits, in at most a million rows of 64.
MARK_BITS = 26


def maybe_among(rows: DataFrame, key: str, others: DataFrame) -> DataFrame:
    """The rows whose key may occur in the column of that name in ``others``.

    A bitmap of fixed size tells, which is broadcast.  It loses no partner; how many
    rows without one it lets through grows with the number of keys.
    """
    mark = F.pmod(F.xxhash64(key), F.lit(1 << MARK_BITS))
    place = mark.bitwiseAND(F.lit(63)).cast("int")
    bits = (others.select(F.shiftright(mark, 6).alias("_block"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("_bit"))
            .groupBy("_block").agg(F.bit_or("_bit").alias("_bits")))
    return (rows.withColumn("_block", F.shiftright(mark, 6)).join(F.broadcast(bits), "_block")
            .where(F.getbit("_bits", place) == 1).select(*rows.columns))
