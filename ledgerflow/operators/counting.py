"""Counting by key: skew-safe counts, top-k with ranks, heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def salted_count(df: DataFrame, key: str, salts: int = 16, out: str = "count") -> DataFrame:
    """Exact rows per key, counted in two stages so no task holds a hot key's rows alone.

    Stage one counts per ``(key, salt)``, the salt spreading one key's rows
    over ``salts`` reducers; stage two sums the partial counts per key.  The
    salt is its own column, derived from a row id, so keys are never altered
    (a key holding ``#`` stays whole) and the result equals a plain count.
    The row id is stable for a scan, so a recomputed task salts alike.
    """
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(salts))
    partial = (df.select(F.col(key), salt.alias("_salt"))
               .groupBy(key, "_salt").agg(F.count(F.lit(1)).alias("_partial")))
    return partial.groupBy(key).agg(F.sum("_partial").alias(out))


def top_k_counts(df: DataFrame, key: str, k: int, count_name: str = "count",
                 rank_name: str = "rank") -> DataFrame:
    """The ``k`` keys with most rows, most first, ties by key ascending (NULL first), ranked 1..k.

    Spark plans ``orderBy(...).limit(k)`` as a top-k that keeps ``k`` rows per
    task; the rank window then runs over those ``k`` rows only.
    """
    order: list[Column] = [F.col(count_name).desc(), F.col(key).asc_nulls_first()]
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(*order).limit(k)
    return top.select(key, count_name, F.row_number().over(Window.orderBy(*order)).alias(rank_name))


def heavy_hitters(df: DataFrame, key: str, min_share: float, candidates: int = 256,
                  tracked: int = 65536, out: str = "count") -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL keys, with their row counts.

    A frequent-items sketch (``approx_top_k``, mergeable per partition) finds
    at most ``candidates`` likely keys in one pass; a second pass counts
    exactly the rows of those candidates, joined as a broadcast of known
    size, and keeps the ones at or above the share.  ``candidates`` must
    exceed ``1 / min_share``, since no more keys than that can reach the share.
    """
    if candidates * min_share <= 1:
        raise ValueError("candidates must exceed 1 / min_share")
    keyed = df.where(F.col(key).isNotNull())
    total = keyed.select(F.count(F.lit(1))).scalar()
    sketch = keyed.agg(F.expr(f"approx_top_k(`{key}`, {candidates}, {tracked})").alias("top"))
    found = sketch.select(F.explode("top").alias("t")).select(F.col("t.item").alias(key))
    exact = (keyed.join(F.broadcast(found), key, "left_semi")
             .groupBy(key).agg(F.count(F.lit(1)).alias(out)))
    return exact.where(F.col(out) >= total * F.lit(min_share))
