"""Join helpers: size-checked broadcast and dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is ever broadcast on purpose.
BROADCAST_ROW_LIMIT = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when the frame has at most ``max_rows`` rows; reads no more than that plus one."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """The frame hinted for broadcast when its size is proven small, else unchanged.

    Beyond the bound the join stays a shuffle join, which adaptive execution
    may still turn into a broadcast from measured sizes.
    """
    if has_at_most(df, max_rows):
        return F.broadcast(df), True
    return df, False


def join_with_strategy(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                       strategy: str = "auto", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a fact table to a dimension by sort-merge, size-checked broadcast, or Spark's choice."""
    if strategy == "merge":
        return fact.join(dim.hint("merge"), on, how)
    if strategy == "broadcast":
        side, _ = broadcast_if_small(dim, max_rows)
        return fact.join(side, on, how)
    if strategy == "auto":
        return fact.join(dim, on, how)
    raise ValueError(f"unknown join strategy {strategy!r}")
