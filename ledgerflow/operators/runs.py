"""Comparing every run with the run before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def against_previous(rows: DataFrame, instant: str, key: str, values: list[str],
                     from_nothing: bool = False) -> DataFrame:
    """Each run's values beside those of the run before it, for every key that either of them holds.

    ``rows`` has one row per run instant and key.  Returns ``run_instant``,
    ``previous_instant``, the key, and the structs ``now`` and ``before``, NULL
    where that run lacks the key.  The first run has nothing to be compared with and is left
    out, or with ``from_nothing`` compared with an empty one.
    Every row is sent to its own run and to the next one, so one shuffle
    replaces a full join.  The order of the runs is one small row per run.
    """
    order = Window.orderBy(instant)
    steps = rows.select(instant).distinct().select(
        instant, F.lag(instant).over(order).alias("_earlier"), F.lead(instant).over(order).alias("_later"))
    held = F.struct(*values)
    missing = F.when(F.lit(False), held)

    def side(run: str, previous: str, now: F.Column, before: F.Column) -> F.Column:
        return F.struct(F.col(run).alias("run_instant"), F.col(previous).alias("previous_instant"),
                        now.alias("now"), before.alias("before"))

    sides = F.array(side(instant, "_earlier", held, missing), side("_later", instant, missing, held))
    return (rows.join(F.broadcast(steps), instant)
            .select(key, F.explode(sides).alias("_side")).select(key, "_side.*")
            .where(F.col("run_instant").isNotNull() & (F.lit(from_nothing) | F.col("previous_instant").isNotNull()))
            .groupBy("run_instant", "previous_instant", key)
            .agg(F.max("now").alias("now"), F.max("before").alias("before")))
