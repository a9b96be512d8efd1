"""Full snapshots stored as changes between runs, and rebuilt from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.instants import instant_literal, instant_micros
from ledgerflow.operators.runs import against_previous
from ledgerflow.sources.lake import Lake

CHANGES = "card_changes"
VALUES = ["guid", "amount"]
CHANGES_SCHEMA = ("run_instant timestamp, card_id long, change string, guid string, amount decimal(14,2), "
                  "previous_guid string, previous_amount decimal(14,2)")


def one_row_per_card(cards: DataFrame, *keys: str) -> DataFrame:
    """Each card once per combination of the keys: of different rows the first by customer, then amount."""
    return (cards.groupBy(*keys, "card_id").agg(F.min(F.struct(*VALUES)).alias("first"))
            .select(*keys, "card_id", "first.*"))


def _changes(sides: DataFrame, run_instant: Column) -> DataFrame:
    """Rows with structs ``now`` and ``before`` as changes; equal ones are left out."""
    change = (F.when(F.col("now").isNull(), "removed").when(F.col("before").isNull(), "added")
              .when(~F.col("now").eqNullSafe(F.col("before")), "changed"))
    return (sides.select(run_instant.alias("run_instant"), "card_id", change.alias("change"), "now.*",
                         *(F.col(f"before.{value}").alias(f"previous_{value}") for value in VALUES))
            .where("change is not null"))


def store_all_runs(lake: Lake, cards: DataFrame) -> None:
    """Write the changes of every run; ``cards`` has one row per ``run_instant`` and card."""
    sides = against_previous(cards, "run_instant", "card_id", VALUES, from_nothing=True)
    changes = _changes(sides, F.col("run_instant")).withColumn("run", F.unix_micros("run_instant"))
    lake.replace_partitions(changes, CHANGES, ["run"])


def store_run(lake: Lake, cards: DataFrame, run: str | datetime) -> None:
    """Write one run's changes against the stored runs before it; ``cards`` has one row per card.

    Runs are stored in order.  Storing the same run again replaces its own changes only.
    """
    side = lambda rows, name: rows.select("card_id", F.struct(*VALUES).alias(name))
    sides = side(cards, "now").join(side(_cards_up_to(lake, F.col("run") < instant_micros(run)), "before"), "card_id", "full")
    lake.replace_partition(_changes(sides, instant_literal(run)), CHANGES, {"run": instant_micros(run)})


def _stored(lake: Lake) -> DataFrame:
    if not lake.exists(CHANGES):
        return lake.spark.createDataFrame([], f"{CHANGES_SCHEMA}, run long")
    return lake.read(CHANGES, lake.spark.createDataFrame([], f"{CHANGES_SCHEMA}, run long").schema)


def _cards_up_to(lake: Lake, runs: Column) -> DataFrame:
    """``card_id, guid, amount`` as the last of these changes left them."""
    last = (_stored(lake).where(runs).groupBy("card_id")
            .agg(F.max_by(F.struct("change", *VALUES), "run").alias("last")).where("last.change != 'removed'"))
    return last.select("card_id", *(f"last.{value}" for value in VALUES))


def cards_of_run(lake: Lake, run: str | datetime) -> DataFrame:
    """A stored run's cards, rebuilt from the changes up to it."""
    return _cards_up_to(lake, F.col("run") <= instant_micros(run))


def stored_changes(lake: Lake) -> DataFrame:
    """All stored changes."""
    return _stored(lake).drop("run")
