"""Balance-band marts over wide rows.

A mart row holds, for one run and one balance band, the band's share of the
run's rows (``weight``) and the share of the band's rows flagged as male
customers with a foreign-bank account (``mans_weight``), both as whole
percentages.  Aggregation happens first; the run total is a window over at
most one row per band, so no step holds more than a handful of rows per run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.bands import foreign_male_flag, gap_band, whole_percent
from ledgerflow.operators.wide import PART_COLUMNS

MART_COLUMNS = PART_COLUMNS + ["category", "weight", "mans_weight"]
RUN_KEYS = PART_COLUMNS + ["ts_created"]


def _shares(counted: DataFrame, unit: str, extra: list[str]) -> DataFrame:
    run_total = F.sum(unit).over(Window.partitionBy(*RUN_KEYS))
    return counted.select(*RUN_KEYS, "category", *extra,
                          whole_percent(unit, run_total).alias("weight"),
                          whole_percent("flagged", unit).alias("mans_weight"))


def band_shares(wide: DataFrame, band: Callable[[Column], Column] = gap_band) -> DataFrame:
    """Mart rows per run and non-empty band, counting wide rows (repeats included)."""
    counted = (wide.select(*RUN_KEYS, band(F.col("amount")).alias("category"),
                           foreign_male_flag().alias("flag"))
               .groupBy(*RUN_KEYS, "category")
               .agg(F.count(F.lit(1)).alias("rows"), F.count_if("flag").alias("flagged")))
    return _shares(counted, "rows", [])


def client_balances(wide: DataFrame) -> DataFrame:
    """``balance`` and ``flag`` of every client in every run.

    A client's balance is the sum of its distinct cards' amounts in the run;
    it is flagged when any of its rows is.  Cards collapse before clients, and
    both steps aggregate partially before shuffling.
    """
    flagged = wide.select(*RUN_KEYS, "guid", "card_id", "amount",
                          foreign_male_flag().alias("flag"))
    cards = (flagged.groupBy(*RUN_KEYS, "guid", "card_id")
             .agg(F.max("amount").alias("amount"), F.bool_or("flag").alias("flag")))
    return (cards.groupBy(*RUN_KEYS, "guid")
            .agg(F.sum("amount").alias("balance"), F.bool_or("flag").alias("flag")))


def client_band_shares(wide: DataFrame, band: Callable[[Column], Column] = gap_band) -> DataFrame:
    """Mart rows per run and band counting clients instead of joined rows."""
    counted = (client_balances(wide).select(*RUN_KEYS, band(F.col("balance")).alias("category"), "flag")
               .groupBy(*RUN_KEYS, "category")
               .agg(F.count(F.lit(1)).alias("clients"), F.count_if("flag").alias("flagged")))
    return _shares(counted, "clients", ["clients"])


def approx_amount_quantiles(wide: DataFrame, quantiles: list[float],
                            accuracy: int = 10000) -> DataFrame:
    """Approximate amount quantiles per run; rank error at most ``1/accuracy`` of the run.

    Each answer is an amount of the run; runs without a known amount give no rows.
    """
    per_run = (wide.where(F.col("amount").isNotNull())
               .groupBy(*PART_COLUMNS)
               .agg(F.percentile_approx("amount", quantiles, accuracy).alias("values"),
                    F.count(F.lit(1)).alias("n")))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (per_run.select(*PART_COLUMNS, "n", F.posexplode("values").alias("i", "v"))
            .select(*PART_COLUMNS, F.element_at(qs, F.col("i") + 1).alias("q"),
                    F.col("v").cast("double").alias("amount"), "n"))


def approx_distinct_clients(wide: DataFrame, band: Callable[[Column], Column] = gap_band,
                            relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct clients and exact row count per run and band (HyperLogLog++)."""
    return (wide.select(*PART_COLUMNS, "guid", band(F.col("amount")).alias("category"))
            .groupBy(*PART_COLUMNS, "category")
            .agg(F.approx_count_distinct("guid", relative_error).cast("double").alias("approx_clients"),
                 F.count(F.lit(1)).alias("rows")))
