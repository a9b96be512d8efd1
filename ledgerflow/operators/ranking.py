"""Ranks and grouped statistics that mark unknown groups instead of computing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import broadcast_if_small

NO_INFO = "No info"


def masked_dense_rank(df: DataFrame, by: list[str], score: str, mask: str,
                      out: str = "rank", mask_text: str = NO_INFO) -> DataFrame:
    """Dense rank of ``score``, highest first, NULL scores last, within groups ``by``, as text.

    Rows whose ``mask`` column is NULL get ``mask_text`` instead.  The rank is
    computed over the distinct scores of each group, not over its rows, so a
    group holding most of the rows never lands in one task; the ranks (one per
    distinct score) are then joined back, broadcast when proven small.
    """
    known = df.where(F.col(mask).isNotNull())
    scores = known.select(*by, score).distinct()
    order = Window.partitionBy(*by).orderBy(F.col(score).desc_nulls_last())
    ranked = scores.select(*by, score, F.dense_rank().over(order).alias("_rank"))
    side, _ = broadcast_if_small(ranked)
    left, right = df.alias("_row"), side.alias("_ranked")
    cond = None
    for c in by + [score]:
        part = F.col(f"_row.{c}").eqNullSafe(F.col(f"_ranked.{c}"))
        cond = part if cond is None else cond & part
    joined = left.join(right, cond, "left")
    rank = F.when(F.col(f"_row.{mask}").isNull(), F.lit(mask_text)).otherwise(
        F.col("_ranked._rank").cast("string"))
    return joined.select("_row.*", rank.alias(out))


def decimal_text_2(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to two places, as shortest text.

    Integer arithmetic keeps it exact: 41/40 gives ``1.03`` and 70/2 gives
    ``35.0`` (at least one digit after the point).
    """
    n, d = numerator.cast("long"), denominator.cast("long")
    k = F.abs(n) * 200 + d
    k = F.when(d > 0, k - F.pmod(k, 2 * d)) / (2 * d)
    k = k.cast("long")
    whole = F.floor(k / 100).cast("long").cast("string")
    frac = F.pmod(k, F.lit(100))
    text = (F.when(frac == 0, F.concat(whole, F.lit(".0")))
            .when(F.pmod(frac, F.lit(10)) == 0, F.concat(whole, F.lit("."), (frac / 10).cast("int").cast("string")))
            .otherwise(F.concat(whole, F.lit("."), F.lpad(frac.cast("string"), 2, "0"))))
    sign = F.when((n < 0) & (k > 0), F.lit("-")).otherwise(F.lit(""))
    return F.when(d > 0, F.concat(sign, text))


def masked_group_stats(df: DataFrame, keys: list[str], value: str, mask: str,
                       mask_text: str = NO_INFO) -> DataFrame:
    """Per group: least, greatest and mean (two places) of ``value`` as text.

    Groups whose ``mask`` key is NULL report ``mask_text`` for all three.
    Aggregation is partial on every task before the shuffle.
    """
    stats = df.groupBy(*keys).agg(F.min(value).alias("_min"), F.max(value).alias("_max"),
                                  F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    masked = F.col(mask).isNull()

    def text(c: Column) -> Column:
        return F.when(masked, F.lit(mask_text)).otherwise(c)

    return stats.select(*keys,
                        text(F.col("_min").cast("string")).alias(f"min_{value}"),
                        text(F.col("_max").cast("string")).alias(f"max_{value}"),
                        text(decimal_text_2(F.col("_sum"), F.col("_n"))).alias(f"avg_{value}"))


def struct_key_group_stats(df: DataFrame, keys: list[str], value: str, mask: str,
                           mask_text: str = NO_INFO) -> DataFrame:
    """The same report as :func:`masked_group_stats`, grouped by one struct key.

    The key columns travel as one struct; whether the masked key is NULL is
    an aggregate (``bool_or``) rather than a key test, and the key is
    flattened back into columns at the end.
    """
    grouped = (df.groupBy(F.struct(*keys).alias("key"))
               .agg(F.min(value).alias("_min"), F.max(value).alias("_max"),
                    F.sum(value).alias("_sum"), F.count(value).alias("_n"),
                    F.bool_or(F.col(mask).isNull()).alias("_masked")))

    def text(c: Column) -> Column:
        return F.when(F.col("_masked"), F.lit(mask_text)).otherwise(c)

    return grouped.select("key.*",
                          text(F.col("_min").cast("string")).alias(f"min_{value}"),
                          text(F.col("_max").cast("string")).alias(f"max_{value}"),
                          text(decimal_text_2(F.col("_sum"), F.col("_n"))).alias(f"avg_{value}"))
