"""Data-quality reports: snapshot health, run completeness, table audits, format checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.instants import parse_instant


def snapshot_quality(extracts: dict[str, DataFrame], guid: str = "guid",
                     stamp: str = "ts_created") -> DataFrame:
    """Per extract and stamp text: rows, distinct rows, distinct and unmatched guids, NULL guids.

    A guid is unmatched when some other extract has no row for it among rows
    whose stamps denote the same instant (always, when the stamp does not
    parse).  Each extract goes through one chain of aggregations: whole rows
    (copies collapse before the shuffle), then one row per stamp text and
    guid.  Presence in the extracts is a bit mask per (instant, guid), found
    with a window whose groups hold at most one row per extract and stamp
    text; a last aggregate per extract and stamp gives the report.
    """
    names = list(extracts)
    all_bits = (1 << len(names)) - 1
    per_guid = None
    for i, name in enumerate(names):
        df = extracts[name]
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        part = (whole.groupBy(stamp, guid)
                .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
                .select(F.lit(name).alias("table_name"), stamp, F.col(guid).alias("_guid"),
                        "_rows", "_distinct", F.lit(1 << i).alias("_bit")))
        per_guid = part if per_guid is None else per_guid.unionByName(part)
    instant = parse_instant(stamp)
    present = F.bit_or("_bit").over(Window.partitionBy(instant, F.col("_guid")))
    marked = per_guid.select("table_name", stamp, "_guid", "_rows", "_distinct",
                             instant.alias("run_instant"), present.alias("_mask"))
    known = F.col("_guid").isNotNull()
    unmatched = known & (F.col("run_instant").isNull() | (F.col("_mask") != all_bits))
    return (marked.groupBy("table_name", stamp, "run_instant")
            .agg(F.sum("_rows").cast("bigint").alias("rows"),
                 F.sum("_distinct").cast("bigint").alias("distinct_rows"),
                 F.count_if(known).alias("distinct_guids"),
                 F.count_if(unmatched).alias("unmatched_guids"),
                 F.coalesce(F.sum(F.when(~known, F.col("_rows"))), F.lit(0)).cast("bigint")
                 .alias("null_guids")))


def run_completeness(extracts: dict[str, DataFrame], counted: dict[str, Column],
                     guid: str = "guid", stamp: str = "ts_created") -> DataFrame:
    """Rows per extract and joined rows for every instant any extract is stamped with.

    ``counted`` says which rows count for an extract (all when absent).  One
    pass over the stacked extracts counts, per (instant, guid), the rows of
    each extract; the joined rows of an instant are the sum over non-NULL
    guids of the product of those counts, so no join and no joined row is
    ever built.  Both aggregations combine partially before shuffling.
    ``complete`` is true when every extract has rows.
    """
    names = list(extracts)
    tagged = None
    for name, df in extracts.items():
        is_counted = counted.get(name, F.lit(True))
        part = df.select(parse_instant(stamp).alias("run_instant"), F.col(guid).alias("_guid"),
                         *[(is_counted if other == name else F.lit(False)).cast("long").alias(f"_{other}")
                           for other in names])
        tagged = part if tagged is None else tagged.unionByName(part)
    per_key = (tagged.where(F.col("run_instant").isNotNull()).groupBy("run_instant", "_guid")
               .agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in names]))
    product = None
    for name in names:
        product = F.col(f"_{name}") if product is None else product * F.col(f"_{name}")
    per_run = (per_key.groupBy("run_instant")
               .agg(*[F.sum(f"_{name}").cast("bigint").alias(f"{name}_rows") for name in names],
                    F.sum(F.when(F.col("_guid").isNotNull(), product).otherwise(0)).cast("bigint")
                    .alias("wide_rows")))
    complete = None
    for name in names:
        cond = F.col(f"{name}_rows") > 0
        complete = cond if complete is None else complete & cond
    return per_run.select("run_instant", *[f"{name}_rows" for name in names], "wide_rows",
                          complete.alias("complete"))


def audit_tables(spark: SparkSession, names: list[str], database: str | None = None) -> DataFrame:
    """For each distinct name: whether the catalog holds the table, and its row count.

    A missing table has a NULL count.  Any error other than absence, such as
    unreadable files, is raised when the counts are computed.
    """
    rows = None
    for name in dict.fromkeys(names):
        exists = spark.catalog.tableExists(f"{database}.{name}" if database else name)
        if exists:
            qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
            part = spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            part = spark.range(1).select(F.lit(None).cast("bigint").alias("row_count"))
        part = part.select(F.lit(name).alias("table_name"), F.lit(exists).alias("table_exists"),
                           "row_count")
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        return spark.createDataFrame([], "table_name string, table_exists boolean, row_count bigint")
    return rows


def format_check(df: DataFrame, valid: Column) -> DataFrame:
    """One row: ``total`` rows, ``invalid`` rows and ``all_valid``."""
    return (df.agg(F.count(F.lit(1)).alias("total"), F.count_if(~valid).alias("invalid"))
            .select("total", "invalid", (F.col("invalid") == 0).alias("all_valid")))
