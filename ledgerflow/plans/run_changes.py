"""What changes from one bank snapshot run to the next: balances, marts, addresses, publications."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.bands import contiguous_band
from ledgerflow.functions.instants import parse_instant, table_suffix, to_utc
from ledgerflow.operators.marts import client_balances
from ledgerflow.operators.quality import audit_tables
from ledgerflow.operators.runs import against_previous
from ledgerflow.operators.wide import PART_COLUMNS
from ledgerflow.plans.bank import (DEFAULT_PUBLISH_BASE, HISTORY, HISTORY_SCHEMA, MART, MART_STORED_SCHEMA,
                                   all_runs_wide, mart_backfill)
from ledgerflow.session import use_utc
from ledgerflow.sources.lake import Lake
from ledgerflow.sources.tables import read_table

# A range that holds every run.
ALL_TIME = ("0001-01-01T00:00:00+00:00", "9999-12-31T23:59:59+00:00")
# The band of a client who has no rows in a run.
ABSENT = "none"


def client_band_moves(spark: SparkSession, base_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Clients per pair of balance bands in consecutive runs; ``none`` marks those who joined or left.

    A client's balance is the sum of its distinct cards, banded without gaps.
    """
    use_utc(spark)
    lk = lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)
    clients = client_balances(all_runs_wide(spark, base_dir))
    banded = lk.replace(clients.select("ts_created", "guid", contiguous_band("balance").alias("category")), "client_bands")
    moves = against_previous(banded, "ts_created", "guid", ["category"])
    return (moves.groupBy("run_instant", "previous_instant",
                          F.coalesce("before.category", F.lit(ABSENT)).alias("from_category"),
                          F.coalesce("now.category", F.lit(ABSENT)).alias("to_category"))
            .agg(F.count(F.lit(1)).alias("clients")))


def mart_band_drift(spark: SparkSession, base_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Change of each band's stored weights from one run to the next.

    A band that a mart lacks weighs 0 there; its share of flagged rows is unknown,
    and so is the change of that share.
    """
    use_utc(spark)
    lk = lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)
    mart_backfill(spark, base_dir, *ALL_TIME, lk)
    marts = lk.read(MART, MART_STORED_SCHEMA).select(
        F.timestamp_micros("run").alias("ts_created"), "category", "weight", "mans_weight")
    weight = lambda side: F.coalesce(F.col(f"{side}.weight"), F.lit(0.0))
    return against_previous(marts, "ts_created", "category", ["weight", "mans_weight"]).select(
        "run_instant", "previous_instant", "category", (weight("now") - weight("before")).alias("weight_change"),
        (F.col("now.mans_weight") - F.col("before.mans_weight")).alias("mans_weight_change"))


def customer_address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer and period at one address, from the full snapshots of every run.

    ``valid_to`` is the start of the customer's next period, NULL for the last one.
    Copies and second addresses of one instant are aggregated away first, so a
    customer has at most one row per run when its snapshots are put in order.
    """
    use_utc(spark)
    snapshots = (read_table(spark, base_dir, "person_adress")
                 .select("guid", F.struct("province", "zip").alias("address"), parse_instant("ts_created").alias("valid_from"))
                 .where("valid_from is not null")
                 .groupBy("guid", "valid_from").agg(F.min("address").alias("address")))
    in_order = Window.partitionBy("guid").orderBy("valid_from")
    moved = (snapshots.withColumn("before", F.lag("address").over(in_order))
             .where("before is null or not (address.province <=> before.province and address.zip <=> before.zip)"))
    return moved.select("guid", "address.province", "address.zip", "valid_from",
                        F.lead("valid_from").over(in_order).alias("valid_to"))


def audit_published_marts(lake: Lake, start: str | datetime, end: str | datetime,
                          base_name: str = DEFAULT_PUBLISH_BASE) -> DataFrame:
    """Published marts and stored runs of the UTC hours that begin between two instants, both included.

    One row per hour that has a published table or wide rows: ``table_name``,
    ``table_exists``, ``row_count`` (NULL if missing) and ``has_history``.  A table
    without history is stale, history without a table was not published.
    """
    first, last = to_utc(start), to_utc(end)
    database = lake.catalog_database()
    stored = set()
    if lake.exists(HISTORY):  # one row for each hour with a run
        rows = lake.read(HISTORY, HISTORY_SCHEMA).select(*PART_COLUMNS).distinct().collect()
        stored = {datetime(*row, tzinfo=timezone.utc) for row in rows}
    # The catalog may keep names in lower case.
    pattern = re.compile(rf"{re.escape(base_name)}_(\d{{8}})_UTC(\d{{2}})", re.IGNORECASE)
    listed = (pattern.fullmatch(table.name) for table in lake.spark.catalog.listTables(database))
    published = {datetime.strptime(f"{m[1]}{m[2]}+0000", "%Y%m%d%H%z") for m in listed if m}
    hours = sorted(hour for hour in stored | published if first <= hour <= last)
    alive = [f"{base_name}_{table_suffix(hour)}" for hour in hours if hour in stored]
    report = audit_tables(lake.spark, [f"{base_name}_{table_suffix(hour)}" for hour in hours], database)
    return report.withColumn("has_history", F.col("table_name").isin(alive))
