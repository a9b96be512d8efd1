"""Erase clients from all that is stored about them: extracts, wide history, balance marts and published marts.

The lake keeps every extract in folders by run.  A client's rows are deleted by
writing the folders that hold some again without them; all other folders stay
untouched.  Marts are renewed before the history shrinks, and the extracts come
last, so an erasure that broke off is completed by running it again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.instants import parse_instant
from ledgerflow.operators.snapshots import ACCOUNT_HEADER, EXTRACTS
from ledgerflow.operators.wide import STORED_PARTS
from ledgerflow.plans.bank import (DEFAULT_END, DEFAULT_PUBLISH_BASE, DEFAULT_START, HISTORY, HISTORY_SCHEMA, MART,
                                   MART_STORED_SCHEMA, build_history, publish_mart, read_mart, store_mart)
from ledgerflow.session import use_utc
from ledgerflow.sources.lake import Lake
from ledgerflow.sources.tables import read_table

TABLES = [table for table, _, _ in EXTRACTS.values()]
HOUR = 3_600_000_000  # microseconds
# The folder in which Spark stores rows without a partition value: here, those whose stamp can't be read.
NO_RUN = "__HIVE_DEFAULT_PARTITION__"


def store_extracts(spark: SparkSession, base_dir: str, lake: Lake) -> None:
    """Keep all rows of the four extracts in the lake, in folders by run instant."""
    for table in TABLES:
        rows = read_table(spark, base_dir, table)
        lake.replace_partitions(rows.withColumn("run", F.unix_micros(parse_instant("ts_created"))), f"extracts/{table}", ["run"])


def stored_extract(lake: Lake, table: str) -> DataFrame:
    """All rows of a stored extract, with ``run`` in microseconds."""
    return lake.read(f"extracts/{table}").withColumn("run", F.col("run").cast("long"))


def former_clients(lake: Lake) -> DataFrame:
    """Clients that no extract mentions at or after the latest run with wide rows; nobody if there is no such run."""
    latest = F.lit(lake.read(HISTORY, HISTORY_SCHEMA).agg(F.max("run")).first()[0]).cast("long")
    mentions = reduce(DataFrame.union, (stored_extract(lake, table).select("guid", "run") for table in TABLES))
    seen = mentions.where("guid is not null").groupBy("guid").agg(F.max("run").alias("last"))
    return seen.where(F.coalesce(F.col("last") < latest, latest.isNotNull())).select("guid")


def _marked(rows: DataFrame, clients: DataFrame) -> DataFrame:
    """The rows with ``erase``: whether they belong to one of the clients, which echoed header lines of account files never do."""
    known = rows.join(clients.withColumn("erase", F.lit(True)), "guid", "left")
    erase = F.coalesce("erase", F.lit(False))
    if "file_name" in rows.columns:
        erase = erase & ~reduce(Column.__and__, (F.col(column).eqNullSafe(text) for column, text in ACCOUNT_HEADER.items()))
    return known.select(*rows.columns, erase.alias("erase"))


def _kept(marked: DataFrame, runs: list[Row]) -> DataFrame:
    """The rows of these runs that stay."""
    found = F.col("run").isin([r.run for r in runs if r.run is not None])
    if any(r.run is None for r in runs):
        found = F.col("run").isNull() | found
    return marked.where(found & ~F.col("erase")).drop("erase")


def _delete(lake: Lake, name: str, marked: DataFrame, runs: list[Row], by: list[str]) -> None:
    """Write the folders of these runs again without the rows to erase."""
    kept = _kept(marked, runs)
    if any(r.kept_rows for r in runs):
        lake.replace_partitions(kept, name, by)
    nothing = lake.spark.createDataFrame([], kept.schema)
    for run in runs:
        if not run.kept_rows:
            lake.replace_partition(nothing, name, {part: NO_RUN if run[part] is None else run[part] for part in by})


def _renew_marts(lake: Lake, survivors: DataFrame, runs: list[Row], all_runs: list[int], base_name: str) -> None:
    """Compute, store and publish the marts of these runs again.

    A published table is named after its hour and shows the last run in it, so
    it is only renewed along with that run.
    """
    instants = {r.run: datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=r.run) for r in runs}
    store_mart(lake, survivors, min(instants.values()), max(instants.values()))
    nothing = lake.spark.createDataFrame([], MART_STORED_SCHEMA)
    for run in runs:
        if not run.kept_rows:
            lake.replace_partition(nothing, MART, {part: run[part] for part in STORED_PARTS})
    shown = {run // HOUR: run for run in sorted(all_runs)}
    lake.catalog_database()
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda at: publish_mart(lake, read_mart(lake, at, at), at, base_name),
                      [at for run, at in instants.items() if shown[run // HOUR] == run]))


def erase_clients(lake: Lake, clients: DataFrame, base_name: str = DEFAULT_PUBLISH_BASE) -> DataFrame:
    """Delete all rows of the clients (``guid``, exact text) and return how many rows each table and run lost and kept.

    Rows without guid and echoed header lines of account files belong to nobody
    and stay.  Erasing the same clients again deletes nothing.
    """
    clients = lake.replace(clients.select("guid").where("guid is not null").distinct(), "erasure/clients")
    marked = {table: _marked(stored_extract(lake, table), clients) for table in TABLES}
    history = _marked(lake.read(HISTORY, HISTORY_SCHEMA), clients)

    def counted(name: str, rows: DataFrame, by: list[str]) -> DataFrame:
        return rows.groupBy(F.lit(name).alias("table_name"), *by).agg(
            F.count_if("erase").alias("erased_rows"), F.count_if(~F.col("erase")).alias("kept_rows"))

    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                    (counted(table, rows, ["run"]) for table, rows in marked.items()), counted(HISTORY, history, STORED_PARTS))
    receipt = lake.replace(counts, "erasure/receipt")
    runs = receipt.collect()  # one row per table and run
    hit = {name: [r for r in runs if r.table_name == name and r.erased_rows] for name in (HISTORY, *TABLES)}
    if hit[HISTORY]:
        _renew_marts(lake, _kept(history, hit[HISTORY]), hit[HISTORY], [r.run for r in runs if r.table_name == HISTORY], base_name)
        _delete(lake, HISTORY, history, hit[HISTORY], STORED_PARTS)
    for table, rows in marked.items():
        if hit[table]:
            _delete(lake, f"extracts/{table}", rows, hit[table], ["run"])
    lake.replace(lake.spark.createDataFrame([], clients.schema), "erasure/clients")  # their names are not kept either
    return receipt.select("table_name", F.timestamp_micros("run").alias("run_instant"), "erased_rows", "kept_rows")


def former_client_erasure(spark: SparkSession, base_dir: str, guids: list[str] | None = None,
                          lake: Lake | str | None = None) -> DataFrame:
    """Erase the given clients, or all who left, and return the receipt; a new lake is filled from the sources first."""
    use_utc(spark)
    lk = lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)
    if not lk.exists(f"extracts/{TABLES[-1]}"):
        store_extracts(spark, base_dir, lk)
    if not lk.exists(HISTORY):
        build_history(spark, base_dir, lk)
    if not lk.exists(MART):
        store_mart(lk, lk.read(HISTORY, HISTORY_SCHEMA), DEFAULT_START, DEFAULT_END)
    clients = former_clients(lk) if guids is None else spark.createDataFrame([(g,) for g in guids], "guid string")
    return erase_clients(lk, clients)
