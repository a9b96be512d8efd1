"""Bank snapshot jobs: landing, wide history, balance marts, publishing and reports.

A scheduled run lands four extracts stamped with the run instant, joins them
on ``guid`` into wide rows, replaces the run's partition of the
hour-partitioned wide history, derives the balance mart for the run, stores
it in the hour-partitioned mart and publishes it as a table named after the
run's UTC hour.  Backfill and the streaming refresh recompute marts from the
stored history, never from current sources.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from ledgerflow.functions.bands import contiguous_band, gap_band
from ledgerflow.functions.instants import (instant_literal, instant_micros, stamp_prefilter, table_suffix,
                                            utc_partition_values)
from ledgerflow.operators.marts import (MART_COLUMNS, approx_amount_quantiles as _quantiles,
                                        approx_distinct_clients as _distinct_clients,
                                        band_shares, client_band_shares)
from ledgerflow.operators.quality import audit_tables, run_completeness, snapshot_quality
from ledgerflow.operators.snapshots import (EXTRACTS, all_run_rows, landed_account_lines,
                                            prepare_extract, run_rows)
from ledgerflow.operators.wide import JOIN_KEYS, PART_COLUMNS, STORED_PARTS, inner_join_all, wide_rows
from ledgerflow.session import use_utc
from ledgerflow.sources.files import csv_scan_raw
from ledgerflow.sources.jdbc import Connection, Split, jdbc_scan
from ledgerflow.sources.lake import Lake
from ledgerflow.sources.tables import read_table, register_source_tables

# The first scheduled run of the snapshot series; jobs for one run default to it.
DEFAULT_RUN = "2026-03-02T06:00:00+00:00"
# The whole span of stored runs, for backfill.
DEFAULT_START = "2026-03-02T06:00:00+00:00"
DEFAULT_END = "2026-03-03T04:00:00+00:00"
# Quantiles reviewed when choosing band edges.
DEFAULT_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
DEFAULT_PUBLISH_BASE = "datamart"

HISTORY = "wide_history"
MART = "balance_mart"
MART_SCHEMA = StructType([StructField("year", IntegerType()), StructField("month", IntegerType()),
                          StructField("day", IntegerType()), StructField("hour", IntegerType()),
                          StructField("category", StringType()), StructField("weight", DoubleType()),
                          StructField("mans_weight", DoubleType())])
# As stored: data columns first, then the partition columns.
STORED_PARTS_SCHEMA = StructType(MART_SCHEMA.fields[:4] + [StructField("run", LongType())])
MART_STORED_SCHEMA = StructType(MART_SCHEMA.fields[4:] + STORED_PARTS_SCHEMA.fields)
HISTORY_SCHEMA = StructType([
    StructField("guid", StringType()), StructField("card_id", LongType()), StructField("amount", DecimalType(14, 2)),
    StructField("gender", StringType()), StructField("age", IntegerType()), StructField("province", StringType()),
    StructField("zip", StringType()), StructField("account", StringType()), StructField("ts_created", TimestampType()),
    *STORED_PARTS_SCHEMA.fields])
SEGMENT_COLUMNS = ["guid", "card_id", "amount", "gender", "age", "province", "zip"]
# Source tables of all jobs, as audited by default, plus one name that is never created.
AUDIT_TABLES = ["person", "card", "person_adress", "account", "songs", "artists", "people",
                "hr_data", "prose_lines", "array_text", "missing_table"]

LakeLike = Lake | str | None


def _lake(spark: SparkSession, lake: LakeLike) -> Lake:
    if isinstance(lake, Lake):
        return lake
    return Lake.for_session(spark, lake)


def _extract(spark: SparkSession, base_dir: str, name: str) -> tuple[DataFrame, list[str]]:
    table, columns, _ = EXTRACTS[name]
    return prepare_extract(name, read_table(spark, base_dir, table)), columns


def staged_run(spark: SparkSession, base_dir: str, name: str, run: str | datetime) -> DataFrame:
    """One run's rows of an extract, stamped with the run instant (a plan; nothing is written)."""
    source, columns = _extract(spark, base_dir, name)
    return run_rows(source, run, columns)


def staged_all_runs(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Rows of every run of an extract, stamped with their parsed instants (a plan)."""
    source, columns = _extract(spark, base_dir, name)
    return all_run_rows(source, columns)


def _raw_sources(spark: SparkSession, base_dir: str, run: str | datetime | None = None) -> list[DataFrame]:
    """The source tables in join order, or their rows of a run's days, for finding hot customers by ``guid``.

    Rows of other runs only make the search find more; the stamps are parsed once, by the join itself.
    """
    tables = [read_table(spark, base_dir, EXTRACTS[n][0]) for n in ("card", "person", "address", "account")]
    return tables if run is None else [t.where(stamp_prefilter("ts_created", run)) for t in tables]


def run_wide(spark: SparkSession, base_dir: str, run: str | datetime) -> DataFrame:
    """A run's wide rows computed from the extracts (a plan; nothing is written)."""
    s = {n: staged_run(spark, base_dir, n, run) for n in ("card", "person", "address", "account")}
    return wide_rows(s["card"], s["person"], s["address"], s["account"],
                     sketch_frames=_raw_sources(spark, base_dir, run))


def all_runs_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows of every run in one join on ``(guid, run instant)`` (a plan).

    Hot customers are looked for in the raw sources' ``guid`` column, so the
    stamps are parsed once, by the join itself.
    """
    s = {n: staged_all_runs(spark, base_dir, n) for n in ("card", "person", "address", "account")}
    return wide_rows(s["card"], s["person"], s["address"], s["account"],
                     sketch_frames=_raw_sources(spark, base_dir))


# --- landing -----------------------------------------------------------------

def land_extract(spark: SparkSession, base_dir: str, name: str, run: str | datetime,
                 lake: Lake) -> DataFrame:
    """Write one run's extract as staging table ``staging/<name>``, replacing it; read it back."""
    return lake.replace(staged_run(spark, base_dir, name, run), f"staging/{name}")


def land_run(spark: SparkSession, base_dir: str, run: str | datetime, lake: Lake,
             names: tuple[str, ...] = ("person", "card", "address", "account")) -> dict[str, DataFrame]:
    """Land the extracts of a run; the independent writes are submitted as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {n: pool.submit(land_extract, spark, base_dir, n, run, lake) for n in names}
        return {n: f.result() for n, f in futures.items()}


def ingest_person_snapshot(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                           lake: LakeLike = None) -> DataFrame:
    """Land one run's person extract: ``guid, gender, age, ts_created``."""
    use_utc(spark)
    return land_extract(spark, base_dir, "person", run, _lake(spark, lake))


def ingest_card_snapshot(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                         lake: LakeLike = None) -> DataFrame:
    """Land one run's card extract: ``guid, card_id, amount, ts_created``."""
    use_utc(spark)
    return land_extract(spark, base_dir, "card", run, _lake(spark, lake))


def ingest_address_snapshot(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                            lake: LakeLike = None) -> DataFrame:
    """Land one run's address extract: ``guid, province, zip, ts_created``."""
    use_utc(spark)
    return land_extract(spark, base_dir, "address", run, _lake(spark, lake))


def ingest_account_csv(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                       lake: LakeLike = None) -> DataFrame:
    """Land one run's account CSV lines, ignoring non-CSV files and echoed headers."""
    use_utc(spark)
    return land_extract(spark, base_dir, "account", run, _lake(spark, lake))


def land_account_csv_dir(spark: SparkSession, landing_dir: str, run: str | datetime,
                         lake: Lake, glob: str = "*.csv") -> DataFrame:
    """Land a folder of account CSV files as the run's account staging table.

    Only files matching ``glob`` are read (stale ``.csv.bak`` copies are not),
    every value stays text, echoed header lines are dropped, and the rows
    are stamped with the run instant.
    """
    lines = csv_scan_raw(spark, landing_dir, ["guid", "account"], glob=glob)
    landed = landed_account_lines(lines).select("guid", "account", instant_literal(run).alias("ts_created"))
    return lake.replace(landed, "staging/account")


def ingest_jdbc(spark: SparkSession, conn: Connection, table: str, name: str,
                run: str | datetime, lake: Lake, split: Split | None = None) -> DataFrame:
    """Copy a database table to staging table ``staging/<name>``, stamped with the run instant."""
    rows = jdbc_scan(spark, conn, table, split)
    return lake.replace(rows.withColumn("ts_created", instant_literal(run)), f"staging/{name}")


# --- wide history --------------------------------------------------------------

def run_folder(run: str | datetime) -> dict[str, int]:
    """Partition values of a run's own folder: its UTC hour and, below it, its instant."""
    return utc_partition_values(run) | {"run": instant_micros(run)}


def with_run(rows: DataFrame) -> DataFrame:
    """Add ``run``, the partition value that keeps runs of one hour apart."""
    return rows.withColumn("run", F.unix_micros("ts_created"))


def _history_run(lake: Lake, run: str | datetime, schema) -> DataFrame:
    if not lake.exists(HISTORY):
        return lake.spark.createDataFrame([], schema)
    parts = run_folder(run)
    h = lake.read(HISTORY, schema)
    cond = F.col("ts_created") == instant_literal(run)
    for column, value in parts.items():
        cond = cond & (F.col(column) == value)
    return h.where(cond).select(*schema.fieldNames())


def extend_history(lake: Lake, staged: dict[str, DataFrame], run: str | datetime) -> DataFrame:
    """Replace the run's partition of the wide history with the join of its staged extracts.

    Only the run's own folder is rewritten, so a rerun replaces exactly the
    run's rows, even when the run now has none or another ran in the same hour.
    """
    wide = wide_rows(staged["card"], staged["person"], staged["address"], staged["account"])
    lake.replace_partition(wide, HISTORY, run_folder(run))
    return _history_run(lake, run, wide.schema)


def wide_history(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                 lake: LakeLike = None) -> DataFrame:
    """Land a run and add its wide rows to the hour-partitioned history; return them."""
    use_utc(spark)
    lk = _lake(spark, lake)
    return extend_history(lk, land_run(spark, base_dir, run, lk), run)


def build_history(spark: SparkSession, base_dir: str, lake: Lake) -> None:
    """Write the wide history of every stored run in one job (one join for all runs)."""
    lake.replace_partitions(with_run(all_runs_wide(spark, base_dir)), HISTORY, STORED_PARTS)


# --- marts ---------------------------------------------------------------------

def _hour_key(parts: dict[str, int] | None = None) -> F.Column:
    if parts is None:
        return F.col("year") * 1000000 + F.col("month") * 10000 + F.col("day") * 100 + F.col("hour")
    return F.lit(parts["year"] * 1000000 + parts["month"] * 10000 + parts["day"] * 100 + parts["hour"])


def _in_range(first: str | datetime, last: str | datetime) -> F.Column:
    """Partition filter for the runs from ``first`` to ``last``, both included."""
    hours = _hour_key().between(_hour_key(utc_partition_values(first)), _hour_key(utc_partition_values(last)))
    return hours & F.col("run").between(instant_micros(first), instant_micros(last))


def read_mart(lake: Lake, first: str | datetime, last: str | datetime) -> DataFrame:
    if not lake.exists(MART):
        return lake.spark.createDataFrame([], MART_SCHEMA)
    return lake.read(MART, MART_STORED_SCHEMA).where(_in_range(first, last)).select(*MART_COLUMNS)


def clear_marts_without_history(lake: Lake, in_range: F.Column | None = None) -> None:
    """Empty the stored marts of runs that have no rows in the wide history (any more)."""
    if not lake.exists(MART):
        return
    chosen = F.lit(True) if in_range is None else in_range
    stored, alive = (lake.read(name, schema).where(chosen).select(*STORED_PARTS).distinct()
                     for name, schema in ((MART, MART_STORED_SCHEMA), (HISTORY, HISTORY_SCHEMA)))
    nothing = lake.spark.createDataFrame([], MART_STORED_SCHEMA)
    for gone in stored.subtract(alive).collect():  # a few runs: one every two hours
        lake.replace_partition(nothing, MART, gone.asDict())


def store_mart(lake: Lake, wide: DataFrame, first: str | datetime,
               last: str | datetime | None = None) -> DataFrame:
    """Compute marts of the wide rows, replace their hour partitions, read the range back.

    For one run (``last`` not given) exactly that run's partition is
    replaced, also with no rows; for a range, the partitions of the runs found.
    """
    mart = with_run(band_shares(wide)).select(*MART_COLUMNS, "run")
    if last is None:
        lake.replace_partition(mart, MART, run_folder(first))
    else:
        lake.replace_partitions(mart, MART, STORED_PARTS)
    return read_mart(lake, first, last or first)


def balance_mart(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                 lake: LakeLike = None) -> DataFrame:
    """Share of a run's wide rows per balance band, and per band the flagged share.

    The run is landed and its history partition replaced first; the mart is
    computed from that partition and stored partitioned by run hour.
    """
    use_utc(spark)
    lk = _lake(spark, lake)
    history = extend_history(lk, land_run(spark, base_dir, run, lk), run)
    return store_mart(lk, history, run)


def publish_mart(lake: Lake, mart: DataFrame, run: str | datetime,
                 base_name: str = DEFAULT_PUBLISH_BASE) -> DataFrame:
    """Publish a run's mart without date parts as table ``<base>_YYYYMMDD_UTCHH``."""
    name = f"{base_name}_{table_suffix(run)}"
    published = lake.publish(mart.select("category", "weight", "mans_weight"), name)
    return published.select(F.lit(name).alias("table_name"), "category", "weight", "mans_weight")


def run_schedule(spark: SparkSession, base_dir: str, run: str | datetime, lake: Lake,
                 base_name: str = DEFAULT_PUBLISH_BASE) -> tuple[DataFrame, DataFrame]:
    """One scheduled run end to end; returns the stored mart rows and the published rows.

    Every write replaces only what belongs to the run, so running it twice
    leaves every table as after one run.
    """
    history = extend_history(lake, land_run(spark, base_dir, run, lake), run)
    mart = store_mart(lake, history, run)
    return mart, publish_mart(lake, mart, run, base_name)


def mart_publish(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                 base_name: str = DEFAULT_PUBLISH_BASE, lake: LakeLike = None) -> DataFrame:
    """Publish a run's balance mart to a table named after its UTC hour; rows read back."""
    use_utc(spark)
    return run_schedule(spark, base_dir, run, _lake(spark, lake), base_name)[1]


def scheduled_mart_run(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                       base_name: str = DEFAULT_PUBLISH_BASE, lake: LakeLike = None) -> DataFrame:
    """Land, extend history, compute, store and publish the mart of one run; mart rows."""
    use_utc(spark)
    return run_schedule(spark, base_dir, run, _lake(spark, lake), base_name)[0]


def backfill_marts(lake: Lake, start: str | datetime, end: str | datetime,
                   history_schema: StructType = HISTORY_SCHEMA) -> DataFrame:
    """Marts of every run stored in history between two instants, inclusive.

    Partition filters prune the history to the range; marts of runs in range that
    have no history are emptied, and all others outside it stay as they are.
    """
    if not lake.exists(HISTORY):
        return read_mart(lake, start, end)
    clear_marts_without_history(lake, _in_range(start, end))
    return store_mart(lake, lake.read(HISTORY, history_schema).where(_in_range(start, end)), start, end)


def mart_backfill(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END, lake: LakeLike = None) -> DataFrame:
    """Balance marts for every stored run in a time range, computed from the wide history."""
    use_utc(spark)
    lk = _lake(spark, lake)
    if not lk.exists(HISTORY):
        build_history(spark, base_dir, lk)
    return backfill_marts(lk, start, end)


def segment_predicate() -> F.Column:
    """Older Quebec women with large balances; text compared exactly, NULL drops the row."""
    return ((F.col("gender") == "Female") & (F.col("age") > 50) & (F.col("amount") > 3000)
            & (F.col("province") == "QC") & F.col("zip").startswith("8"))


def customer_segment(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                     lake: LakeLike = None) -> DataFrame:
    """Land person, card and address of a run, write their wide table and the segment.

    Both tables are replaced; the segment is returned as read back.
    """
    use_utc(spark)
    lk = _lake(spark, lake)
    staged = land_run(spark, base_dir, run, lk, ("person", "card", "address"))
    wide = inner_join_all([staged["person"], staged["card"], staged["address"]], JOIN_KEYS)
    wide = lk.replace(wide.select(*SEGMENT_COLUMNS, "ts_created"), "customer_wide")
    return lk.replace(wide.where(segment_predicate()).select(*SEGMENT_COLUMNS), "customer_segment")


def contiguous_balance_bands(spark: SparkSession, base_dir: str,
                             run: str = DEFAULT_RUN) -> DataFrame:
    """Balance mart of a run with gap-free bands and NULL balances apart as ``unknown``."""
    use_utc(spark)
    return band_shares(run_wide(spark, base_dir, run), contiguous_band).select(*MART_COLUMNS)


def client_balance_mart(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Balance mart of a run counted in clients, a client's balance summing its distinct cards."""
    use_utc(spark)
    return (client_band_shares(run_wide(spark, base_dir, run), gap_band)
            .select(*PART_COLUMNS, "category", "clients", "weight", "mans_weight"))


def approx_amount_quantiles(spark: SparkSession, base_dir: str,
                            quantiles: list[float] | None = None) -> DataFrame:
    """Approximate balance quantiles per run over the wide rows of every run."""
    use_utc(spark)
    return _quantiles(all_runs_wide(spark, base_dir), quantiles or DEFAULT_QUANTILES)


def approx_distinct_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct clients and exact wide rows per run and balance band."""
    use_utc(spark)
    return _distinct_clients(all_runs_wide(spark, base_dir))


# --- reports -------------------------------------------------------------------

def snapshot_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract and stamp text: rows, repeats, distinct customers and unmatched customers."""
    use_utc(spark)
    extracts = {t: read_table(spark, base_dir, t)
                for t in ("person", "card", "person_adress", "account")}
    return snapshot_quality(extracts)


def batch_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every stamped instant: rows in each extract and in the wide join.

    Account rows count only from landed ``*.csv`` lines without echoed
    headers, though any account row's stamp names an instant.
    """
    use_utc(spark)
    raw = {name: read_table(spark, base_dir, EXTRACTS[name][0])
           for name in ("person", "card", "address", "account")}
    landed = (F.col("file_name").endswith(".csv")
              & ~(F.col("guid").eqNullSafe("guid") & F.col("account").eqNullSafe("account")))
    return run_completeness(raw, {"account": landed})


def table_audit(spark: SparkSession, base_dir: str, names: list[str] | None = None,
                lake: LakeLike = None) -> DataFrame:
    """Whether each named table exists in the catalog and how many rows it holds.

    The source tables are exposed in the lake's catalog database; each
    existing table's count is also written as one text line under
    ``audit_counts/table_name=<name>``, replacing earlier results.
    """
    use_utc(spark)
    lk = _lake(spark, lake)
    db = lk.catalog_database()
    register_source_tables(spark, base_dir, [t for t in AUDIT_TABLES if t != "missing_table"], db)
    report = lk.replace(audit_tables(spark, names or AUDIT_TABLES, db), "audit")
    existing = report.where("table_exists")
    (existing.select("table_name", F.col("row_count").cast("string").alias("value"))
     .write.mode("overwrite").partitionBy("table_name").text(lk.path("audit_counts")))
    return report
