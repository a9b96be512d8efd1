"""Watch the bank extracts as they arrive and report each one that a scheduled run lacks.

Every micro-batch stores which extracts it brought for which runs, and from all of
these the gaps follow.  What changes is added to an event log: an extract is
reported missing once, and the report is withdrawn if it arrives after all.  Both
are stored under the batch's number, so a batch that is processed again after a
failure replaces its own entries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.instants import parse_instant
from ledgerflow.operators.snapshots import EXTRACTS, prepare_extract
from ledgerflow.session import use_utc
from ledgerflow.sources.lake import Lake
from ledgerflow.sources.tables import read_table, table_path

ARRIVALS = "extract_arrivals"
EVENTS = "extract_alerts"
ARRIVALS_SCHEMA = "run_instant timestamp, table_name string, batch long"
EVENTS_SCHEMA = "run_instant timestamp, table_name string, missing boolean, batch long"
# Runs are scheduled at every even UTC hour.
HOURS_BETWEEN_RUNS = 2


def _stored(lake: Lake, name: str, schema: str) -> DataFrame:
    empty = lake.spark.createDataFrame([], schema)
    return lake.read(name, empty.schema) if lake.exists(name) else empty


def missing_extracts(arrivals: DataFrame) -> DataFrame:
    """``run_instant, table_name`` of the extracts that scheduled runs lack, but for the last run, which is still open."""
    span = arrivals.agg(F.min("run_instant").alias("first"), F.max("run_instant").alias("last")).where("first < last")
    step = F.make_dt_interval(hours=F.lit(HOURS_BETWEEN_RUNS))
    due = (span.select(F.explode(F.sequence("first", F.col("last") - step, step)).alias("run_instant"))
           .select("run_instant", F.explode(F.array(*(F.lit(table) for table, _, _ in EXTRACTS.values()))).alias("table_name")))
    return due.join(arrivals, ["run_instant", "table_name"], "left_anti")


def open_alerts(lake: Lake, before: int | None = None) -> DataFrame:
    """The extracts reported missing and not withdrawn, by events of all batches or those before one."""
    events = _stored(lake, EVENTS, EVENTS_SCHEMA)
    if before is not None:
        events = events.where(F.col("batch") < before)
    last = events.groupBy("run_instant", "table_name").agg(F.max_by("missing", "batch").alias("missing"))
    return last.where("missing").select("run_instant", "table_name")


def note_arrivals(lake: Lake, batch: DataFrame, number: int) -> None:
    """Store the extracts that a batch brought and the alerts that it raises or withdraws."""
    scheduled = F.unix_micros("run_instant") % (HOURS_BETWEEN_RUNS * 3_600_000_000) == 0
    lake.replace_partition(batch.where(scheduled).distinct(), ARRIVALS, {"batch": number})
    gaps = missing_extracts(_stored(lake, ARRIVALS, ARRIVALS_SCHEMA).where(F.col("batch") <= number))
    known = open_alerts(lake, number)
    events = (gaps.subtract(known).withColumn("missing", F.lit(True))
              .union(known.subtract(gaps).withColumn("missing", F.lit(False))))
    lake.replace_partition(events, EVENTS, {"batch": number})


def watch_extracts(lake: Lake, streams: dict[str, DataFrame]) -> DataFrame:
    """Process all rows that arrived since the last call; the alerts that are open now.

    ``streams`` maps the names of the extracts to their rows, read as streams.
    """
    stamped = [prepare_extract(name, rows).select(parse_instant("ts_created").alias("run_instant"), F.lit(EXTRACTS[name][0]).alias("table_name"))
               for name, rows in streams.items()]
    query = (reduce(DataFrame.union, stamped).writeStream.option("checkpointLocation", lake.path(f"_checkpoints/{EVENTS}"))
             .foreachBatch(lambda batch, number: note_arrivals(lake, batch, number))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return open_alerts(lake)


def missing_extract_alerts(spark: SparkSession, base_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Extracts that scheduled runs lack, found while the four extracts are read as streams."""
    use_utc(spark)
    # As a pattern, a table's path matches a single file as well as a folder.
    streams = {name: spark.readStream.schema(read_table(spark, base_dir, table).schema)
               .parquet(table_path(base_dir, table).removesuffix("t") + "[t]") for name, (table, _, _) in EXTRACTS.items()}
    return watch_extracts(lake if isinstance(lake, Lake) else Lake.for_session(spark, lake), streams)
