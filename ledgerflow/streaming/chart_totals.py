"""Keep chart day totals current while entries arrive in any order, weeks late or repeated.

Each micro-batch is stored under its chart days, in folders of its own, and the
days it touches are added up again from all stored entries.  A batch that is
processed again after a failure replaces its own folders and the same days, so
nothing is lost or counted twice.  No entry is ever too late, and no state
grows in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.session import use_utc
from ledgerflow.sources.lake import Lake
from ledgerflow.sources.tables import read_table, table_path

ENTRIES = "chart_entries"
TOTALS = "chart_day_totals"
ENTRIES_SCHEMA = "song_id long, song_duration long, added_at timestamp, chart_date date, batch long"
TOTALS_SCHEMA = "songs long, total_duration long, last_added timestamp, chart_date date"


def day_totals(entries: DataFrame) -> DataFrame:
    """Songs, their total duration and the latest arrival per chart day; each song counts once."""
    songs = entries.groupBy("chart_date", "song_id").agg(
        F.max("song_duration").alias("song_duration"), F.max("added_at").alias("added_at"))
    return songs.groupBy("chart_date").agg(
        F.count(F.lit(1)).alias("songs"), F.sum("song_duration").alias("total_duration"), F.max("added_at").alias("last_added"))


def add_entries(lake: Lake, batch: DataFrame, number: int) -> None:
    """Store a batch of entries and renew the totals of its chart days."""
    kept = batch.where("chart_date is not null").dropDuplicates(["chart_date", "song_id"])
    lake.replace_partitions(kept.select("song_id", "song_duration", "added_at", "chart_date", F.lit(number).alias("batch")),
                            ENTRIES, ["chart_date", "batch"])
    entries = lake.read(ENTRIES, StructType.fromDDL(ENTRIES_SCHEMA))
    days = entries.where(F.col("batch") == number).select("chart_date").distinct()  # calendar days
    lake.replace_partitions(day_totals(entries.join(F.broadcast(days), "chart_date", "left_semi")), TOTALS, ["chart_date"])


def refresh_chart_totals(lake: Lake, songs_dir: str, schema: StructType, max_files_per_trigger: int = 1000) -> DataFrame:
    """Process all entries that arrived since the last call; the totals of every chart day."""
    stream = (lake.spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(songs_dir))
    query = (stream.writeStream.option("checkpointLocation", lake.path(f"_checkpoints/{TOTALS}"))
             .foreachBatch(lambda batch, number: add_entries(lake, batch, number))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    columns = ["chart_date", "songs", "total_duration", "last_added"]
    if not lake.exists(TOTALS):
        return lake.spark.createDataFrame([], TOTALS_SCHEMA).select(*columns)
    return lake.read(TOTALS, StructType.fromDDL(TOTALS_SCHEMA)).select(*columns)


def chart_day_totals(spark: SparkSession, base_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Songs, total duration and latest arrival per chart day, kept from the songs read as a stream."""
    use_utc(spark)
    lk = lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)
    # As a pattern, the table's path matches a single file as well as a folder.
    return refresh_chart_totals(lk, table_path(base_dir, "songs").removesuffix("t") + "[t]", read_table(spark, base_dir, "songs").schema)
