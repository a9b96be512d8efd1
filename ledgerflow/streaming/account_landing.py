"""Land account CSV lines continuously into the stamped account staging history.

Files are picked up as they arrive in the landing folder; the checkpoint and
the file sink's commit log make every file land exactly once, also across a
stop and restart.  Lines are appended to a history partitioned by the UTC
hour of their run stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.functions.instants import parse_instant, utc_parts
from ledgerflow.operators.snapshots import landed_account_lines
from ledgerflow.operators.wide import PART_COLUMNS
from ledgerflow.session import use_utc
from ledgerflow.sources.lake import Lake
from ledgerflow.sources.tables import read_table, table_path

ACCOUNT_HISTORY = "account_history"
LANDED_COLUMNS = ["guid", "account", "file_name", "ts_created"]


def stamped_account_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with the stamp parsed to an instant and its UTC hour parts."""
    kept = landed_account_lines(lines).select("guid", "account", "file_name",
                                              parse_instant("ts_created").alias("ts_created"))
    parts = utc_parts("ts_created")
    return kept.select(*LANDED_COLUMNS, *[parts[p].alias(p) for p in PART_COLUMNS])


def land_account_stream(spark: SparkSession, landing_dir: str, schema: StructType, lake: Lake,
                        file_glob: str = "*", max_files_per_trigger: int = 1000,
                        source_format: str = "parquet") -> DataFrame:
    """Run the landing stream over everything available now; return the history read back."""
    lines = (spark.readStream.format(source_format).schema(schema)
             .option("pathGlobFilter", file_glob)
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .load(landing_dir))
    out = stamped_account_lines(lines)
    query = (out.writeStream.format("parquet")
             .option("checkpointLocation", lake.path(f"_checkpoints/{ACCOUNT_HISTORY}"))
             .partitionBy(*PART_COLUMNS)
             .trigger(availableNow=True)
             .start(lake.path(ACCOUNT_HISTORY)))
    query.awaitTermination()
    return spark.read.schema(out.schema).parquet(lake.path(ACCOUNT_HISTORY)).select(*LANDED_COLUMNS)


def account_landing_stream(spark: SparkSession, base_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Land the account lines as a stream, from one file or a folder of part files; the landed rows."""
    use_utc(spark)
    lk = lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)
    schema = read_table(spark, base_dir, "account").schema
    # As a pattern, the table's path matches a single file as well as a folder.
    return land_account_stream(spark, table_path(base_dir, "account").removesuffix("t") + "[t]", schema, lk)
