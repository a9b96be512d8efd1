"""Keep the balance mart current by streaming the wide history.

Each micro-batch only tells which run hours received rows.  Those hours'
marts are recomputed from the whole stored history (a run may arrive in
several pieces, and shares cannot be added up), and their mart partitions
are replaced.  Reprocessing a batch after a failure rewrites the same
partitions with the same rows, so the result is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.operators.marts import MART_COLUMNS, band_shares
from ledgerflow.operators.wide import STORED_PARTS
from ledgerflow.plans.bank import (HISTORY, HISTORY_SCHEMA, MART, MART_SCHEMA, MART_STORED_SCHEMA, build_history,
                                   clear_marts_without_history, with_run)
from ledgerflow.session import use_utc
from ledgerflow.sources.lake import Lake


def refresh_touched_marts(lake: Lake, batch: DataFrame, schema: StructType) -> None:
    """Recompute and replace the marts of the run hours present in ``batch``.

    The touched hours number at most the files of the batch, which the
    stream bounds, so they are broadcast; the semi join on partition columns
    lets dynamic partition pruning read only those hours of history.
    """
    touched = batch.select(*STORED_PARTS).distinct()
    history = lake.read(HISTORY, schema).join(F.broadcast(touched), STORED_PARTS, "left_semi")
    marts = with_run(band_shares(history))
    lake.replace_partitions(marts.select(*MART_COLUMNS, "run"), MART, STORED_PARTS)


def refresh_marts_stream(spark: SparkSession, lake: Lake, schema: StructType = HISTORY_SCHEMA,
                         max_files_per_trigger: int = 1000) -> None:
    """Process all history files that arrived since the last run, then stop.

    A run whose history was emptied sends no rows; its mart is emptied afterwards.
    """
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(lake.path(HISTORY)))
    query = (stream.writeStream
             .option("checkpointLocation", lake.path("_checkpoints/mart_refresh"))
             .foreachBatch(lambda batch, _epoch: refresh_touched_marts(lake, batch, schema))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    clear_marts_without_history(lake)


def mart_incremental(spark: SparkSession, base_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Balance marts of every stored run, kept current from the streamed wide history.

    Without an existing history in the lake, the history of all stored runs
    is written first.
    """
    use_utc(spark)
    lk = lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)
    if not lk.exists(HISTORY):
        build_history(spark, base_dir, lk)
    refresh_marts_stream(spark, lk)
    if not lk.exists(MART):
        return spark.createDataFrame([], MART_SCHEMA)
    return lk.read(MART, MART_STORED_SCHEMA).select(*MART_COLUMNS)
