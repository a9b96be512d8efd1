"""Arrow batches that suit texts, and names for columns in between."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TEXTS_PER_BATCH = 500


def in_text_batches(docs: DataFrame) -> DataFrame:
    """Make the session hand texts to Python in small batches, and return the documents.

    Spark's default of 10,000 rows is meant for numbers; as many long texts, held
    several times over by each Python worker, would crowd an executor's memory.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return docs


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Let the jobs that run inside hand so many rows at a time to Python."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def unused_name(rows: DataFrame, name: str) -> str:
    """A column name that the rows don't have yet."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name
