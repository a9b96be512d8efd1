"""Relational database sources and sinks over JDBC.

Connection details are always passed in by the caller; nothing is hard-coded
and no SQL text is spliced together from names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    """Where and how to reach a database."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Split:
    """A numeric column and its bounds, for reading a table with parallel connections."""

    column: str
    lower: int
    upper: int
    partitions: int


def jdbc_scan(spark: SparkSession, conn: Connection, table: str,
              split: Split | None = None) -> DataFrame:
    """Read a whole database table, in parallel ranges when a split column is given."""
    if split is None:
        return spark.read.jdbc(conn.url, table, properties=dict(conn.properties))
    return spark.read.jdbc(conn.url, table, column=split.column, lowerBound=split.lower,
                           upperBound=split.upper, numPartitions=split.partitions,
                           properties=dict(conn.properties))


def jdbc_overwrite(df: DataFrame, conn: Connection, table: str, writers: int = 8) -> None:
    """Replace a database table with the rows, writing through ``writers`` connections.

    The rows are shuffled to ``writers`` partitions rather than coalesced, so
    the work before the write keeps its own parallelism.
    """
    df.repartition(writers).write.jdbc(conn.url, table, mode="overwrite", properties=dict(conn.properties))
