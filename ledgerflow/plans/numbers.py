"""Number-array jobs over ``array_text``: positional parse, k-th from the end, statistics.

The array is one ``;``-separated text stored in chunks; positions follow the
text, not the values' order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.sequences import delimited_values, numbered_values, value_from_end, value_stats
from ledgerflow.sources.tables import read_table

# Position counted from the end that the k-th-from-end report returns by default.
DEFAULT_K = 11


def _blocks(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "array_text").select("chunk_no", "chunk")


def sequence_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value of the array with its 1-based position in text order."""
    return numbered_values(_chunks(spark, base_dir), blocks=_blocks(spark))


def kth_from_end(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The value at position ``n - k + 1``; no row when ``k`` is outside ``1..n``."""
    return value_from_end(_chunks(spark, base_dir), k, blocks=_blocks(spark))


def array_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum and exact sum of squares of all array values."""
    return value_stats(delimited_values(_chunks(spark, base_dir), blocks=_blocks(spark)))
