"""Shuffled shards of equal row counts by a two-pass external shuffle.

The first pass scatters the rows into buckets that fit a task's memory, by a
seeded hash of their id and text.  The second puts each bucket into a random order with
a Fisher-Yates shuffle and writes it.  Bucket after bucket, the rows then form
one random sequence, which is cut into shards whose row counts differ by one at
most.  Bucket, order and place depend on the seed, the ids and the texts alone,
so a task that runs again writes the same rows.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import unused_name
from ledgerflow.sources.lake import Lake

BUCKET_BYTES = 64 << 20


def text_bytes(text: str = "text"):
    """UTF-8 bytes of the text; null has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def fisher_yates(count: int, rng: np.random.Generator) -> np.ndarray:
    """A random order of ``count`` places, each swapped with one not yet passed."""
    order = np.arange(count)
    swaps = rng.integers(np.arange(count), count) if count else order
    for place, other in enumerate(swaps.tolist()):
        order[place], order[other] = order[other], order[place]
    return order


def shuffled_shards(docs: DataFrame, lake: Lake, shards: int, seed: int = 0, doc_id: str = "doc_id",
                    text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows to the lake in random order and return them with ``shard`` and ``slot``.

    Shards are numbered from 0 and their slots have no gaps.  Rows with a null
    id or text are rows like any other; columns named ``shard`` or ``slot`` are
    replaced.  Rows that repeat both id and text share a bucket.  An empty table
    gives an empty one.
    """
    rows = docs.drop("shard", "slot")
    size = rows.agg(F.sum(text_bytes(text) + 64)).first()[0] or 0
    buckets = -(-size // bucket_bytes) or 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(buckets))
    bucket_column = unused_name(rows, "_bucket")
    counts = dict(rows.groupBy(bucket.alias("bucket")).count().collect())  # one number per 64 MB of text
    starts = [0, *accumulate(counts.get(b, 0) for b in range(buckets))]
    each, larger = divmod(starts[-1], shards)

    def shuffle(key: tuple, table: pa.Table) -> pa.Table:
        number = key[0].as_py()
        table = table.sort_by([(doc_id, "ascending"), (text, "ascending")])
        table = table.take(fisher_yates(len(table), np.random.default_rng([seed, number])))
        place = starts[number] + np.arange(len(table))
        # The first shards hold one row more than the others.
        wide = larger * (each + 1)
        shard = np.where(place < wide, place // (each + 1), larger + (place - wide) // max(each, 1))
        slot = place - shard * each - np.minimum(shard, larger)
        return (table.drop_columns(bucket_column).append_column("shard", pa.array(shard, pa.int32()))
                .append_column("slot", pa.array(slot, pa.int64())))

    schema = rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    scattered = rows.withColumn(bucket_column, bucket).groupBy(bucket_column).applyInArrow(shuffle, schema)
    return lake.replace(scattered, "shards")
