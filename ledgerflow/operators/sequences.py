"""Positional values of a delimited number array stored as text chunks.

The array is the chunks concatenated in chunk order, and a chunk may cut a
number anywhere.  Nothing is concatenated whole: each chunk is split on its
own, the pieces that straddle chunk borders are stitched per border, and
positions come from a distributed prefix sum of per-chunk counts.

Ordered scans work on blocks of equal spans of the order column, found by
arithmetic, so that every part of a plan puts a row into the same block; each
block scans its own rows, and only one summary row per block crosses blocks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LAST = 9223372036854775807  # order key of the field after the last separator
# Leading or trailing blanks of a field: spaces, tabs and line breaks.
_EDGE_BLANKS = r"^\s+|\s+$"


def in_blocks(df: DataFrame, order_col: str, blocks: int) -> DataFrame:
    """Add ``_block``, from 0 to ``blocks - 1``, rising with the integer ``order_col``."""
    low, high = df.agg(F.min(order_col), F.max(order_col)).first()
    width = 1 if low is None else (high - low) // blocks + 1
    return df.withColumn("_block", F.floor((F.col(order_col) - F.lit(low or 0)) / F.lit(width)).cast("int"))


def exclusive_sum(df: DataFrame, order_col: str, value_col: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value_col`` over all rows before this one in ``order_col`` order.

    Rows need a ``_block`` column rising with ``order_col``.
    """
    d = df
    before = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in_block", F.coalesce(F.sum(value_col).over(before), F.lit(0)))
    totals = d.groupBy("_block").agg(F.sum(value_col).alias("_total"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    keep = [c for c in df.columns if c != "_block"]
    return (d.join(F.broadcast(offsets), "_block")
            .select(*keep, (F.col("_offset") + F.col("_in_block")).alias(out)))


def next_marked(df: DataFrame, order_col: str, mark_col: str, out: str) -> DataFrame:
    """Add ``out``: the smallest ``order_col`` after this row among rows where ``mark_col`` holds.

    Rows need a ``_block`` column rising with ``order_col``.
    """
    d = df
    marked = F.when(F.col(mark_col), F.col(order_col))
    after = Window.partitionBy("_block").orderBy(order_col).rowsBetween(1, Window.unboundedFollowing)
    d = d.withColumn("_in_block", F.min(marked).over(after))
    firsts = d.groupBy("_block").agg(F.min(marked).alias("_first"))
    later = Window.orderBy("_block").rowsBetween(1, Window.unboundedFollowing)
    nexts = firsts.select("_block", F.min("_first").over(later).alias("_later"))
    return (d.join(F.broadcast(nexts), "_block")
            .select(*df.columns, F.coalesce("_in_block", "_later").alias(out)))


def _strip(c):
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def _chunk_parts(chunks: DataFrame, order_col: str, text_col: str, sep: str, *kept: str) -> DataFrame:
    parts = F.split(F.col(text_col), re.escape(sep), -1)
    return chunks.select(F.col(order_col).alias("n"), *kept, parts.alias("parts"))


def _interior(parts):
    """Stripped, non-empty fields lying wholly inside one chunk (between two of its separators)."""
    inner = F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))
    return F.filter(F.transform(inner, _strip), lambda f: f != "")


def _border_fields(chunks: DataFrame, order_col: str, text_col: str, sep: str,
                   blocks: int) -> DataFrame:
    """Fields that cross or touch chunk borders, keyed by the chunk where they end.

    Only small per-chunk facts move here: whether a chunk has a separator,
    and its first and last pieces.  A field is the last piece of the chunk
    where it starts, whole chunks without a separator, and the first piece of
    the chunk where it ends.  Returns ``n`` (ending chunk, or the largest key
    for the field after the last separator), ``_block``, the stripped
    ``field`` and ``inner`` (how many fields lie wholly inside chunk ``n``).
    """
    parts = _chunk_parts(in_blocks(chunks, order_col, blocks), order_col, text_col, sep, "_block")
    facts = parts.select("n", "_block", (F.size("parts") > 1).alias("has_sep"),
                         F.col("parts")[0].alias("head"), F.element_at("parts", -1).alias("tail"),
                         F.size(_interior(F.col("parts"))).alias("inner"))
    facts = next_marked(facts, "n", "has_sep", "next")
    heads = facts.where("has_sep").select(F.col("n").alias("key"), F.col("n").alias("ord"),
                                          F.col("head").alias("piece"))
    tails = facts.select(F.coalesce("next", F.lit(_LAST)).alias("key"), F.col("n").alias("ord"),
                         F.col("tail").alias("piece"))
    stitched = (heads.unionByName(tails).groupBy("key")
                .agg(F.array_sort(F.collect_list(F.struct("ord", "piece"))).alias("ps"))
                .select(F.col("key").alias("n"),
                        _strip(F.array_join(F.transform("ps", lambda p: p["piece"]), "")).alias("field")))
    ending = facts.where("has_sep").select("n", "_block", "inner")
    last = stitched.where(F.col("n") == _LAST).select(
        "n", F.lit(blocks).alias("_block"), F.lit(0).alias("inner"), "field")
    return ending.join(stitched, "n", "inner").select("n", "_block", "inner", "field").unionByName(last)


def delimited_values(chunks: DataFrame, order_col: str = "chunk_no", text_col: str = "chunk",
                     sep: str = ";", blocks: int = 8) -> DataFrame:
    """Every value of the array as a ``value`` column, without positions.

    Fields inside a chunk are taken where the chunk is read; only border
    fields are stitched.
    """
    inner = (_chunk_parts(chunks, order_col, text_col, sep)
             .select(F.explode(_interior(F.col("parts"))).alias("f")))
    border = _border_fields(chunks, order_col, text_col, sep, blocks).where(F.col("field") != "")
    return (inner.unionByName(border.select(F.col("field").alias("f")))
            .select(F.col("f").cast("bigint").alias("value")))


def _counted(chunks: DataFrame, order_col: str, text_col: str, sep: str, blocks: int) -> DataFrame:
    """The border fields with ``k``, the number of non-empty fields that end in the chunk."""
    has_border = (F.col("field") != "").cast("long")
    return (_border_fields(chunks, order_col, text_col, sep, blocks)
            .withColumn("k", F.col("inner").cast("long") + has_border))


def _all_fields():
    """The non-empty fields that end in a chunk, in text order."""
    return F.concat(F.filter(F.array("field"), lambda f: f != ""), _interior(F.col("parts")))


def value_from_end(chunks: DataFrame, k: int, order_col: str = "chunk_no", text_col: str = "chunk",
                   sep: str = ";", blocks: int = 8) -> DataFrame:
    """``pos, value`` of the ``k``-th value counted from the end; no row when there is none.

    Fields are counted per chunk, from both ends, and only the chunk that holds
    the value is split into fields again.
    """
    counted = _counted(chunks, order_col, text_col, sep, blocks)
    forward = exclusive_sum(counted, "n", "k", "offset")
    backward = exclusive_sum(forward.join(counted.select("n", (-F.col("_block")).alias("_block")), "n")
                             .withColumn("back", -F.col("n")), "back", "k", "after")
    holder = backward.where((F.col("after") < k) & (F.col("after") + F.col("k") >= k))
    found = holder.join(_chunk_parts(chunks, order_col, text_col, sep), "n", "left")
    index = F.col("k") - (F.lit(k) - F.col("after"))
    fields = F.coalesce(_all_fields(), F.array("field"))
    return found.select((F.col("offset") + index + 1).cast("bigint").alias("pos"),
                        F.get(fields, index.cast("int")).cast("bigint").alias("value"))


def numbered_values(chunks: DataFrame, order_col: str = "chunk_no", text_col: str = "chunk",
                    sep: str = ";", blocks: int = 8) -> DataFrame:
    """Every value with ``pos``, its 1-based position in text order.

    Positions come from an exclusive prefix sum of per-chunk field counts,
    computed on one small row per chunk; the chunk text itself is shuffled
    once, to meet its offset.
    """
    counted = exclusive_sum(_counted(chunks, order_col, text_col, sep, blocks), "n", "k", "offset")
    offsets = counted.select("n", "offset", "field")
    payload = _chunk_parts(chunks, order_col, text_col, sep).where(F.size("parts") > 1)
    fields = _all_fields()
    inside = (payload.join(offsets, "n", "inner")
              .select("offset", F.posexplode(fields).alias("i", "f")))
    tail = offsets.where((F.col("n") == _LAST) & (F.col("field") != "")).select(
        "offset", F.lit(0).alias("i"), F.col("field").alias("f"))
    return (inside.unionByName(tail)
            .select((F.col("offset") + F.col("i") + 1).cast("bigint").alias("pos"),
                    F.col("f").cast("bigint").alias("value")))


def file_values(spark, path: str, sep: str = ";") -> DataFrame:
    """Positional values of a ``sep``-separated number array stored in text files.

    Records are read with ``sep`` as the record separator, so each record is
    one field and a record crossing a split border is read whole by one
    split.  A field's place is (file, split start, order within the split);
    positions come from an exclusive prefix sum of per-split counts, and a
    window within each split, which holds at most one split's fields.
    Files are taken in path order.
    """
    raw = (spark.read.option("lineSep", sep).text(path)
           .select(F.struct(F.col("_metadata.file_path").alias("file"),
                            F.col("_metadata.file_block_start").alias("start")).alias("split"),
                   F.monotonically_increasing_id().alias("seq"),
                   _strip(F.col("value")).alias("f"))
           .where(F.col("f") != ""))
    per_split = raw.groupBy("split").agg(F.count(F.lit(1)).alias("k"))
    # One small row per split: a single block of them suffices.
    offsets = exclusive_sum(per_split.withColumn("_block", F.lit(0)), "split", "k", "offset").select("split", "offset")
    in_split = F.row_number().over(Window.partitionBy("split").orderBy("seq"))
    return (raw.join(offsets, "split")
            .select((F.col("offset") + in_split).cast("bigint").alias("pos"),
                    F.col("f").cast("bigint").alias("value")))


def value_stats(values: DataFrame) -> DataFrame:
    """Count, sum and exact sum of squares (``decimal(38,0)``) of the ``value`` column."""
    wide = F.col("value").cast("decimal(38,0)")
    return values.agg(F.count("value").alias("n"), F.sum("value").alias("total"),
                      F.sum(wide * wide).cast("decimal(38,0)").alias("sum_squares"))
