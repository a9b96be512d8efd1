"""Benchmark passages in training texts, found by spaced seeds.

A seed hashes some words of a short window and ignores the others, at places
fixed by a mask, so that a substituted word spoils only some of the seeds around
it.  Seeds that a document shares with a benchmark item fix how the two texts
lie side by side.  There their words are compared one by one: a word counts as
copied where at least four of the five words around it agree.  Items too short for
that are looked up whole.  All work is done by SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.sources.lake import Lake

# 1: the word is hashed, 0: it may differ.
MASKS = ("1101011", "1110111")
WINDOW = max(map(len, MASKS))
# Items are hashed at every word, documents at every third: any run of nine common words meets a hashed window.
STEP = 3
SEARCHED_WORDS = WINDOW + STEP - 1
# Items of fewer words are ordinary phrases.
SHORTEST_ITEM = 5
# A document holds an item if it has this share of its words, or so many of them in a row.
LEAST_SHARE = 0.5
LEAST_RUN = 13


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(texts: DataFrame, key: str, text: str, step: int) -> DataFrame:
    """``key, place, seed``: the words under each mask, hashed, at every ``step``-th word of every text."""
    def at(place: Column) -> Column:
        return F.array(*(F.xxhash64(F.lit(number), *(F.get("hashed", place + i) for i, bit in enumerate(mask) if bit == "1"))
                         for number, mask in enumerate(MASKS)))

    hashed = F.transform(words_of(F.col(text)), lambda w: F.xxhash64(w))
    places = F.sequence(F.lit(0), F.size("hashed") - WINDOW, F.lit(step))
    return (texts.select(F.col(key).alias("key"), hashed.alias("hashed")).where(F.size("hashed") >= WINDOW)
            .select("key", F.posexplode(F.flatten(F.transform(places, at))).alias("nth", "seed"))
            .select("key", (F.floor(F.col("nth") / len(MASKS)) * step).cast("int").alias("place"), "seed"))


def whole_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``key, item`` for every document that holds a short item word by word.

    ``docs`` has ``key, text``, ``items`` has ``item, expected``, the item's words.
    """
    short = items.where(F.size("expected").between(SHORTEST_ITEM, SEARCHED_WORDS - 1))
    sizes = sorted(row[0] for row in short.select(F.size("expected")).distinct().collect())  # a handful of lengths
    if not sizes:
        return docs.join(short, F.lit(False)).select("key", "item")
    known, _ = broadcast_if_small(short.select("item", F.xxhash64("expected").alias("whole"), "expected"))

    def stretches(size: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
        return F.transform(places, lambda at: F.slice("words", at, size))

    held = docs.select("key", words_of(F.col("text")).alias("words")).select("key", F.explode(F.array_distinct(F.flatten(F.array(*map(stretches, sizes))))).alias("stretch"))
    return (held.join(known, F.xxhash64("stretch") == F.col("whole")).where(F.col("stretch") == F.col("expected")).select("key", "item"))


def contaminated(docs: DataFrame, benchmark: DataFrame, lake: Lake, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document that holds benchmark items: ``doc_id, items, share``.

    ``items`` lists the ids of all items of which the document holds at least half
    the words in place or ``LEAST_RUN`` of them in a row; ``share`` is the largest part held.
    Null and empty texts hold none, and items under ``SHORTEST_ITEM`` words aren't held by any.
    """
    items = benchmark.where(F.col(item_id).isNotNull()).select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    tests, _ = broadcast_if_small(seeds(items, "item", "text", 1).select("seed", F.col("key").alias("item"), F.col("place").alias("start")))
    hits = (seeds(docs, doc_id, text, STEP).join(tests, "seed")
            .select("key", "item", (F.col("place") - F.col("start")).alias("shift")).distinct())
    hits, _ = broadcast_if_small(lake.replace(hits, "hits"))
    item_words = items.select("item", words_of(F.col("text")).alias("expected"))

    sources = docs.select(F.col(doc_id).alias("key"), F.col(text).alias("text"))
    pairs = (sources.join(hits, "key").join(item_words, "item")
             .withColumn("words", words_of(F.col("text"))))
    equal = F.transform("expected", lambda w, i: F.coalesce(
        (i + F.col("shift") >= 0) & (F.get("words", i + F.col("shift")) == w), F.lit(False)).cast("int"))
    near = lambda i: F.slice("equal", F.greatest(F.least(i - 1, F.size("equal") - 4), F.lit(1)), 5)
    around = F.transform("equal", lambda same, i: F.when(
        (same == 1) & (F.aggregate(near(i), F.lit(0), lambda n, e: n + e) >= 4), i))
    run = F.array_max(F.transform(F.split(F.array_join("equal", ""), "0"), F.char_length))
    copied = (pairs.select("key", "item", F.size("expected").alias("length"), equal.alias("equal"))
              .select("key", "item", "length", run.alias("run"), F.explode(F.array_compact(around)).alias("word"))
              .groupBy("key", "item", "length").agg(F.count_distinct("word").alias("copied"), F.max("run").alias("run")))
    held = (copied.withColumn("share", F.col("copied") / F.col("length"))
            .where((F.col("share") >= LEAST_SHARE) | (F.col("run") >= LEAST_RUN)).select("key", "item", "share"))
    return (held.union(whole_items(sources, item_words).select("key", "item", F.lit(1.0)))
            .groupBy(F.col("key").alias(doc_id)).agg(F.sort_array(F.collect_set("item")).alias("items"), F.max("share").alias("share")))
