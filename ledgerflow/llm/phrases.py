"""Phrase collocations: word sequences that occur together more often than apart.

Texts are encoded in chunks of one language, each with its own list of words.
Words that occur often enough get a number; a phrase can't be frequent if one of
its words is not.  Phrases are packed as word numbers and counted in counting
quotient filters (see ``quotient``), one per chunk and shard, and the filters
of each shard are merged.  Pairs of words come first.  Only where all its
pairs may be frequent is a longer phrase counted; a bitmap of fixed size tells,
which lets some others through but loses none.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.batches import TEXTS_PER_BATCH, rows_per_batch
from ledgerflow.llm.quotient import FILTER, Halves, filters, merged, permuted, restored
from ledgerflow.sources.lake import Lake

UNKNOWN = "und"
# Ends of pieces become line feeds and the other separator a space.
SEPARATORS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
LONGEST = 4
# Text that is encoded together, and phrase occurrences that one shard takes on average.
CHUNK_BYTES = 4 << 20
SHARD_WORDS = 1_000_000
# The bitmap of frequent pairs has 2 ** 26 bits (8 MB).
MARK_BITS = 26


def encoded(texts: list[bytes]) -> tuple[bytes, list[str], np.ndarray]:
    """Word numbers of all texts (0: end of a piece), the words numbered from 1, and how often each occurs."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[b"\n"], numbers[b""] = 0, 1
    tokens = b"\n".join(texts).lower().translate(SEPARATORS).replace(b"\n", b" \n ").split(b" ")
    ids = np.fromiter(map(numbers.__getitem__, tokens), np.uint32, len(tokens))
    ids = ids[ids != 1]
    ids[ids > 0] -= 1
    words = [word.decode("utf-8", "surrogatepass") for word in list(numbers)[2:]]
    return ids.tobytes(), words, np.bincount(ids, minlength=len(words) + 1)[1:]


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks of texts of one language, each under a random number."""
    def chunks() -> pd.DataFrame:
        rows = [(np.random.default_rng().integers(1 << 63), language, *encoded(texts)) for language, texts in waiting.items()]
        return pd.DataFrame(rows, columns=["chunk", "lang", "tokens", "words", "counts"])

    waiting: defaultdict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for language, text in zip(batch["lang"], batch["text"]):
            waiting[language].append(text.encode("utf-8", "surrogatepass"))
            size += len(waiting[language][-1])
            if size >= CHUNK_BYTES:
                yield chunks()
                waiting.clear()
                size = 0
    if waiting:
        yield chunks()


def pairs(ids: np.ndarray) -> Halves:
    """All pairs of neighbouring numbered words."""
    both = (ids[:-1] > 0) & (ids[1:] > 0)
    return ids[:-1][both], ids[1:][both]


def longer(ids: np.ndarray, bitmap: np.ndarray) -> Halves:
    """All phrases of three and four words whose pairs are marked in the bitmap, two words in each half."""
    if len(ids) < 3:
        return ids[:0], ids[:0]
    marks = permuted(ids[:-1], ids[1:], 32)[0] >> np.uint64(32 - MARK_BITS)
    marked = (ids[:-1] > 0) & (ids[1:] > 0) & ((bitmap[marks >> np.uint64(3)] >> (marks & np.uint64(7)).astype(np.uint8)) & 1 == 1)
    three = np.flatnonzero(marked[:-1] & marked[1:])
    four = three[:-1][np.diff(three) == 1]
    double = (ids[:-1] << np.uint64(32)) | ids[1:]
    return (np.concatenate([double[three], double[four]]),
            np.concatenate([ids[three + 2] << np.uint64(32), double[four + 2]]))


def _count(coded: DataFrame, phrases: Callable[[np.ndarray], Halves], bits: int, shard_bits: int, least: int) -> DataFrame:
    """``phrase, f, mark`` of all phrases that occur at least so often; marks are for the bitmap."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tokens in batch["tokens"]:
                found = filters(*phrases(np.frombuffer(tokens, np.uint32).astype(np.uint64)), bits, shard_bits)
                yield pd.DataFrame(found, columns=["shard", "runs", "remainders", "counts"])

    def merge(stored: pd.DataFrame) -> pd.DataFrame:
        left, right, counts = merged(stored, bits, shard_bits)
        often = counts >= least
        left, right = left[often], right[often]
        marks = (left >> np.uint64(bits - MARK_BITS)).astype(np.int64)
        halves = restored(left, right, bits)
        words = halves if bits == 32 else [part for half in halves for part in (half >> np.uint64(32), half & np.uint64(0xFFFFFFFF))]
        phrase = pd.Series(list(np.stack(words, axis=1).astype(np.int64)), dtype=object)
        return pd.DataFrame({"phrase": phrase, "f": counts[often], "mark": marks})

    counts = coded.mapInPandas(build, FILTER).groupBy("shard").applyInPandas(merge, "phrase array<long>, f long, mark long")
    return counts.withColumn("phrase", F.array_remove("phrase", 0))


def _bitmap(marks: DataFrame) -> np.ndarray:
    """One bit for each possible mark, set for those that occur: 8 MB however many they are."""
    place = F.col("mark") + 1  # Spark's bitmaps count from 1
    blocks = (marks.groupBy(F.bitmap_bucket_number(place).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    out = np.zeros((1 << MARK_BITS) // 8, dtype=np.uint8)
    for row in blocks.toLocalIterator():
        bits = np.frombuffer(bytes(row.bits), np.uint8)
        out[(row.block - 1) * len(bits):row.block * len(bits)] = bits
    return out


def _numbered(words: DataFrame, lake: Lake) -> DataFrame:
    """Number the rows from 1 without gaps, wherever they are stored."""
    placed = lake.replace(words.withColumn("place", F.monotonically_increasing_id()), "placed_words")
    part = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())  # one row per task that wrote words
    starts = np.cumsum([1, *(row["count"] for row in sizes)]).tolist()
    if starts[-1] > 1 << 32:
        raise ValueError(f"{starts[-1]} frequent words exceed the numbers of 32 bits")
    first = lake.spark.createDataFrame([(row.part, start) for row, start in zip(sizes, starts)], "part long, start long")
    return (placed.withColumn("part", part).join(F.broadcast(first), "part")
            .select("lang", "word", "f", (F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).alias("id")))


def collocations(docs: DataFrame, lake: Lake, least: int = 30, inside_percent: int = 80, limit: int = 2000,
                 language: str = "lang", text: str = "text") -> DataFrame:
    """The ``limit`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two to four words that occurs ``a >= least`` times is cut where
    its parts, which occur ``l`` and ``r`` times, hold together least; ``score`` is
    a million times ``2 * a / (l + r)``, rounded down.  Phrases that mostly occur inside
    a longer one are left out: where that one has at least ``inside_percent`` of their
    occurrences.  ``n`` counts all words of the language.  Only A-Z are lower-cased.
    Rows without language count as ``und``; null and empty texts have no words.
    """
    source = docs.select(F.coalesce(language, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).where("text != ''")
    with rows_per_batch(lake.spark, TEXTS_PER_BATCH):
        chunks = lake.replace(source.mapInPandas(_encode, "chunk long, lang string, tokens binary, words array<string>, counts array<long>"), "chunks")
    listed = (chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("nth", "w"))
              .select("chunk", "lang", "nth", F.col("w.words").alias("word"), F.col("w.counts").alias("count")))
    totals = lake.replace(listed.groupBy("lang").agg(F.sum("count").alias("n")), "totals")
    frequent = listed.groupBy("lang", "word").agg(F.sum("count").alias("f")).where(F.col("f") >= least)
    words = lake.replace(_numbered(frequent, lake), "words")

    @F.pandas_udf("binary")
    def renumbered(tokens: pd.Series, places: pd.Series, ids: pd.Series) -> pd.Series:
        out = []
        for own, at, new in zip(tokens, places, ids):
            own = np.frombuffer(own, np.uint32)
            table = np.zeros(max(int(own.max()), int(at.max()) + 1) + 1, dtype=np.uint32)
            table[at + 1] = new
            out.append(table[own].tobytes())
        return pd.Series(out, dtype=object)

    numbers = (listed.join(words, ["lang", "word"]).groupBy("chunk")
               .agg(F.collect_list(F.struct("nth", "id")).alias("known")).select("chunk", "known.nth", "known.id"))
    occurrences = totals.agg(F.sum("n")).first()[0] or 0
    shard_bits = max(0, math.ceil(math.log2(max(occurrences, 1) / SHARD_WORDS)))
    with rows_per_batch(lake.spark, 1):  # a row is a whole chunk
        coded = lake.replace(chunks.select("chunk", "tokens").join(numbers, "chunk")
                             .select(renumbered("tokens", "nth", "id").alias("tokens")), "coded")
        two = lake.replace(_count(coded, pairs, 32, shard_bits, least), "pairs")
        bitmap = _bitmap(two)
        more = lake.replace(_count(coded, lambda ids: longer(ids, bitmap), 64, shard_bits, least), "longer")

    candidates = two.select("phrase", "f").union(more.select("phrase", "f"))
    return _ranked(candidates, words, totals, inside_percent, limit)


def _ranked(candidates: DataFrame, words: DataFrame, totals: DataFrame, inside_percent: int, limit: int) -> DataFrame:
    """Score the candidates by their weakest cut, drop parts of longer ones and rank the rest."""
    size = F.size("phrase")

    def part(start: Column | int, length: Column | int) -> Column:
        return F.slice("phrase", start, length)

    known = candidates.union(words.select(F.array("id"), "f"))
    cuts = (candidates.select("phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("phrase", "a", "k", part(1, F.col("k")).alias("head"), part(F.col("k") + 1, size).alias("tail")))
    cuts = (cuts.join(known.toDF("head", "l"), "head").join(known.toDF("tail", "r"), "tail")
            .withColumn("score", F.expr("cast(2000000 as decimal(38, 0)) * a div (l + r)")))
    scored = (cuts.groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("phrase", "a", "cut.score", "cut.l", "cut.r"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("phrase", start, length))))
    around = (candidates.where(size > 2).select(F.explode(inner).alias("phrase"), "f")
              .groupBy("phrase").agg(F.max("f").alias("around")))
    kept = (scored.join(around, "phrase", "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a")))
            .withColumn("id", F.get("phrase", F.lit(0))).join(words.select("id", "lang"), "id"))

    # Words are looked up only for phrases that may be among the first.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = kept.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= limit).drop("rank", "id")
    spelt = (first.select("*", F.posexplode("phrase").alias("nth", "id")).join(words.select("id", "word"), "id")
             .groupBy("lang", "phrase", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("nth", "word"))).alias("found"))
             .withColumn("phrase", F.array_join(F.col("found.word"), " ")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelt.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= limit).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
