"""Secrets in texts: fixed patterns, and random-looking strings told apart by Markov models.

Three patterns find assigned credentials, access keys and long hexadecimal
strings.  Beyond them, every long run of key characters is scored by two
character Markov models, one of random strings and one of ordinary words: the
log-likelihood ratio of its character pairs says which of them wrote it.  All
work is done by SQL expressions; spans are counted in code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import unused_name

# Kind, pattern, and least length of group 2 (0: none).  Kinds are listed in their order at equal starts.
# A greedy run of at least n characters is the same as a run whose length is checked afterwards.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0),
    ("hex", r"[0-9a-f]{24,}", 0),
)
RANDOM = "random"
KINDS = (*(kind for kind, _, _ in PATTERNS), RANDOM)
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
STATES = len(ALPHABET) + 1  # 0 stands for every other character
# Texts that the model of ordinary words is trained on, and the mean ratio of a random string's pairs.
SAMPLE_TEXTS = 2000
LEAST_RATIO = 2.5
LAST = (1 << 31) - 1
MASK = "[SECRET]"
NO_SPANS = "cast(array() as array<struct<start:int,rank:int,end:int,kind:string,found:string>>)"
# Random by their look, yet no secrets: numbers and rules without letters, and identifiers of this standard form.
HARMLESS = r"\A([^A-Za-z]*|(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}))\z"


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column], nothing: int) -> Column:
    """What ``combine`` (a sum, or the greatest or smallest value) makes of all numbers up to each one.

    A fold copies its array at every step, so the numbers are taken in blocks, about
    as many as a block is long, and what comes before a block is combined with it afterwards.
    """
    none = F.slice(F.array(F.lit(nothing)), 2, 1)

    def fold(numbers: Column) -> Column:
        return F.aggregate(numbers, none, lambda done, value: F.concat(done, F.array(
            combine(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(nothing)), value))))

    def blocks(numbers: Column) -> Column:
        return given(F.ceil(F.sqrt(F.size(numbers))).cast("int"), lambda length: F.transform(
            F.sequence(F.lit(1), F.size(numbers), length), lambda at: fold(F.slice(numbers, at, length))))

    def joined(done: Column) -> Column:
        carried = F.concat(F.array(F.lit(nothing)), fold(F.transform(done, lambda block: F.element_at(block, -1))))
        return F.flatten(F.zip_with(done, F.slice(carried, 1, F.size(done)), lambda block, carry: F.transform(
            block, lambda value: combine(value, carry))))

    return given(values, lambda numbers: F.when(F.size(numbers) > 0, given(blocks(numbers), joined)).otherwise(none))


def _sum(a: Column, b: Column) -> Column:
    return a + b


def _spans(text: Column, kind: str, pattern: str, value_length: int = 0) -> Column:
    """Spans of all leftmost, non-overlapping matches, as ``start, rank, end, kind, found``.

    The texts between matches and the matches themselves give the positions.
    """
    def placed(found: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, pattern, -1), 1, F.size(found)), F.char_length)
        ends = running(F.zip_with(gaps, found, lambda gap, match: gap + F.char_length(match)), _sum, 0)
        return F.zip_with(ends, found, lambda end, match: F.struct(
            (end - F.char_length(match)).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
            F.lit(kind).alias("kind"), match.alias("found")))

    spans = given(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    if value_length:
        spans = F.filter(spans, lambda s: F.char_length(F.regexp_extract(s["found"], pattern, 2)) >= value_length)
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.expr(NO_SPANS))


def _states(text: Column) -> Column:
    """The number of each character in the alphabet."""
    return F.transform(F.split(text, ""), lambda c: F.when(c == "", 0).otherwise(F.position(c, F.lit(ALPHABET))))


def _pairs(text: Column) -> Column:
    """The numbers of all pairs of neighbouring characters."""
    states = _states(text)
    return F.zip_with(F.slice(states, 1, F.greatest(F.size(states) - 1, F.lit(0))), F.slice(states, 2, F.size(states)),
                      lambda a, b: a * STATES + b)


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, random against ordinary.

    ``samples`` has ``value string, random boolean``.  A pair's chance leans on
    how common its second character is, so that unseen pairs stay possible;
    without samples all ratios are 0.
    """
    counts = (samples.dropna().select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
              .groupBy("random", "pair").count().collect())  # at most two numbers for each pair
    seen = np.zeros((2, STATES, STATES))
    for row in counts:
        seen[int(row["random"]), row["pair"] // STATES, row["pair"] % STATES] = row["count"]
    common = seen.sum(axis=1, keepdims=True) + 1
    common /= common.sum(axis=2, keepdims=True)
    chance = (seen + STATES * common) / (seen.sum(axis=2, keepdims=True) + STATES)
    return np.log(chance[1] / chance[0]).ravel().tolist()


def labelled_strings(docs: DataFrame, text: str = "text", size: int = SAMPLE_TEXTS) -> DataFrame:
    """Training samples: words of up to ``size`` distinct texts, names made of them, and as many random strings.

    Such names are what people call files and fields: words with dates, numbers and
    versions between them.  The random strings are digests of the same texts, written in
    hexadecimal and in base 64.
    """
    texts = docs.select(F.col(text).alias("text")).where("text is not null").withColumn("key", F.xxhash64("text"))
    keys = texts.select("key").distinct().orderBy("key").limit(size)
    chosen = texts.join(F.broadcast(keys), "key").groupBy("key").agg(F.min("text").alias("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    listed = chosen.select(F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z_-]{4,}"), F.lit(0))).alias("words"), "key")
    words = listed.select(F.explode("words"), F.lit(False))
    year, month, day = F.pmod("key", F.lit(60)) + 1970, F.lpad((F.pmod("key", F.lit(12)) + 1).cast("string"), 2, "0"), F.lpad((F.pmod("key", F.lit(28)) + 1).cast("string"), 2, "0")
    some = lambda nth: F.lower(F.get("words", F.pmod(F.col("key") + nth, F.size("words"))))
    names = listed.where(F.size("words") > 0).select(F.explode(F.array(
        F.concat_ws("_", some(1), some(2), year, some(3), F.concat(F.lit("v"), F.pmod("key", F.lit(9))), some(4)),
        F.concat_ws("/", some(5), year, month, day, some(6)), F.concat_ws("-", year, month, day, some(7), F.pmod("key", F.lit(1000))),
        F.concat(F.initcap(some(8)), F.initcap(some(9)), F.pmod("key", F.lit(100))))), F.lit(False))
    noise = chosen.select(F.explode(F.array(digest, F.base64(F.unhex(digest)), F.base64(F.unhex(F.sha2(digest, 512))))), F.lit(True))
    return words.union(names).union(noise).toDF("value", "random")


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans in every text, ordered by start and kind; a column of that name is replaced.

    A random-looking string that overlaps a pattern's span is not reported
    again.  Null and empty texts have no spans.
    """
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    whole, every = unused_name(docs, "text"), unused_name(docs, "spans")

    def ratio(found: Column) -> Column:
        pairs = _pairs(found)
        return F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / F.size(pairs)

    # In order, a span overlaps a pattern's own if one before it ends later than it starts, or one after it starts before it ends.
    is_base = lambda s: s["kind"] != RANDOM
    before = running(F.transform(every, lambda s: F.when(is_base(s), s["end"]).otherwise(0)), F.greatest, 0)
    after = F.reverse(running(F.reverse(F.transform(every, lambda s: F.when(is_base(s), s["start"]).otherwise(LAST))), F.least, LAST))
    free = F.zip_with(before, after, lambda end, start: F.struct(end.alias("end"), start.alias("start")))
    checked = F.zip_with(every, free, lambda s, around: F.when(is_base(s) | (
        (around["end"] <= s["start"]) & (around["start"] >= s["end"]) & ~F.rlike(s["found"], F.lit(HARMLESS)) & (ratio(s["found"]) >= LEAST_RATIO)), s))
    spans = F.array_sort(F.concat(*(_spans(F.col(whole), *pattern) for pattern in PATTERNS), _spans(F.col(whole), RANDOM, CANDIDATE)))
    return (docs.withColumn(whole, F.coalesce(text, F.lit(""))).withColumn(every, spans)
            .withColumn("secrets", F.when(F.size(every) > 0, F.array_compact(checked)).otherwise(F.col(every))).drop(whole, every))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every stretch covered by spans replaced by ``[SECRET]``."""
    def pieces(characters: Column, reached: Column) -> Column:
        part = lambda start, length: F.array_join(F.slice(characters, start + 1, length), "")
        kept = F.zip_with(spans, F.slice(F.concat(F.array(F.lit(0)), reached), 1, F.size(spans)), lambda span, at: F.when(
            (span["start"] >= at) & (span["end"] > span["start"]), F.concat(part(at, span["start"] - at), F.lit(MASK))).otherwise(""))
        return F.concat(F.array_join(kept, ""), part(F.element_at(reached, -1), F.char_length(text)))

    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest, 0)
    return F.when(F.size(spans) > 0, given(F.split(text, ""), lambda characters: given(
        ends, lambda reached: pieces(characters, reached)))).otherwise(text)
