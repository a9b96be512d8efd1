"""Pairs of texts that are nearly spelt the same, found without comparing all with all.

Two texts within ``MOST_EDITS`` single-character edits become equal when as many
characters at most are deleted from each.  Short texts therefore meet at their
shortened forms.  Long ones have too many of these, but if such a text is cut in
one piece more than there are edits, one piece stands unchanged in the other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_EDITS = 2
# Longest text, in characters, that is looked up by its shortened forms.
SHORT = 48


def shortened(text: str) -> set[str]:
    """The text without up to ``MOST_EDITS`` of its characters."""
    places = range(len(text))
    return {"".join(c for i, c in enumerate(text) if i not in gone)
            for size in range(min(MOST_EDITS, len(text)) + 1) for gone in combinations(places, size)}


def pieces(length: int) -> Iterator[tuple[int, int, int]]:
    """Number, start and end of the pieces that a text of this length is cut in."""
    count = MOST_EDITS + 1
    return ((i, i * length // count, (i + 1) * length // count) for i in range(count))


def listed_keys(text: str) -> set[str]:
    """Keys under which a text is found."""
    if len(text) <= SHORT:
        return {f"s{form}" for form in shortened(text)}
    return {f"p{len(text)} {i} {text[start:end]}" for i, start, end in pieces(len(text))}


def searched_keys(text: str) -> set[str]:
    """Keys of which a text shares at least one with every listed text near it."""
    keys = {f"s{form}" for form in shortened(text)} if len(text) <= SHORT + MOST_EDITS else set()
    for length in range(max(len(text) - MOST_EDITS, SHORT + 1), len(text) + MOST_EDITS + 1):
        for i, start, end in pieces(length):
            keys |= {f"p{length} {i} {text[at:at + end - start]}" for at in range(max(start - MOST_EDITS, 0), start + MOST_EDITS + 1)}
    return keys


def nearest_texts(searched: DataFrame, listed: DataFrame) -> DataFrame:
    """``text, listed, distance``: for each searched text the listed ones nearest to it, if near enough.

    Both frames have one string column of distinct texts without NULLs.  Equal
    distances give several rows.  A text has about a hundred keys, of which Spark's
    size estimate knows nothing, so they are joined by shuffle and never broadcast.
    """
    def keyed(texts: DataFrame, name: str, keys_of) -> DataFrame:
        make = F.pandas_udf(lambda values: values.map(lambda text: list(keys_of(text))), "array<string>")
        named = texts.toDF(name)
        return named.select(name, F.explode(make(name)).alias("key")).select(name, F.xxhash64("key").alias("key"))

    pairs = keyed(searched, "text", searched_keys).join(keyed(listed, "listed", listed_keys).hint("merge"), "key")
    near = (pairs.select("text", "listed").distinct()
            .withColumn("distance", F.levenshtein("text", "listed", MOST_EDITS)).where("distance >= 0"))
    nearest = F.min("distance").over(Window.partitionBy("text"))
    return near.withColumn("nearest", nearest).where("distance = nearest").drop("nearest")
