"""Byte-level BPE encoding and decoding with a public vocabulary of ranked pieces.

A text is split into words by the vocabulary's pattern.  Within a word, the
neighbouring pieces of lowest rank are merged again and again, starting from
single bytes.  Each distinct word is merged once per worker while it stays in a
bounded cache; texts are encoded where they lie, without a shuffle.  Decoding
concatenates the ids' pieces.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.batches import in_text_batches

SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
CACHED_WORDS = 1 << 18
LONG_WORD = 64


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file: one base-64 piece and its rank, which is its token id, per line."""
    lines = spark.read.text(path).collect()  # a vocabulary, some 50,000 lines
    return {base64.b64decode(piece): int(rank) for piece, rank in (row.value.split() for row in lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one word: its bytes merged by lowest rank, leftmost first."""
    if word in ranks:
        return (ranks[word],)
    if len(word) > LONG_WORD:
        return _merge_long_word(word, ranks)
    none = len(ranks)
    pieces = [word[i:i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i:i + 2], none) for i in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) != none:
        at = pairs.index(lowest)
        pieces[at] = one = pieces[at] + pieces.pop(at + 1)
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(pieces[at - 1] + one, none)
        if at < len(pairs):
            pairs[at] = ranks.get(one + pieces[at + 1], none)
    return tuple([ranks[piece] for piece in pieces])


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The same merges with a heap of pairs, so that a word of a million bytes takes seconds, not days."""
    end = {i: i + 1 for i in range(len(word))}  # start of each piece to its end
    before = {i: i - 1 for i in range(1, len(word))}

    def pair(start: int) -> tuple[int, int, int] | None:
        stop = end.get(end[start])
        rank = stop and ranks.get(word[start:stop])
        return None if rank is None else (rank, start, stop)

    heap = [p for i in range(len(word)) if (p := pair(i))]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        if start not in end or end.get(end[start]) != stop:
            continue  # one of its pieces has been merged meanwhile
        del end[end[start]]
        end[start] = stop
        if stop in end:
            before[stop] = start
        for changed in ([before[start]] if start else []) + [start]:
            if p := pair(changed):
                heappush(heap, p)
    return tuple(ranks[word[start:stop]] for start, stop in sorted(end.items()))


@cache
def _encoder(ranks: tuple[tuple[bytes, int], ...]) -> Callable[[str], tuple[int, ...]]:
    """One word cache per vocabulary and worker process, kept from task to task."""
    known = dict(ranks)
    return lru_cache(CACHED_WORDS)(lambda word: merge_word(word.encode(), known))


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of the text (null: none), as an array; special tokens are ordinary text."""
    entries = tuple(ranks.items())

    def ids(texts: pd.Series) -> pd.Series:
        words, merged = regex.compile(SPLIT_PATTERN), _encoder(entries)
        return texts.map(lambda t: [i for word in words.findall(t or "") for i in merged(word)])
    return F.pandas_udf(ids, "array<int>")(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that the ids stand for."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    table = F.split(F.lit(",".join(pieces)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def tokenized(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``ids`` to every row; a column of that name is replaced."""
    return in_text_batches(docs).withColumn("ids", encode(F.col(text), ranks))
