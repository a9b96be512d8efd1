"""Ranked lexical search over posting lists with range-maximum tables.

Documents are searched in blocks.  In a block every query term has a posting
list in document order, and a sparse table over it gives the highest impact within
any range of the list at once.  The sum of a query's highest impacts in an
interval of documents bounds the score of each of them, so intervals are taken
best first: the document with the highest single impact is scored, and it splits
the interval in two.  Intervals that can't reach the best scores so far are never
opened, also those of later blocks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.batches import in_text_batches
from ledgerflow.sources.lake import Lake

# Bytes in terms: letters and digits, A-Z in lower case, and all beyond ASCII.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Postings of a block, and documents of an interval that are scored together instead of splitting it.
BLOCK_POSTINGS = 500_000
FEW_DOCUMENTS = 32
# Queries searched in one pass over the documents, and the most terms they may have in all, if it is more than one.
QUERIES = 2000
QUERY_TERMS = 500_000
# Weight of a document's length in its scores, in percent, and the damping of repeated terms.
LENGTH_PERCENT = 75
DAMPING = 8
RANKED = "item long, doc_id long, score long"

Query = tuple[np.ndarray, np.ndarray]


def terms(text: str | None) -> list[bytes]:
    """All terms of a text, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


class Block:
    """Posting lists of some documents: for each term and document holding it, its impact but for the term's weight."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, owners: np.ndarray, words: np.ndarray, documents: int, occurrences: int):
        """``owners`` and ``words`` name the document and term of every occurrence."""
        order = np.argsort(ids, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.ids = ids[order]
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths[order] * documents // occurrences
        self.keys, often = np.unique(words * len(ids) + place[owners], return_counts=True)
        self.documents = self.keys % len(ids)
        self.impacts = 1_000_000_000 * often // (1000 * often + DAMPING * length[self.documents])
        longest = int(np.bincount(self.keys // len(ids)).max(initial=1))
        self.highest = [np.arange(len(self.keys), dtype=np.int32)]  # places of the maxima of 1, 2, 4, ... postings
        for level in range(longest.bit_length() - 1):
            one, other = self.highest[-1][:-1 << level], self.highest[-1][1 << level:]
            self.highest.append(np.where(self.impacts[one] >= self.impacts[other], one, other))

    def _maxima(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places of the highest impacts in ranges of postings, none of them empty."""
        levels = np.frexp(ends - starts)[1] - 1
        one = np.array([self.highest[level][start] for level, start in zip(levels.tolist(), starts.tolist())])
        other = np.array([self.highest[level][end - (1 << level)] for level, end in zip(levels.tolist(), ends.tolist())])
        return np.where(self.impacts[one] >= self.impacts[other], one, other)

    def search(self, query: Query, best: list[tuple[int, int]], limit: int) -> None:
        """Put the block's documents into ``best``, a heap of the highest scores and their negated ids."""
        words, weights = query
        waiting: list[tuple] = []

        def enter(score: int, document: int) -> None:
            found = (score, -int(self.ids[document]))
            if score > 0 and len(best) < limit:
                heapq.heappush(best, found)
            elif score > 0 and found > best[0]:
                heapq.heapreplace(best, found)

        def add(first: int, end: int, words: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
            some = starts < ends
            if not some.any():
                return
            words, weights, starts, ends = words[some], weights[some], starts[some], ends[some]
            maxima = self._maxima(starts, ends)
            highest = weights * self.impacts[maxima]
            split = int(self.documents[maxima[highest.argmax()]])
            bound = int(highest.sum())
            if len(best) < limit or (bound, -int(self.ids[first])) > best[0]:
                heapq.heappush(waiting, (-bound, int(self.ids[first]), first, end, split, words, weights, starts, ends))

        count = len(self.ids)
        add(0, count, words, weights, np.searchsorted(self.keys, words * count), np.searchsorted(self.keys, (words + 1) * count))
        while waiting:
            bound, smallest, first, end, split, words, weights, starts, ends = heapq.heappop(waiting)
            if len(best) == limit and (-bound, -smallest) <= best[0]:
                return  # no other interval reaches further
            if end - first <= FEW_DOCUMENTS:
                sizes = ends - starts
                places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
                scores = np.zeros(end - first, dtype=np.int64)
                np.add.at(scores, self.documents[places] - first, np.repeat(weights, sizes) * self.impacts[places])
                for document in np.flatnonzero(scores):
                    enter(int(scores[document]), first + int(document))
                continue
            places = np.searchsorted(self.keys, words * count + split)
            held = (places < ends) & (self.documents[np.minimum(places, ends - 1)] == split)
            enter(int((weights[held] * self.impacts[places[held]]).sum()), split)
            add(first, split, words, weights, starts, places)
            add(split + 1, end, words, weights, places + held, ends)


def _statistics(vocabulary: dict[bytes, int]):
    """Documents and terms of a partition, and the documents that hold each query term."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents = occurrences = 0
        holding: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found = terms(text)
                documents += bool(found)
                occurrences += len(found)
                holding.update(vocabulary.keys() & set(found))
        rows = [(-1, documents), (-2, occurrences), *((vocabulary[term], often) for term, often in holding.items())]
        yield pd.DataFrame(rows, columns=["term", "number"])
    return count


def _search(vocabulary: dict[bytes, int], queries: dict[int, Query], documents: int, occurrences: int, limit: int):
    """The best documents of a partition for each query."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list[tuple[int, int]]] = {item: [] for item in queries}

        def finish() -> None:
            sizes = [len(found) for found in words]
            block = Block(np.array(ids, dtype=np.int64), np.array(lengths, dtype=np.int64), np.repeat(np.arange(len(ids)), sizes),
                          np.concatenate(words), documents, occurrences)
            for item, query in queries.items():
                block.search(query, best[item], limit)

        ids, lengths, words, size = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                every = terms(text)
                found = np.array([vocabulary[term] for term in every if term in vocabulary], dtype=np.int64)
                if not len(found):
                    continue
                ids.append(doc_id)
                lengths.append(len(every))
                words.append(found)
                size += len(found)
                if size >= BLOCK_POSTINGS:
                    finish()
                    ids, lengths, words, size = [], [], [], 0
        if ids:
            finish()
        rows = [(item, -doc_id, score) for item, found in best.items() for score, doc_id in found]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"]).astype("int64")
    return search


def _query_groups(queries: DataFrame) -> Iterator[dict[int, Counter[bytes]]]:
    """The terms of each query, as many queries at a time as one pass takes."""
    group: dict[int, Counter[bytes]] = {}
    size = 0
    for row in queries.toLocalIterator():
        group[row.item] = Counter(term for text in row.texts for term in terms(text))
        size += len(group[row.item])
        if len(group) == QUERIES or size >= QUERY_TERMS:
            yield group
            group, size = {}, 0
    if group:
        yield group


def ranked_documents(docs: DataFrame, queries: DataFrame, lake: Lake, limit: int = 10, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``limit`` best documents for each query: ``item_id, rank, doc_id, score``.

    Rare terms count more than common ones, repeats ever less, and terms of long
    documents less than those of short ones.  All scores are whole numbers; equal
    ones rank by ``doc_id``.  Documents without a term of the query aren't listed, nor
    are those without id.  Queries that repeat an id are taken together, and those
    without id or text find nothing.
    """
    source = in_text_batches(docs).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).dropna()
    asked = (queries.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).dropna()
             .groupBy("item").agg(F.collect_set("text").alias("texts")))
    lake.append(lake.spark.createDataFrame([], RANKED), "ranked")
    for group in _query_groups(asked):
        vocabulary = {term: number for number, term in enumerate(sorted(set().union(*group.values())))}
        counts = (source.select("text").mapInPandas(_statistics(vocabulary), "term long, number long")
                  .groupBy("term").agg(F.sum("number").alias("number")).collect())  # one row for each query term
        holding = {row.term: row.number for row in counts}
        documents, occurrences = holding.pop(-1, 0), holding.pop(-2, 0)
        if not documents:
            break
        weight = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * often + 1))) for term, often in holding.items()}
        coded = {}
        for item, found in group.items():
            known = sorted((vocabulary[term], often) for term, often in found.items() if vocabulary[term] in weight)
            words = np.array([word for word, _ in known], dtype=np.int64)
            coded[item] = words, np.array([weight[word] * often for word, often in known], dtype=np.int64)
        lake.append(source.mapInPandas(_search(vocabulary, coded, documents, occurrences, limit), RANKED), "ranked")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (lake.read("ranked").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select(F.col("item").alias(item_id), "rank", "doc_id", "score"))
