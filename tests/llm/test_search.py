"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import search
from ledgerflow.llm.search import ranked_documents
from ledgerflow.sources.lake import Lake

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_ranking(docs: list[tuple], items: list[tuple], limit: int) -> list[tuple]:
    found = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    documents, occurrences = sum(bool(terms) for _, terms in found), sum(terms.total() for _, terms in found)
    holding = Counter(term for _, terms in found for term in terms)
    out = []
    for item, text in items:
        scores = []
        for doc_id, terms in found:
            m = 25 + 75 * terms.total() * documents // occurrences
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if t in terms)
            scores += [(-score, doc_id)] if score else []
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("postings, queries", [(500_000, 2000), (700, 3)])
def test_ranking_matches_all_scores(spark, monkeypatch, postings, queries):
    monkeypatch.setattr(search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(search, "QUERIES", queries)
    rng = random.Random(2)
    words = [f"w{int(n)}" if n > 2 else "Über" for n in (rng.paretovariate(0.6) for _ in range(3000)) if n < 1e6]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([3, 20, 200])))) for i in range(1000)]
    docs += [(5000 + i, docs[7][1]) for i in range(60)] + [(9000, None), (9001, ""), (9002, "-- !"), (9003, "w3 " * 50_000)]
    items = [(i, " ".join(rng.choices(words, k=15))) for i in range(8)] + [(20, docs[7][1].upper()), (21, None), (22, "unheard"), (23, "w3 w3, w4")]
    frame = spark.createDataFrame(docs + [(None, None)], "doc_id long, text string").withColumn("id", search.F.lit("x")).repartition(3)
    asked = spark.createDataFrame(items + [items[0], (None, "w3")], "item_id long, text string")
    found = ranked_documents(frame, asked, Lake.for_session(spark)).collect()
    assert sorted(map(tuple, found)) == plain_ranking(docs, items, 10)


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(docs, items, Lake.for_session(spark)).collect() == []
    assert ranked_documents(items.toDF("doc_id", "text"), items.limit(0), Lake.for_session(spark)).collect() == []
