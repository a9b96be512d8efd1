"""Phrase collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerflow.llm import phrases, quotient
from ledgerflow.llm.phrases import collocations
from ledgerflow.sources.lake import Lake

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_collocations(rows: list[tuple], least: int, limit: int) -> list[tuple]:
    counts: defaultdict[str, Counter] = defaultdict(Counter)
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 80 * f[p[i:i + k]]}
        found = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("chunk, shard, limit", [(1 << 23, 2_000_000, 2000), (3000, 500, 7)])
def test_phrases_match_a_plain_count(spark, monkeypatch, chunk, shard, limit):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    rng = random.Random(4)
    words = ["New", "york", "city", "Été", "of", "the", "a", "\U0001f600", "x y", "end.", "stop\n", "tab\t"]
    rows = [(i, rng.choice(["en", "en", "de", None]), " ".join(rng.choices(words, weights=[5, 5, 5, 2, 4, 4, 3, 1, 1, 2, 1, 1], k=60)) +
             " new york city hall" * rng.randrange(3)) for i in range(60)]
    rows += [(None, "en", rows[0][2]), (1, "en", rows[1][2]), (70, "en", None), (71, "en", ""), (72, "fr", " \t.,\n"), (73, "en", "the of " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("word", phrases.F.lit(1)).repartition(5)
    found = collocations(docs, Lake.for_session(spark), least=12, limit=limit).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 12, limit)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs, Lake.for_session(spark)).collect() == []


@pytest.mark.parametrize("bits", [32, 64])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 300, (2, 5000), dtype=np.uint64) << np.uint64(bits - 9)
    assert all((a == b).all() for a, b in zip(quotient.restored(*quotient.permuted(left, right, bits), bits), (left, right)))
    expected = Counter(zip(left.tolist(), right.tolist()))
    rows = [row for part in np.split(np.arange(5000), 4) for row in quotient.filters(left[part], right[part], bits, 3)]
    stored = phrases.pd.DataFrame(rows, columns=["shard", "runs", "remainders", "counts"])
    found = Counter()
    for _, shard in stored.groupby("shard"):
        a, b, counts = quotient.merged(shard, bits, 3)
        found.update(dict(zip(zip(*(half.tolist() for half in quotient.restored(a, b, bits))), counts.tolist())))
    assert found == expected
