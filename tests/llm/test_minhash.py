"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerflow.llm import minhash
from ledgerflow.llm.minhash import near_duplicates
from ledgerflow.sources.lake import Lake


def brute_force(docs: list[tuple[int, str | None]], size: int, percent: int) -> dict[int, int]:
    """Smallest reachable id by comparing the shingle sets of all pairs."""
    sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def made_up_documents() -> list[tuple[int, str | None]]:
    """Texts made up for the test: chains of edited copies, exact copies and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    docs: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "one two"),
                                          (7, "ÄB c d"), (8, "äb c d"), (9, "a b c d")]
    for group in range(6):
        text = rng.choices(words, k=120)
        for _ in range(15):
            docs.append((len(docs) + 1, " ".join(text)))
            if rng.random() < 0.8:
                for _ in range(rng.randint(1, 4)):
                    text[rng.randrange(len(text))] = rng.choice(words)
    long_text = " ".join(rng.choices(words, k=50_000))
    return docs + [(500, long_text), (501, long_text + " end"), (502, "UPPER " + long_text)]


@pytest.mark.parametrize("size, percent, block", [(3, 85, 4000), (5, 80, 4000), (3, 85, 8)])
def test_groups_match_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", block)  # the small one splits groups over blocks
    docs = made_up_documents()
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), Lake.for_session(spark), size, percent)
    rows = found.collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_force(docs, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert {r.doc_id: r.n_shingles for r in rows}[1] == 0


def test_odd_rows(spark):
    lake = Lake.for_session(spark)
    schema = "doc_id long, text string, component_id int"
    assert near_duplicates(spark.createDataFrame([], schema), lake).count() == 0
    rows = [(None, "a b", 1), (7, "a b", 1), (7, "a b", 1), (3, None, 2)]
    found = near_duplicates(spark.createDataFrame(rows, schema), Lake.for_session(spark)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, False), (3, 3, True), (7, 7, True), (7, 7, True)]


def test_blocks_larger_than_a_strip(monkeypatch):
    monkeypatch.setattr(minhash, "STRIP", 8)
    monkeypatch.setattr(minhash, "COLUMNS", 16)
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 90, 40).astype(np.uint64)) for _ in range(45)]
    common = minhash.common_counts(sets)
    # A value that only one set holds counts for no pair, so the diagonal isn't compared.
    assert all(common[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(45) for j in range(45) if i != j)

    order = np.concatenate([rng.permutation(30), [30, 31]])  # one chain through 30 rows in random order, and two alone
    linked = np.zeros((32, 32), dtype=bool)
    linked[order[:29], order[1:30]] = linked[order[1:30], order[:29]] = True
    assert minhash.smallest_reachable(linked).tolist() == [0] * 30 + [30, 31]


def test_copies_of_one_text_are_not_compared_with_all_others(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 8)
    compared, missing = [], minhash._links_still_missing

    def counted(*args):
        compared.append(missing(*args).count())
        return missing(*args)

    monkeypatch.setattr(minhash, "_links_still_missing", counted)
    words = [f"w{i}" for i in range(200)]  # each copy differs from the original in one place, from other copies in two
    docs = [(i + 1, " ".join(words[:3 * i] + [f"x{i}"] + words[3 * i + 1:])) for i in range(1, 60)] + [(99, " ".join(words))]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), Lake.for_session(spark), 5, 94).collect()
    assert {r.component_id for r in found} == {2} and compared == [0]
