"""Links and groups of embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ledgerflow.llm import vectors
from ledgerflow.llm.minhash import smallest_reachable
from ledgerflow.llm.vectors import near_vectors
from ledgerflow.sources.lake import Lake


@pytest.mark.parametrize("window, block", [(1024, 4096), (64, 50)])
def test_links_match_all_pairs(spark, monkeypatch, window, block):
    monkeypatch.setattr(vectors, "WINDOW", window)
    monkeypatch.setattr(vectors, "BLOCK", block)  # small enough to split the largest group
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [centres[i % 40] + rng.normal(size=16) * 0.06 * (i % 3) for i in range(300)]
    rows += [centres[0] + rng.normal(size=16) * 0.05 for _ in range(150)] + list(rng.normal(size=(200, 16)))
    values = np.array(rows)
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    ids = np.arange(len(rows)) + 10
    data = [(int(i), [float(x) for x in row]) for i, row in zip(ids, values)]
    nan, inf = float("nan"), float("inf")
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [None, 1.0]), (1004, [nan] * 16), (1005, [inf, 1.0]),
           (1006, [1.0, 2.0]), (1007, [2e200, 4e200]), (None, data[0][1])]
    found = near_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>"), Lake.for_session(spark)).collect()
    assert len(found) == len(data) + len(odd)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found if r.vec_id is not None}
    first = ids[smallest_reachable(linked)]
    assert {i: got[i] for i in ids.tolist()} == {i: (n, f, i == f) for i, n, f in zip(ids.tolist(), linked.sum(axis=1).tolist(), first.tolist())}
    assert all(got[i] == (0, i, True) for i in range(1000, 1006)) and got[1006] == (1, 1006, True) and got[1007] == (1, 1006, False)


@pytest.mark.parametrize("count", [10**3, 10**6, 10**7, 10**8])
def test_passes_grow_with_the_table(count):
    agree = 1 - np.arccos(0.9) / np.pi
    together = agree ** max(np.ceil(np.log2(count / vectors.WINDOW)), 0)
    assert (1 - together) ** vectors.passes_needed(count, 0.9) <= 0.001


@pytest.mark.parametrize("among_others", [0.0, 0.8])
def test_pairs_are_found_in_crowded_tables(among_others):
    rng = np.random.default_rng(7)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    rows = np.sqrt(1 - among_others) * unit(rng.normal(size=(60_000, 32)))
    rows[:, 0] += np.sqrt(among_others)  # so high is the cosine of any two, on average
    rows = unit(rows)
    aside = rng.normal(size=(500, 32))
    aside = unit(aside - (aside * rows[:500]).sum(axis=1, keepdims=True) * rows[:500])
    rows = np.vstack([rows, 0.9 * rows[:500] + np.sqrt(1 - 0.9 ** 2) * aside])
    passes = vectors.passes_needed(len(rows), 0.9, rows[rng.choice(len(rows), vectors.SAMPLE)])
    found = np.zeros(500, dtype=bool)
    for _ in range(passes):
        keys = (rows @ rng.normal(size=(32, vectors.BITS)) > 0) @ (1 << np.arange(vectors.BITS))[::-1]
        window = np.argsort(np.argsort(keys, kind="stable")) // vectors.WINDOW
        found |= np.abs(window[:500] - window[-500:]) <= 1
    assert found.mean() >= 0.99


def test_windows_ignore_batches_and_partitions():
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"id": range(3000), "vector": list(rng.normal(size=(3000, 16))), "size": 16, "pass": 0, "part": 0})
    for a, b in [(100, 1100), (1500, 2400)]:
        rows.at[b, "vector"] = rows.at[a, "vector"]
    rows["vector"] = vectors.halves(rows["vector"])
    expected = {(1100, 100), (2400, 1500)}
    links = vectors._window_links(0.99)
    pairs = lambda found: {(int(a), int(b)) for a, b in zip(found["a"], found["b"])}
    for size in (10_000, 500, 70):
        found = pd.concat(links(rows.iloc[i:i + size] for i in range(0, 3000, size)))
        assert pairs(found[found["border"].isna()]) == expected
    parts = pd.concat([*links(iter([rows[:2000]])), *links(iter([rows[2000:].assign(part=1)]))])
    border = parts[parts["border"] == 0].astype({"id": "int64"})
    assert pairs(vectors._border_links(0.99)(border)) == {(2400, 1500)}


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), Lake.for_session(spark)).count() == 0
