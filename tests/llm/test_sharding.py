"""Shards hold every row once, in equal counts and in an order that a second run repeats."""

from __future__ import annotations

from collections import Counter

import numpy as np

from ledgerflow.llm.sharding import fisher_yates, shuffled_shards
from ledgerflow.sources.lake import Lake


def test_fisher_yates_is_uniform():
    rng = np.random.default_rng(1)
    seen = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(seen) == 6 and min(seen.values()) > 850
    assert fisher_yates(0, rng).tolist() == []


def test_rows_are_dealt_evenly_and_kept_whole(spark):
    rows = [(i, "same text" if i % 3 else None, i) for i in range(1000)] + [(None, "", 1), (5, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    runs = [shuffled_shards(docs.repartition(n), Lake.for_session(spark), 7, seed=3, bucket_bytes=5000).collect()
            for n in (2, 5)]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))
    counts = Counter(r.shard for r in runs[0])
    assert sorted(counts) == list(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, count in counts.items():
        assert sorted(r.slot for r in runs[0] if r.shard == shard) == list(range(count))
    assert Counter((r.doc_id, r.text) for r in runs[0]) == Counter((a, b) for a, b, _ in rows)


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert sorted((r.shard, r.slot) for r in shuffled_shards(docs, Lake.for_session(spark), 5).collect()) == [(0, 0), (1, 0)]
    assert shuffled_shards(docs.limit(0), Lake.for_session(spark), 5).count() == 0


def test_rows_without_id_and_a_column_named_like_the_bucket(spark):
    docs = spark.createDataFrame([(None, f"text {n}", n) for n in range(300)], "doc_id long, text string, _bucket int")
    found = shuffled_shards(docs, Lake.for_session(spark), 3, bucket_bytes=2000).collect()
    assert sorted(r._bucket for r in found) == list(range(300)) and {r.shard for r in found} == {0, 1, 2}
