"""The pipeline on made-up documents: each stage's decision shows in what comes out."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rng = random.Random(6)
    prose = lambda: " ".join("".join(rng.choices(["ka", "lo", "mi", "ren", "tas"], k=3)) for _ in range(80))
    item, repeated = prose(), prose()
    texts = {1: repeated, 2: repeated + " end", 3: prose() + " " + item, 4: "12345 !!!", 5: None,
             6: prose() + " password=hunter2hunter2", 7: prose()}  # credentials made up for the test
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), kept.schema)
    left = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(left) == [1, 6, 7] and "hunter2" not in left[6] and left[7] == texts[7]
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == [1, 6, 7]


def test_clean_documents_are_kept_once(spark, scratch):
    rng = random.Random(7)
    prose = lambda: " ".join("".join(rng.choices(["ka", "lo", "mi", "ren", "tas"], k=3)) for _ in range(80))
    texts = [prose() for _ in range(60)]
    rows = [(None if i % 3 == 0 else i // 2 if i % 3 == 1 else i + 100, t, None, "web", len(t)) for i, t in enumerate(texts)]
    rows += rows[:20] + [(None, texts[5], None, "web", 1), (7000, texts[3], None, "web", 1), (None, "12 !", None, "web", 4), (None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        docs = spark.createDataFrame(kept.collect(), kept.schema)
    assert sorted(r.text for r in docs.collect()) == sorted(texts)
    assert docs.where("doc_id is null").count() == 0 and docs.select("doc_id").distinct().count() == len(texts)
