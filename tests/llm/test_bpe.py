"""Encoding against the tiktoken library, and decoding back to the same bytes."""

from __future__ import annotations

import os

import tiktoken

from ledgerflow.llm.bpe import decode, merge_word, tokenized
from ledgerflow.llm.jobs import vocabulary
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_encoding_equals_tiktoken_and_decodes(spark):
    ranks = vocabulary(spark)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    real = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = [None, "", " ", "it's we'll 'S", "a  b\n\n c\t 　 d ", "x" * 5000, "ab" * 2000 + "c ", "Größe Ñandú 漢字 𝄞 é 🙂🙂",
             "<|endoftext|>", "1234567 ½ ٣", "\x00\x01", "word " * 50_000] + [r.text for r in real.select("text").collect()]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, ids int")
    rows = tokenized(docs, ranks).withColumn("bytes", decode(F.col("ids"), ranks)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()
    assert tokenized(docs.limit(0), ranks).count() == 0


def test_long_words_merge_like_short_ones(spark, monkeypatch):
    ranks = vocabulary(spark)
    words = [w.encode() for w in ("strengthening", "aaaaaaaaaaaaaaaaaa", "abababab", "éèêàù", "unquestionably" * 4)]
    short = [merge_word(w, ranks) for w in words]
    monkeypatch.setattr("ledgerflow.llm.bpe.LONG_WORD", 0)
    assert [merge_word(w, ranks) for w in words] == short
