"""Language identification: accuracy on held-out texts, and defined results for odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.jobs import document_languages
from ledgerflow.llm.language import GRAM_SIZES, gram_matrix, identify_language, train_language_model


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, base).join(truth, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'").collect()
    assert len(rows) > 50
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.9


def test_kernel_counts_common_grams():
    def grams(text: str) -> set[str]:
        padded = f" {text} "
        return {padded[i:i + n] for n in range(1, GRAM_SIZES + 1) for i in range(len(padded) - n + 1)}
    one, two = "haus und hof", "hund und katz"
    rows = gram_matrix([one, two, "Haus -- und... HOF!"])
    expected = len(grams(one) & grams(two)) / np.sqrt(len(grams(one)) * len(grams(two)))
    assert abs(float(rows[0] @ rows[1]) - expected) < 1e-3
    assert (rows[0] == rows[2]).all()


def test_odd_rows(spark):
    texts = ["the cat and the dog sat on the mat", "der hund und die katze auf der matte"]
    labelled = [(texts[i % 2] + " x" * i, "en de".split()[i % 2]) for i in range(20)] + [(None, "en"), (texts[0], None), ("", "de")]
    model = train_language_model(spark.createDataFrame(labelled, "text string, lang string"))
    rows = [(None, 1), ("", 1), ("123 !?", 1), (texts[0], 1), (texts[0], 1), (texts[1] + " und" * 400_000, 1), ("½ ² 12", 1), ("①", 1)]
    docs = spark.createDataFrame(rows, "text string, lang_pred int")
    found = identify_language(docs, model).collect()
    assert sorted(r.lang_pred for r in found) == ["de", "en", "en", *["und"] * 5]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = train_language_model(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}
    assert identify_language(docs.limit(0), model).count() == 0
