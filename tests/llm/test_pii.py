"""Personal data: patterns against plain regular expressions, the tagger against held-out lines."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from ledgerflow.llm import pii
from ledgerflow.llm.tagger import _chances, fit, read_marks

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind: str, value: str) -> bool:
    digits = [int(d) for d in re.findall("[0-9]", value)]
    if kind == "card":
        odd = sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])
        return 14 <= len(digits) <= 19 and (odd + sum(digits[::-2])) % 10 == 0
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def test_patterns_match_plain_expressions():
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", "@x.", "1", "25", "255.", "4111 1111-1111 1111", "+1 (", ") ", "-", " ", ".", "+49 30 1234567", "_", "١", "\U0001f600"]
    for _ in range(4000):  # made-up text, much of it almost personal data
        text = "".join(rng.choices(pieces, k=rng.randrange(25)))
        expected = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PLAIN.items())
                          for m in re.finditer(pattern, text) if holds(kind, m[0]))
        assert pii.pattern_spans(text) == expected


@pytest.mark.parametrize("run", ["a" * 300_000 + "@", "1" * 300_000, "300." * 75_000, "+" * 300_000, "+1" + "(" * 300_000, "1 " * 150_000])
def test_long_runs_take_no_longer(run):
    begun = time.perf_counter()
    assert pii.pattern_spans(run) == []
    assert time.perf_counter() - begun < 5


def test_chances_match_all_labellings():
    rng = np.random.default_rng(0)
    scores, following = rng.normal(size=(1, 3, 3)), rng.normal(size=(3, 3))
    chance, pairs = np.zeros((3, 3)), np.zeros((3, 3))
    for labels in np.ndindex(3, 3, 3):
        steps = [*zip((0, *labels), labels)]
        weight = np.exp(sum(scores[0, at, label] + following[step] for at, (label, step) in enumerate(zip(labels, steps))))
        chance[range(3), labels] += weight
        for step in steps:
            pairs[step] += weight
    total = chance[0].sum()
    found = _chances(scores, following, np.ones((1, 3), dtype=bool))
    assert np.allclose(found[0][0], chance / total) and np.allclose(found[1], pairs / total)


def test_held_out_lines_and_odd_rows(spark):
    lines = [read_marks(line, pii.LEARNED) for line in pii.labelled_lines()]
    tagger = fit(lines[::2], pii.LEARNED)
    right = sum(tagger.labels(words, np.zeros(len(words), dtype=int)).tolist() == labels for words, labels in lines[1::2])
    assert right / len(lines[1::2]) > 0.95

    # Names and numbers are made up for the test.
    texts = {1: "My name is Zoe Winters. Mail zoe@mail.example.com!", 2: None, 3: "", 4: "Tel. 0171 555012\nSSN: 078-05-1120", 5: "The river is long.",
             6: "word " * 100_000 + "10.0.0.1"}
    docs = spark.createDataFrame([*texts.items(), (None, texts[1]), (1, texts[1])], "doc_id long, text string").withColumn("pii", pii.F.lit(0))
    found = pii.find_personal_data(docs, pii.train_tagger(docs)).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.pii] for r in found if r.doc_id}
    assert len(found) == 8 and spans[2] == spans[3] == spans[5] == []
    assert spans[1] == [("name", "Zoe Winters"), ("email", "zoe@mail.example.com")]
    assert spans[4] == [("contact", "0171 555012"), ("number", "078-05-1120")] and spans[6] == [("ip", "10.0.0.1")]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "text string")
    assert pii.find_personal_data(docs, pii.train_tagger(docs, lines=[])).collect() == []
