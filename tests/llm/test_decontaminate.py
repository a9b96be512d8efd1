"""Benchmark passages planted in made-up texts: exact, edited and partial ones are found, others are not."""

from __future__ import annotations

import random

from ledgerflow.llm.decontaminate import contaminated
from ledgerflow.sources.lake import Lake


def test_planted_passages(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["the", "of", "and"] * 60
    items = [(i, " ".join(rng.choices(words, k=rng.randint(14, 50)))) for i in range(20)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    docs, expected = [(None, items[0][1]), (900, None), (901, ""), (902, "the of the"), (903, "the " * 30_000)], {}
    for doc_id in range(200):
        item, passage = items[doc_id % 20]
        kind = doc_id // 20 % 5
        parts = passage.split()
        if kind == 1:  # every tenth word replaced
            parts = ["other" if i % 10 == 5 else w for i, w in enumerate(parts)]
        if kind == 2:  # a word more in the middle
            parts.insert(len(parts) // 2, "extra")
        if kind < 3:
            docs.append((doc_id, f"{prose(300)}\n{' '.join(parts).upper()}. {prose(20)}"))
            expected[doc_id] = [item]
        else:
            docs.append((doc_id, prose(400)))
    docs += docs[7:8]
    benchmark = spark.createDataFrame(items + [(50, None), (51, ""), (52, "the of"), (None, items[1][1])], "item_id long, text string")
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, Lake.for_session(spark)).collect()
    assert {r.doc_id: r["items"] for r in found} == expected
    assert all(0.5 <= r.share <= 1 for r in found)
    assert contaminated(spark.createDataFrame([], "doc_id long, text string"), benchmark, Lake.for_session(spark)).count() == 0


def test_short_and_partly_copied_items(spark):
    rng = random.Random(9)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    short, long = {n: prose(n) for n in range(3, 12)}, prose(300)
    docs, expected = [], {}
    for doc_id in range(72):
        size, place = 3 + doc_id % 9, doc_id // 9
        docs.append((doc_id, " ".join(prose(20 + place) + short[size] + prose(9))))
        if size >= 5:
            expected[doc_id] = [size]
    for place in range(20):
        docs += [(100 + place, " ".join(prose(30 + place) + long[place:place + 13] + prose(40))),
                 (200 + place, " ".join(prose(30 + place) + long[place:place + 12] + prose(40)))]
        expected[100 + place] = [300]
    benchmark = spark.createDataFrame([*((n, " ".join(words)) for n, words in short.items()), (300, " ".join(long))], "item_id long, text string")
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, Lake.for_session(spark)).collect()
    assert {r.doc_id: r["items"] for r in found} == expected


def test_copies_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(10)
    words = [f"w{i}" for i in range(4000)]
    items = {i: rng.choices(words, k=30) for i in range(12)}
    docs = {}
    for doc_id in range(300):
        passage = list(items[doc_id % 12])
        for at in rng.sample(range(30), rng.randrange(0, 25, 3)):
            passage[at] = "other"
        docs[doc_id] = rng.choices(words, k=25) + passage + rng.choices(words, k=25)

    def held(text: list[str], item: list[str]) -> bool:
        """Whether some alignment has enough words that agree with their surroundings, or a long run."""
        for shift in range(1 - len(item), len(text)):
            equal = [0 <= i + shift < len(text) and text[i + shift] == word for i, word in enumerate(item)]
            near = lambda i: equal[max(min(i - 2, len(item) - 5), 0):][:5]
            seeded = any(all(equal[i:i + 9]) for i in range(len(item) - 8))  # such runs always meet a seed
            run = max(map(len, "".join("10"[not e] for e in equal).split("0")))
            if seeded and (sum(e and sum(near(i)) >= 4 for i, e in enumerate(equal)) >= 15 or run >= 13):
                return True
        return False

    expected = {(d, i) for d, text in docs.items() for i, item in items.items() if held(text, item)}
    frame = lambda rows, key: spark.createDataFrame([(n, " ".join(text)) for n, text in rows.items()], f"{key} long, text string")
    found = contaminated(frame(docs, "doc_id"), frame(items, "item_id"), Lake.for_session(spark)).collect()
    pairs = {(r.doc_id, i) for r in found for i in r["items"]}
    assert len(expected) > 50 and expected <= pairs <= {(d, d % 12) for d in docs}
