"""The chunked number-array parser against a brute-force parse of the whole text.

Arrays and chunk cuts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators.sequences import delimited_values, numbered_values, value_stats


def brute_force(text: str) -> list[int]:
    fields = [f.strip(" \t\r\n\f\v") for f in text.split(";")]
    return [int(f) for f in fields if f != ""]


def chunked(spark, text: str, cuts: list[int], sparse: bool = False):
    bounds = [0] + sorted(set(c for c in cuts if 0 < c < len(text))) + [len(text)]
    pieces = [text[a:b] for a, b in zip(bounds, bounds[1:])]
    order = [i * 1000 + 7 if sparse else i for i in range(len(pieces))]
    rows = list(zip(order, pieces))
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "chunk_no long, chunk string")


def parsed(spark, chunks, blocks):
    return [tuple(r) for r in numbered_values(chunks, blocks=blocks).orderBy("pos").collect()]


def test_example_array(spark):
    text = "2;5;7;8;10;1;1;3;4;6;9"
    chunks = chunked(spark, text, [1, 3, 4, 9, 10, 15])
    got = parsed(spark, chunks, 3)
    assert [v for _, v in got] == [2, 5, 7, 8, 10, 1, 1, 3, 4, 6, 9]
    assert [p for p, _ in got] == list(range(1, 12))
    assert got[len(got) - 11] == (1, 2)  # 11th from the end is the first value


def test_dirty_separators_and_spanning_numbers(spark):
    text = " 12 ;;\n345678;9 ;\t;-4;1234567890123;\n"
    for cuts in ([2, 8, 9, 10, 20], [], [5], list(range(1, len(text)))):
        for blocks in (1, 4):
            got = parsed(spark, chunked(spark, text, cuts, sparse=True), blocks)
            assert [v for _, v in got] == brute_force(text) == [12, 345678, 9, -4, 1234567890123]
            assert [p for p, _ in got] == [1, 2, 3, 4, 5]


def test_no_separator_and_empty_text(spark):
    assert [v for _, v in parsed(spark, chunked(spark, "123456", [2, 4]), 2)] == [123456]
    assert parsed(spark, chunked(spark, " ;; \n", [2]), 2) == []


def test_stats_are_exact(spark):
    chunks = chunked(spark, "1;2;3;4;5", [3])
    row = value_stats(delimited_values(chunks, blocks=2)).first()
    assert (row["n"], row["total"], int(row["sum_squares"])) == (5, 15, 55)
    big = chunked(spark, ";".join(["3037000500"] * 4), [5, 17])
    row = value_stats(delimited_values(big, blocks=2)).first()
    assert int(row["sum_squares"]) == 4 * 3037000500 ** 2


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.integers(min_value=-10**12, max_value=10**12), max_size=30),
       gaps=st.lists(st.sampled_from(["", " ", "\n", ";", " ;"]), min_size=31, max_size=31),
       cuts=st.lists(st.integers(min_value=1, max_value=400), max_size=12),
       blocks=st.integers(min_value=1, max_value=5))
def test_matches_brute_force(spark, values, gaps, cuts, blocks):
    text = "".join(f"{gaps[i]}{v};" for i, v in enumerate(values)) + gaps[-1]
    got = parsed(spark, chunked(spark, text, cuts), blocks)
    assert [v for _, v in got] == brute_force(text)
    assert [p for p, _ in got] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("blocks", [1, 7])
def test_result_does_not_depend_on_partitioning(spark, blocks):
    text = ";".join(str(i * 37 % 1000) for i in range(500))
    chunks = chunked(spark, text, list(range(3, len(text), 11))).repartition(5)
    assert [v for _, v in parsed(spark, chunks, blocks)] == brute_force(text)


def test_text_file_source_keeps_positions_across_splits(spark, scratch):
    import os
    from ledgerflow.operators.sequences import file_values
    texts = [" 12 ;;\n345678;9 ;\t;-4;", "1234567890123;\n7;8", ";;" + ";".join(str(i) for i in range(300)) + "\n"]
    for i, t in enumerate(texts):  # arrays made up for the test, one per file
        with open(os.path.join(scratch, f"part-{i}.txt"), "w", encoding="utf-8") as f:
            f.write(t)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")  # many splits per file
    try:
        got = [tuple(r) for r in file_values(spark, scratch).orderBy("pos").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [v for t in texts for v in brute_force(t)]
    assert [v for _, v in got] == expected
    assert [p for p, _ in got] == list(range(1, len(expected) + 1))


def test_text_file_source_with_blank_and_empty_files(spark, scratch):
    import os
    from ledgerflow.operators.sequences import file_values
    texts = ["", " ;\n; ", "5", ";;6;\n"]  # arrays made up for the test
    for i, t in enumerate(texts):
        with open(os.path.join(scratch, f"part-{i}.txt"), "w", encoding="utf-8") as f:
            f.write(t)
    got = [tuple(r) for r in file_values(spark, scratch).orderBy("pos").collect()]
    assert got == [(1, 5), (2, 6)]
