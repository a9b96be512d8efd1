"""Operators on small rows built here (all values made up for the tests)."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.instants import instant_literal
from ledgerflow.operators.counting import heavy_hitters, salted_count, top_k_counts
from ledgerflow.operators.marts import band_shares, client_band_shares
from ledgerflow.operators.ranking import decimal_text_2, masked_dense_rank, masked_group_stats
from ledgerflow.operators.snapshots import landed_account_lines, run_rows
from ledgerflow.operators.wide import pair_counts, wide_rows

RUN = "2024-01-05T06:00:00+00:00"


def _staged(spark, rows, schema):
    df = spark.createDataFrame(rows, schema + ", ts string")
    cols = [c.split()[0] for c in schema.split(", ")]
    return run_rows(df, RUN, cols, stamp="ts")


def _bank(spark, cards, persons, addresses, accounts):
    card = _staged(spark, cards, "guid string, card_id bigint, amount decimal(14,2)")
    person = _staged(spark, persons, "guid string, gender string, age int")
    address = _staged(spark, addresses, "guid string, province string, zip string")
    account = _staged(spark, accounts, "guid string, account string")
    return card, person, address, account


def test_wide_rows_multiply_and_drop(spark):
    ts, other = RUN, "2024-01-05T09:00:00+03:00"  # the same instant, written with another offset
    card, person, address, account = _bank(
        spark,
        [("g1", 1, Decimal("100"), ts), ("g1", 2, Decimal("700"), ts), ("g2", 3, Decimal("50"), ts),
         ("g3", 4, Decimal("10"), "2024-01-05T06:37:00+00:00")],
        [("g1", "Male", 40, other), ("g2", "Female", 30, ts), ("g3", "Male", 20, ts)],
        [("g1", "QC", "81234", ts), ("g3", "ON", "1", ts)],
        [("g1", "Has Account in foreign bank", ts), ("g2", "Domestic only", ts), ("g3", "x", ts)])
    wide = wide_rows(card, person, address, account)
    rows = sorted(wide.select("guid", "card_id", "hour").collect())
    assert [tuple(r) for r in rows] == [("g1", 1, 6), ("g1", 2, 6)]  # g2 has no address, g3's card is stale
    mart = {r["category"]: (r["weight"], r["mans_weight"]) for r in band_shares(wide).collect()}
    assert mart == {"<500": (50.0, 100.0), "500-1000": (50.0, 100.0)}


def test_mart_rounding_divides_first(spark):
    cards = [(f"g{i}", i, Decimal("100"), RUN) for i in range(40)]
    persons = [(f"g{i}", "Male" if i < 23 else "Female", 30, RUN) for i in range(40)]
    addresses = [(f"g{i}", "QC", "1", RUN) for i in range(40)]
    accounts = [(f"g{i}", "Has Account in foreign bank", RUN) for i in range(40)]
    mart = band_shares(wide_rows(*_bank(spark, cards, persons, addresses, accounts))).collect()
    assert [(r["category"], r["weight"], r["mans_weight"]) for r in mart] == [("<500", 100.0, 57.0)]


def test_empty_run_gives_no_mart_rows(spark):
    card, person, address, account = _bank(spark, [("g1", 1, Decimal("1"), RUN)],
                                            [("g1", "Male", 1, RUN)], [("g1", "QC", "1", RUN)], [])
    assert band_shares(wide_rows(card, person, address, account)).count() == 0


def test_client_shares_sum_distinct_cards(spark):
    ts = RUN
    cards = [("g1", 1, Decimal("400"), ts), ("g1", 1, Decimal("400"), ts), ("g1", 2, Decimal("300"), ts),
             ("g2", 3, None, ts)]
    persons = [("g1", "Male", 40, ts), ("g2", "Female", 30, ts)]
    addresses = [("g1", "QC", "1", ts), ("g2", "QC", "1", ts)]
    accounts = [("g1", "Has Account in foreign bank", ts), ("g2", "Domestic only", ts)]
    wide = wide_rows(*_bank(spark, cards, persons, addresses, accounts))
    got = {r["category"]: (r["clients"], r["weight"], r["mans_weight"]) for r in client_band_shares(wide).collect()}
    assert got == {"500-1000": (1, 50.0, 100.0), ">6000": (1, 50.0, 0.0)}


def test_pair_counts_equal_join_size(spark):
    card, person, address, account = _bank(
        spark,
        [("g1", 1, Decimal("1"), RUN), ("g1", 2, Decimal("1"), RUN), ("g2", 3, Decimal("1"), RUN)],
        [("g1", "Male", 1, RUN), ("g1", "Male", 1, RUN), ("g2", "Male", 1, RUN)],
        [("g1", "QC", "1", RUN), ("g2", "QC", "1", RUN)],
        [("g1", "a", RUN), ("g2", "a", RUN), ("g2", "a", RUN)])
    wide = wide_rows(card, person, address, account)
    counted = pair_counts({"card": card, "person": person, "address": address, "account": account},
                          ["guid", "ts_created"])
    assert counted.agg(F.sum("joined_rows")).first()[0] == wide.count() == 6


def test_landed_account_lines(spark):
    rows = [("g1", "Domestic only", "a_06.csv"), ("g2", "x", "a_06.csv.bak"), ("guid", "account", "a_06.csv"),
            (None, "Domestic only", "a_06.csv"), ("guid", None, "a_06.csv"), ("g3", "y", "a_06.CSV")]
    df = spark.createDataFrame(rows, "guid string, account string, file_name string")
    got = sorted((r[0] or "", r[1] or "") for r in landed_account_lines(df).collect())
    assert got == [("", "Domestic only"), ("g1", "Domestic only"), ("guid", "")]


@pytest.mark.parametrize("salts", [1, 3, 16])
def test_salted_count_equals_plain_count(spark, salts):
    keys = ["hot"] * 100 + ["a#1", "a#2", "a#1", None, None] + [f"k{i}" for i in range(20)]
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(4)
    salted = {r["key"]: r["count"] for r in salted_count(df, "key", salts).collect()}
    plain = {r["key"]: r["count"] for r in df.groupBy("key").count().collect()}
    assert salted == plain
    assert salted["hot"] == 100 and salted["a#1"] == 2 and salted[None] == 2


def test_top_k_counts_breaks_ties_by_key(spark):
    keys = ["b", "b", "a", "a", None, None, "c"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [tuple(r) for r in top_k_counts(df, "k", 2).collect()]
    assert got == [(None, 2, 1), ("a", 2, 2)]


def test_heavy_hitters_threshold(spark):
    keys = ["big"] * 300 + ["mid"] * 12 + [f"u{i}" for i in range(700)] + [None] * 50
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(3)
    got = {r["k"]: r["count"] for r in heavy_hitters(df, "k", 0.01).collect()}
    assert got == {"big": 300, "mid": 12}


def test_masked_dense_rank(spark):
    rows = [(1, "BSc", "m", 90), (2, "BSc", "m", 90), (3, "BSc", "m", 80), (4, "BSc", "m", None),
            (5, None, "m", 99), (6, "BSc", "f", 70), (7, "BSc", None, 60)]
    df = spark.createDataFrame(rows, "id long, education string, gender string, score int")
    got = {r["id"]: r["rank"] for r in masked_dense_rank(df, ["education", "gender"], "score", "education").collect()}
    assert got == {1: "1", 2: "1", 3: "2", 4: "3", 5: "No info", 6: "1", 7: "1"}


def test_decimal_text_and_group_stats(spark):
    pairs = [(70, 2), (41, 40), (1, 3), (2, 3), (5, 1), (0, 7), (123, 100), (-41, 40)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(decimal_text_2(F.col("n"), F.col("d"))).collect()]
    assert got == ["35.0", "1.03", "0.33", "0.67", "5.0", "0.0", "1.23", "-1.03"]
    rows = [("D", "BSc", "m", 30), ("D", "BSc", "m", 40), ("D", None, "m", 50), ("E", "MSc", "f", None)]
    hr = spark.createDataFrame(rows, "department string, education string, gender string, age int")
    stats = {tuple(r[:3]): tuple(r[3:]) for r in
             masked_group_stats(hr, ["department", "education", "gender"], "age", "education").collect()}
    assert stats == {("D", "BSc", "m"): ("30", "40", "35.0"), ("D", None, "m"): ("No info",) * 3,
                     ("E", "MSc", "f"): (None, None, None)}


def test_instant_literal_is_exact(spark):
    assert spark.range(1).select(instant_literal("2024-01-05T09:00:00+03:00").cast("string")).first()[0] \
        == "2024-01-05 06:00:00"


def test_struct_key_stats_equal_flat_stats(spark, sf001):
    import os
    from ledgerflow.operators.ranking import struct_key_group_stats
    hr = spark.read.parquet(os.path.join(sf001, "hr_data.parquet"))
    keys = ["department", "education", "gender"]
    flat = masked_group_stats(hr, keys, "age", "education")
    nested = struct_key_group_stats(hr, keys, "age", "education")
    assert sorted(map(tuple, flat.collect()), key=repr) == sorted(map(tuple, nested.collect()), key=repr)


def test_apply_python_runs_in_arrow_batches(spark):
    from ledgerflow.functions.python import apply_python
    df = spark.createDataFrame([("Орлов Петр",), (None,)], "n string")
    col = apply_python(lambda s: None if s is None else s.split()[-1], "string", "n")
    assert [r[0] for r in df.select(col).collect()] == ["Петр", None]


def test_skew_safe_join_spreads_hot_keys_without_changing_rows(spark):
    from ledgerflow.operators.skew import hot_keys, skew_safe_inner_join
    a = spark.createDataFrame([("h", i) for i in range(400)] + [("c", 1), (None, 2)], "k string, x int")
    b = spark.createDataFrame([("h", 10), ("h", 11), ("c", 12), (None, 3)], "k string, y int")
    c = spark.createDataFrame([("h", "p")] * 150 + [("c", "q"), ("d", "r")], "k string, z string")
    assert len(hot_keys(a, ["k"], 100)) == 1 and hot_keys(b, ["k"], 100) == {}
    got = skew_safe_inner_join([a, b, c], ["k"], rows_per_task=100)
    plain = a.join(b, "k").join(c, "k")
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        got.explain()
    assert "_salt" in printed.getvalue()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
    assert got.count() == 400 * 2 * 150 + 1


def test_wide_rows_with_salted_hot_customer(spark):
    cards = [("g1", i, Decimal("100"), RUN) for i in range(300)] + [("g2", 999, Decimal("7000"), RUN)]
    persons = [("g1", "Male", 40, RUN)] * 3 + [("g2", "Female", 30, RUN)]
    addresses = [("g1", "QC", "8", RUN), ("g2", "ON", "1", RUN)]
    accounts = [("g1", "Has Account in foreign bank", RUN), ("g2", "Domestic only", RUN)]
    frames = _bank(spark, cards, persons, addresses, accounts)
    salted = wide_rows(*frames, rows_per_task=50)
    plain = wide_rows(*frames)
    assert salted.count() == 901
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))


def test_skew_plan_from_raw_sources_by_guid(spark):
    from ledgerflow.operators.skew import skew_safe_inner_join
    a = spark.createDataFrame([("h", 1, i) for i in range(300)] + [("h", 2, 0), ("c", 1, 0)], "guid string, run int, x int")
    b = spark.createDataFrame([("h", 1, "p"), ("h", 2, "q"), ("c", 1, "r")], "guid string, run int, y string")
    raw = [a.select("guid"), b.select("guid")]
    got = skew_safe_inner_join([a, b], ["guid", "run"], rows_per_task=50, sketch_frames=raw, sketch_keys=["guid"])
    plain = a.join(b, ["guid", "run"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
