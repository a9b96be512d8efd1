"""Column expressions on small rows built here (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions.bands import contiguous_band, foreign_male_flag, gap_band, whole_percent
from ledgerflow.functions.instants import (parse_instant, stamped_at, table_suffix, to_utc,
                                           utc_parts)
from ledgerflow.functions.people import age_from_text, phone_is_valid
from ledgerflow.functions.text import dot_split, tokens, word_at


def test_instants_parse_with_offsets(spark):
    stamps = ["2026-03-02T19:00:00+03:00", "2026-03-02T16:00:00+00:00", "2026-03-02T16:00:00Z",
              "2026-03-02T16:00:00.000+00:00", "2026-03-02", "junk", None, "2026-03-02T16:00:00"]
    df = spark.createDataFrame([(s,) for s in stamps], "s string")
    got = [r[0] for r in df.select(parse_instant("s")).collect()]
    utc16 = dt.datetime(2026, 3, 2, 16, 0)
    assert got[:4] == [utc16] * 4
    assert got[4:] == [None, None, None, None]
    run = "2026-03-02T16:00:00+00:00"
    flags = [r[0] for r in df.select(F.coalesce(stamped_at("s", run), F.lit(False))).collect()]
    assert flags == [True, True, True, True, False, False, False, False]


def test_utc_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([("2024-01-05T01:30:00-03:00",)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        parts = utc_parts(parse_instant("s"))
        row = df.select(*[parts[p] for p in ("year", "month", "day", "hour")]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (2024, 1, 5, 4)


def test_table_suffix_uses_utc_hour():
    assert table_suffix("2024-01-05T09:00:00+03:00") == "20240105_UTC06"
    assert table_suffix("2026-03-02T09:00:00+03:00") == "20260302_UTC06"
    assert to_utc("2026-03-02T16:00:00Z").hour == 16


def test_gap_and_contiguous_bands(spark):
    amounts = [Decimal("-1"), Decimal("499.99"), Decimal("500"), Decimal("1000"), Decimal("1000.50"),
               Decimal("2000.85"), Decimal("6000"), Decimal("6000.01"), None]
    df = spark.createDataFrame([(a,) for a in amounts], "a decimal(14,2)")
    gap = [r[0] for r in df.select(gap_band("a")).collect()]
    assert gap == ["<500", "<500", "500-1000", "500-1000", ">6000", ">6000", "5001-6000", ">6000", ">6000"]
    cont = [r[0] for r in df.select(contiguous_band("a")).collect()]
    assert cont == ["<500", "<500", "500-1000", "500-1000", "1001-2000", "2001-3000", "5001-6000",
                    ">6000", "unknown"]


def test_flag_and_percent(spark):
    rows = [("Male", "Has Account in foreign bank"), ("male", "Has Account in foreign bank"),
            ("Male", "Has Account in foreign bank "), (None, "Has Account in foreign bank"),
            ("Male", None)]
    df = spark.createDataFrame(rows, "gender string, account string")
    assert [r[0] for r in df.select(foreign_male_flag()).collect()] == [True, False, False, False, False]
    pct = spark.range(1).select(whole_percent(F.lit(23), F.lit(40)), whole_percent(F.lit(1), F.lit(8))).first()
    assert tuple(pct) == (57.0, 13.0)


def test_tokens_follow_unicode_whitespace(spark):
    lines = ["река.арка день", "a b c", "  edge  ", "", "   ", None, "x\x1cy\tz\n"]
    df = spark.createDataFrame([(s,) for s in lines], "t string")
    raw = [r[0] for r in df.select(tokens("t")).collect()]
    assert raw == [["река.арка", "день"], ["a", "b", "c"], ["edge"], [], [], [], ["x", "y", "z"]]
    dotted = [r[0] for r in df.select(tokens(dot_split("t"))).collect()]
    assert dotted[0] == ["река", "арка", "день"]


def test_words_of_names(spark):
    names = ["Орлов Петр Ильич", "Петров", " г-н  Иванов Пётр", None, "   "]
    df = spark.createDataFrame([(s,) for s in names], "n string")
    got = [tuple(r) for r in df.select(word_at("n", 0), word_at("n", 1)).collect()]
    assert got == [("Орлов", "Петр"), ("Петров", None), ("г-н", "Иванов"), (None, None), (None, None)]


def test_age_and_phone_checks(spark):
    ages = ["07", " 4", "", None, "12\n", "abc", "99999999999", "30"]
    df = spark.createDataFrame([(a,) for a in ages], "a string")
    assert [r[0] for r in df.select(age_from_text("a")).collect()] == [7, None, None, None, None, None,
                                                                        None, 30]
    phones = ["+71234567890", "81234567890", "+7 912 345-6", None, "+7123456789", "+712345678901"]
    pf = spark.createDataFrame([(p,) for p in phones], "p string")
    assert [r[0] for r in pf.select(phone_is_valid("p")).collect()] == [True, False, True, False, False,
                                                                        False]
