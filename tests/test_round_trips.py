"""CSV and text sinks read back exactly (values made up for the tests)."""

from __future__ import annotations

import os

from ledgerflow.sources.files import all_text_schema, csv_scan_typed, csv_sink, text_scan, text_sink

ODD_VALUES = [None, "", " lead", "trail ", "  ", 'say "hi"', "a,b", "two\nlines", "Петр Ильич", "+7000",
              "\ttab", "ё"]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    rows = [(v, ODD_VALUES[(i + 3) % len(ODD_VALUES)]) for i, v in enumerate(ODD_VALUES)]
    df = spark.createDataFrame(rows, "a string, b string")
    path = os.path.join(scratch, "csv")
    csv_sink(df, path)
    csv_sink(df, path)  # a second write replaces the first
    back = csv_scan_typed(spark, path, all_text_schema(["a", "b"]))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_text_round_trip_writes_null_as_empty_line(spark, scratch):
    lines = [None, "", "  spaced  ", "\ttab", "Петр", "x"]
    df = spark.createDataFrame([(v,) for v in lines], "value string").repartition(3)
    path = os.path.join(scratch, "text")
    text_sink(df, path)
    back = sorted(r[0] for r in text_scan(spark, path).collect())
    assert back == sorted("" if v is None else v for v in lines)
