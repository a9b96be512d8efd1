"""Late entries, changing runs, stale publications and column types, on small rows made up for the test."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from ledgerflow.functions.people import repaired_phone
from ledgerflow.functions.types import fitting_types
from ledgerflow.operators.runs import against_previous
from ledgerflow.plans.bank import publish_mart
from ledgerflow.plans.run_changes import audit_published_marts
from ledgerflow.sources.lake import Lake
from ledgerflow.streaming.chart_totals import refresh_chart_totals


def test_late_and_repeated_entries(spark, scratch):
    schema = "song_id long, song_duration long, added_at timestamp, chart_date date"
    lake, first, second = Lake(spark, f"{scratch}/lake"), date(2026, 1, 1), date(2026, 1, 2)

    def arrive(*rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/songs")
        found = refresh_chart_totals(lake, f"{scratch}/songs", spark.createDataFrame([], schema).schema)
        return {r.chart_date: (r.songs, r.total_duration, r.last_added.day) for r in found.collect()}

    a, b = (1, 100, datetime(2026, 1, 1), first), (2, None, datetime(2026, 1, 3), second)
    assert arrive(a, a, b) == {first: (1, 100, 1), second: (1, None, 3)}
    assert arrive(a, (3, 50, datetime(2026, 1, 30), first)) == {first: (2, 150, 30), second: (1, None, 3)}
    assert arrive(b) == {first: (2, 150, 30), second: (1, None, 3)}


def test_runs_beside_the_run_before(spark):
    rows = spark.createDataFrame([(1, "a", 5), (1, "b", 6), (4, "a", 7), (9, "b", 8)], "run int, key string, value int")
    found = against_previous(rows, "run", "key", ["value"]).collect()
    assert {(r.run_instant, r.previous_instant, r.key, r.now and r.now.value, r.before and r.before.value) for r in found} == {
        (4, 1, "a", 7, 5), (4, 1, "b", None, 6), (9, 4, "a", None, 7), (9, 4, "b", 8, None)}
    assert against_previous(rows.where("run = 1"), "run", "key", ["value"]).count() == 0


def test_stale_publication(spark, scratch):
    lake, run = Lake(spark, f"{scratch}/lake"), "2026-03-02T06:00:00+00:00"
    assert audit_published_marts(lake, run, run).count() == 0
    publish_mart(lake, spark.createDataFrame([("<500", 100.0, 0.0)], "category string, weight double, mans_weight double"), run)
    assert [tuple(r) for r in audit_published_marts(lake, run, run).collect()] == [("datamart_20260302_UTC06", True, 1, False)]
    assert audit_published_marts(lake, "2026-03-02T06:30:00+00:00", "2026-03-03T00:00:00+00:00").count() == 0


@pytest.mark.parametrize("values, expected", [
    (["1", "-2147483648", None, ""], ("int", 2)), (["1", "2147483648"], ("bigint", 2)), (["9223372036854775808", "1"], ("double", 2)),
    (["1", ".5", "1e3", "NaN", "-Infinity"], ("double", 5)), (["1", "2", " 3"], ("string", 3)), (["1d"], ("string", 1)),
    (["٣"], ("string", 1)), (["", None], ("string", 0)), ([], ("string", 0))])
def test_column_types(spark, values, expected):
    assert fitting_types(spark.createDataFrame([(v,) for v in values], "`a.b` string")) == [("a.b", *expected)]


def test_repaired_phones(spark):
    phones = {"8 (012) 345-67-89": "+70123456789", "+7 012 3456789": "+70123456789", "70123456789": "+70123456789",
              "0123456789": None, "++70123456789": None, "+80123456789": None, "": None, None: None, "+7٠123456789": None}
    rows = spark.createDataFrame([(p,) for p in phones], "phone string").select("phone", repaired_phone("phone").alias("clean"))
    assert {r.phone: r.clean for r in rows.collect()} == phones
