"""Runs, lakes and inputs that must not disturb one another."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerflow.operators.sequences import numbered_values, value_from_end
from ledgerflow.functions.instants import parse_instant
from ledgerflow.plans import bank
from ledgerflow.sources.files import text_scan
from ledgerflow.streaming.account_landing import account_landing_stream
from ledgerflow.streaming.mart_refresh import mart_incremental

T1, SAME_HOUR = "2026-03-02T06:00:00+00:00", "2026-03-02T06:37:00+00:00"


def copied_sources(spark, source: str, scratch: str, stamp: str | None = None) -> str:
    """The four extracts as folders of part files, optionally with one run's rows under another stamp."""
    for table in ("person", "card", "person_adress", "account"):
        df = spark.read.parquet(f"{source}/{table}.parquet")
        if stamp:
            df = df.where(F.col("ts_created") == T1).withColumn("ts_created", F.lit(stamp))
        df.repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    return scratch


def rows(df):
    return sorted(map(str, df.collect()))


def test_two_runs_of_one_hour(spark, sf001, scratch):
    lake = f"{scratch}/lake"
    first = rows(bank.scheduled_mart_run(spark, sf001, run=T1, lake=lake))
    later = copied_sources(spark, sf001, f"{scratch}/later", SAME_HOUR)
    second = rows(bank.scheduled_mart_run(spark, later, run=SAME_HOUR, lake=lake))
    assert first and second == first
    assert len(rows(bank.mart_backfill(spark, "/no/such/folder", start=T1, end=SAME_HOUR, lake=lake))) == 2 * len(first)
    assert rows(bank.mart_backfill(spark, "/no/such/folder", start="2026-03-02T06:30:00Z", end=SAME_HOUR, lake=lake)) == first
    # The later run loses its rows: its marts go, those of the first stay.
    bank.wide_history(spark, sf001, run=SAME_HOUR, lake=lake)
    assert rows(mart_incremental(spark, "/no/such/folder", lake=lake)) == first
    assert rows(bank.mart_backfill(spark, "/no/such/folder", start=T1, end=SAME_HOUR, lake=lake)) == first


def test_account_lines_from_one_file_or_many(spark, sf001, scratch):
    parts = copied_sources(spark, sf001, f"{scratch}/parts")
    whole = rows(account_landing_stream(spark, sf001, lake=f"{scratch}/a"))
    assert whole and rows(account_landing_stream(spark, parts, lake=f"{scratch}/b")) == whole
    assert rows(account_landing_stream(spark, parts, lake=f"{scratch}/b")) == whole


def test_array_does_not_depend_on_sampling(spark):
    spark.conf.set("spark.sql.execution.rangeExchange.sampleSizePerPartition", "1")
    text = ";".join(str(i * 7 % 1000) for i in range(3000))
    chunks = spark.createDataFrame([(i * 5, text[i * 4:i * 4 + 4]) for i in range(len(text) // 4 + 1)], "chunk_no long, chunk string")
    expected = [(i + 1, i * 7 % 1000) for i in range(3000)]
    assert sorted(map(tuple, numbered_values(chunks).collect())) == expected
    for k in (1, 2, 1500, 3000):
        assert [tuple(r) for r in value_from_end(chunks, k).collect()] == [expected[-k]]
    assert value_from_end(chunks, 3001).count() == 0
    spark.conf.unset("spark.sql.execution.rangeExchange.sampleSizePerPartition")


def test_offsets_and_carriage_returns(spark, scratch):
    stamps = ["2026-03-02T06:00+00:00", "2026-03-02T09:00:00+0300", "2026-03-02T06:00:00+00", "2026-03-02T06:00Z", "2026-03-02T06:00:00"]
    df = spark.createDataFrame([(s,) for s in stamps], "s string").select(F.unix_seconds(parse_instant("s")).alias("t"))
    assert [r.t for r in df.collect()] == [1772431200] * 4 + [None]
    with open(os.path.join(scratch, "lines.txt"), "w", newline="") as out:
        out.write("a\rb\nc\r\n")
    assert [r.value for r in text_scan(spark, scratch).collect()] == ["a\rb", "c\r"]
