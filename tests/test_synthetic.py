"""Generated data: shape, validity and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.functions.people import phone_is_valid
from ledgerflow.functions.text import tokens
from ledgerflow.operators.counting import salted_count
from ledgerflow.sources.synthetic import generate_people, generate_skewed, generate_text


def test_people_are_valid_and_repeatable(spark):
    a = generate_people(spark, 500, seed=7)
    assert a.columns == ["full_name", "age", "city", "hobby", "phone"]
    rows = a.collect()
    assert len(rows) == 500
    assert a.where(~phone_is_valid("phone")).count() == 0
    assert a.where(F.size(F.split("full_name", " ")) != 3).count() == 0
    assert all(18 <= r["age"] <= 99 for r in rows)
    again = generate_people(spark, 500, seed=7).repartition(7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert sorted(map(tuple, generate_people(spark, 500, seed=8).collect())) != sorted(map(tuple, rows))


def test_text_paragraphs_start_with_a_date(spark):
    t = generate_text(spark, 200, seed=3, max_words=30)
    assert t.where(~F.col("value").rlike(r"^\d{4}-\d{2}-\d{2} \S")).count() == 0
    sizes = [r[0] for r in t.select(F.size(tokens("value"))).collect()]
    assert min(sizes) >= 2 and max(sizes) <= 31


def test_skewed_keys_and_salted_count(spark):
    s = generate_skewed(spark, 10_000, hot_share=0.5)
    counts = {r["key"]: r["count"] for r in salted_count(s, "key", 4).where(F.col("count") > 1).collect()}
    assert counts == {"hot": 5000}
    assert s.select("key").distinct().count() == 5001
