"""Jobs over several runs, on small rows made up for the test and against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.card_log import cards_of_run, one_row_per_card, store_all_runs, store_run, stored_changes
from ledgerflow.operators.spelling import SHORT, nearest_texts
from ledgerflow.operators.word_index import find_phrases, store_index
from ledgerflow.plans import bank_sql
from ledgerflow.plans.clients import (card_change_log, distinct_clients_by_range, latest_known, members_by_group, store_client_sketches,
                                      wide_as_of)
from ledgerflow.sources.lake import Lake
from ledgerflow.streaming.extract_alerts import EVENTS, watch_extracts
from tests.oracle import data_dir, duck_rows, normalized

FIRST_RUN = datetime(2026, 3, 2, 6, tzinfo=timezone.utc)


def run_at(number: int) -> datetime:
    return FIRST_RUN + timedelta(hours=2 * number)


def test_latest_known_rows(spark):
    moment = lambda hour: datetime(2026, 3, 2, hour)
    cards = spark.createDataFrame([("a", 1, moment(6)), ("a", 1, moment(8)), ("a", 1, moment(8)), ("b", 2, moment(8)), (None, 3, moment(8))],
                                  "guid string, card_id long, ts_created timestamp")
    person = spark.createDataFrame([("a", 30, moment(6)), ("a", None, moment(6)), ("a", 31, moment(9)), ("b", None, moment(8))], "guid string, age int, ts_created timestamp")
    account = spark.createDataFrame([("a", "x", moment(7)), ("b", "y", moment(2)), (None, "z", moment(2))], "guid string, account string, ts_created timestamp")
    found = latest_known(cards, {"person": person, "account": account}).collect()
    assert sorted((r.guid, r.ts_created.hour, r.age, r.account, r.person_ts.hour, r.account_ts.hour) for r in found) == [
        ("a", 8, None, "x", 6, 7), ("a", 8, None, "x", 6, 7), ("b", 8, None, "y", 8, 2)]


def test_history_as_of_survives_a_rerun(spark, scratch, sf001):
    lake = Lake(spark, scratch)
    first = normalized(wide_as_of(spark, sf001, lake).collect())
    assert first and normalized(wide_as_of(spark, sf001, lake).collect()) == first


def test_cards_rebuilt_from_changes(spark, scratch):
    rng, bulk, one_by_one = random.Random(8), Lake(spark, f"{scratch}/a"), Lake(spark, f"{scratch}/b")
    runs = {n: {card: (rng.choice(["a", "b", None]), rng.choice([None, Decimal(1), Decimal(2)])) for card in range(30) if rng.random() < 0.8} for n in (0, 1, 4)}
    rows = [(run_at(n), card, *values) for n, cards in runs.items() for card, values in cards.items()]
    frame = spark.createDataFrame(rows + rows[:9], "run_instant timestamp, card_id long, guid string, amount decimal(14,2)")
    cards = one_row_per_card(frame, "run_instant")
    store_all_runs(bulk, cards)
    for n in (0, 1, 4, 4, 1):  # runs stored again change nothing
        store_run(one_by_one, cards.where(f"run_instant = timestamp_seconds({int(run_at(n).timestamp())})"), run_at(n))
    assert normalized(stored_changes(one_by_one).collect()) == normalized(stored_changes(bulk).collect())
    for n, expected in runs.items():
        assert {r.card_id: (r.guid, r.amount) for r in cards_of_run(bulk, run_at(n)).collect()} == expected
    assert cards_of_run(Lake(spark, f"{scratch}/none"), run_at(0)).count() == 0


def test_changes_of_the_card_extract(spark, scratch, sf001):
    lake = Lake(spark, scratch)
    first = normalized(card_change_log(spark, sf001, lake).collect())
    assert first and normalized(card_change_log(spark, sf001, lake).collect()) == first


def test_clients_of_any_range(spark, scratch):
    base, lake = data_dir("sf0.1"), Lake(spark, scratch)
    _, expected = duck_rows(base, bank_sql.DISTINCT_CLIENTS_BY_RANGE_SQL)
    exact = {row[:2]: row[2:] for row in expected}
    found = distinct_clients_by_range(spark, base, lake).collect()
    assert len(found) == len(exact) > 50
    for row in found:
        runs, clients = exact[row.from_instant, row.to_instant]
        assert row.runs == runs and abs(row.approx_clients - clients) <= 0.02 * clients
    store_client_sketches(lake, spark.createDataFrame([("a", FIRST_RUN)], "guid string, ts_created timestamp"))
    assert lake.read("client_sketches").count() == len({start for start, _ in exact})  # only this run's summary is replaced


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("length", [3, 12, SHORT, 90])
def test_nearest_texts_match_all_pairs(spark, length):
    rng = random.Random(length)

    def changed(text: str) -> str:
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "x", "é", "\U0001f600"]) + text[at + rng.randrange(2):]
        return text

    listed = {"".join(rng.choices("abcé", k=rng.randint(max(length - 2, 1), length + 2))) for _ in range(60)}
    searched = {changed(text) for text in listed for _ in range(3)} - listed - {""}
    expected = set()
    for text in searched:
        near = {other: edits(text, other) for other in listed}
        expected |= {(text, other, d) for other, d in near.items() if d == min(near.values()) <= 2}
    frame = lambda texts: spark.createDataFrame([(t,) for t in texts], "name string")
    assert {tuple(r) for r in nearest_texts(frame(searched), frame(listed)).collect()} == expected


def test_members_of_one_and_of_several_groups(spark):
    rows = [(1, "qc", "f", "ca", 5), (1, "qc", "f", "ca", 7), (2, "qc", "f", "ca", None), (3, "qc", "f", "ca", 10), (3, "qc", "m", "ca", 20),
            (3, "on", "m", "us", 30), (None, "on", "m", "us", 1)]
    rows = [(FIRST_RUN, *row[:4], None if row[4] is None else Decimal(row[4])) for row in rows]
    expected = {}
    for kept in range(8):
        best = {}
        for run, card, *group, amount in rows:
            key = tuple(v if kept >> i & 1 else None for i, v in enumerate(group)), card
            best[key] = max(best.get(key, Decimal(0)), amount or Decimal(0))
        for (group, _), amount in best.items():
            members, total = expected.get(group, (0, 0))
            expected[group] = members + 1, total + amount
    found = members_by_group(spark.createDataFrame(rows, "run_instant timestamp, card_id long, province string, gender string, account string, amount decimal(14,2)"), "card_id")
    assert {tuple(r.group): (r.members, r.amount) for r in found.collect()} == expected


def test_spelling_keys_are_not_broadcast(spark, capsys):
    names = spark.range(50).select(F.col("id").cast("string").alias("name"))
    nearest_texts(names, names).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_phrases_in_lines(spark, scratch):
    lake = Lake(spark, scratch)
    lines = {1: "to be, or not to be", 2: "TO-BE to be to", 3: None, 4: "", 5: "Ёлка елка  ёлка", 6: "a a a"}
    store_index(lake, spark.createDataFrame(list(lines.items()), "line_id long, value string"))
    found = find_phrases(lake, ["to be", "to be", "ёлка", "a a", "!?", "be to be to"]).collect()
    assert sorted(map(tuple, found)) == [("a a", 6, 1), ("a a", 6, 2), ("be to be to", 2, 2), ("to be", 1, 1), ("to be", 1, 5),
                                         ("to be", 2, 1), ("to be", 2, 3), ("ёлка", 5, 1), ("ёлка", 5, 3)]


def test_alerts_are_raised_once_and_withdrawn(spark, scratch):
    lake, schema = Lake(spark, f"{scratch}/lake"), "guid string, account string, amount int, file_name string, ts_created string"

    def arrive(*extracts: tuple[str, int]) -> set[tuple]:
        for name in ("person", "card", "address", "account"):
            rows = [("g", "x", 1, "a.csv", run_at(n).isoformat()) for kind, n in extracts if kind == name]
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/{name}")
        streams = {name: spark.readStream.schema(schema).parquet(f"{scratch}/{name}") for name in ("person", "card", "address", "account")}
        return {((r.run_instant.hour - 6) // 2, r.table_name) for r in watch_extracts(lake, streams).collect()}

    whole = lambda n: [(name, n) for name in ("person", "card", "address", "account")]
    assert arrive(*whole(0)[1:]) == set()  # the last run is still open
    assert arrive(*whole(1)) == {(0, "person")}
    assert arrive(("card", 3)) == {(0, "person")} | {(2, name) for name in ("person", "card", "person_adress", "account")}
    assert arrive(("person", 0), *whole(2)) == set()
    events = [(r.run_instant.hour, r.table_name, r.missing) for r in lake.read(EVENTS).collect() if r.run_instant.hour == 6]
    assert sorted(events) == [(6, "person", False), (6, "person", True)]
