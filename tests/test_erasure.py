"""Erasure of clients from a lake, and clients grouped by k-means."""

from __future__ import annotations

import os
from decimal import Decimal
from pathlib import Path

import numpy as np

from ledgerflow.operators.clusters import with_clusters
from ledgerflow.plans.bank import HISTORY, HISTORY_SCHEMA, MART
from ledgerflow.plans.clients import client_clusters
from ledgerflow.plans.erasure import former_client_erasure, stored_extract
from ledgerflow.sources.lake import Lake

STAMPS = {"early": "2026-03-02T08:00:00+02:00", "late": "2026-03-02T08:00:00+00:00"}


def made_up_sources(spark, folder: str) -> str:
    """Client ``a`` in both runs, ``b`` in the early one, ``c`` only with a stamp that can't be read."""
    present = [("a", STAMPS["early"]), ("b", STAMPS["early"]), ("b", STAMPS["early"]), ("a", STAMPS["late"]), (None, STAMPS["early"])]
    tables = {"person": ("gender string, age int", ("Male", 40)), "card": ("card_id long, amount decimal(14,2)", (1, Decimal(100))),
              "person_adress": ("province string, zip string", ("QC", "8")), "account": ("account string, file_name string", ("x", "a.csv"))}
    for name, (columns, values) in tables.items():
        rows = [(guid, *values, stamp) for guid, stamp in present]
        if name == "card":
            rows.append(("c", 2, None, "yesterday"))
        if name == "account":
            rows.append(("guid", "account", "a.csv", STAMPS["early"]))
        spark.createDataFrame(rows, f"guid string, {columns}, ts_created string").write.parquet(f"{folder}/{name}.parquet")
    return folder


def files(lake: Lake, part: str) -> set[str]:
    return {str(path) for path in Path(lake.root).rglob("*.parquet") if part in str(path)}


def test_clients_who_left_are_erased(spark, scratch):
    base, lake = made_up_sources(spark, f"{scratch}/base"), Lake(spark, f"{scratch}/lake")
    former_client_erasure(spark, base, [], lake)
    late = files(lake, "hour=8")
    assert late and not os.path.exists(lake.path("published"))

    first = {(r.table_name, r.run_instant and r.run_instant.hour): (r.erased_rows, r.kept_rows)
             for r in former_client_erasure(spark, base, None, lake).collect()}
    assert first == {("person", 6): (2, 2), ("person", 8): (0, 1), ("card", 6): (2, 2), ("card", 8): (0, 1), ("card", None): (1, 0),
                     ("person_adress", 6): (2, 2), ("person_adress", 8): (0, 1), ("account", 6): (2, 3), ("account", 8): (0, 1),
                     (HISTORY, 6): (16, 1), (HISTORY, 8): (0, 1)}
    assert {r.guid for r in lake.read(HISTORY, HISTORY_SCHEMA).collect()} == {"a"}
    assert {r.guid for name in ("person", "card", "account") for r in stored_extract(lake, name).collect()} == {"a", "guid", None}
    assert files(lake, "hour=8") == late
    assert os.listdir(lake.path("published")) == ["datamart_20260302_UTC06"]

    before = files(lake, "extracts") | files(lake, HISTORY) | files(lake, MART) | files(lake, "published")
    again = former_client_erasure(spark, base, ["b", "c", "guid"], lake).collect()
    assert sum(r.erased_rows for r in again) == 0
    assert files(lake, "extracts") | files(lake, HISTORY) | files(lake, MART) | files(lake, "published") == before


def test_a_run_that_loses_all_its_rows(spark, scratch):
    base, lake = made_up_sources(spark, f"{scratch}/base"), Lake(spark, f"{scratch}/lake")
    former_client_erasure(spark, base, ["a"], lake)
    assert {(r.guid, r.ts_created.hour) for r in lake.read(HISTORY, HISTORY_SCHEMA).collect()} == {("b", 6)}
    assert {r.hour for r in lake.read(MART).collect()} == {6}
    assert spark.table(f"{lake.database}.datamart_20260302_UTC08").count() == 0


def squared_distances(points: np.ndarray, groups: np.ndarray) -> float:
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups.tolist()))


def test_clusters_are_near_the_best_known(spark, sf001):
    rows = client_clusters(spark, sf001).collect()
    points = np.array([(float(r.balance), r.age) for r in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    found, rng, best = squared_distances(points, np.array([r.cluster for r in rows])), np.random.default_rng(1), np.inf
    for _ in range(60):
        centres = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(60):
            groups = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[groups == g].mean(axis=0) if (groups == g).any() else points[rng.integers(len(points))] for g in range(5)])
        best = min(best, squared_distances(points, groups))
    assert {r.cluster for r in rows} == {1, 2, 3, 4, 5} and len({r.guid for r in rows}) == len(rows)
    assert found <= 1.02 * best


def test_fewer_rows_than_clusters(spark, scratch):
    rows = spark.createDataFrame([(n % 3, 1.0) for n in range(9)], "x int, y double")
    found = {tuple(r) for r in with_clusters(rows, ["x", "y"], 5, Lake(spark, scratch)).collect()}
    assert len(found) == len({cluster for _, _, cluster in found}) == 3


def test_few_clients_or_none(spark, scratch):
    base = made_up_sources(spark, f"{scratch}/base")
    assert [(r.guid, r.balance, r.age) for r in client_clusters(spark, base).collect()] == [("a", 100, 40)]
    assert client_clusters(spark, base, "2020-01-01T00:00:00+00:00").count() == 0
