"""Approximate reports against exact answers computed by DuckDB from the same tables."""

from __future__ import annotations

import math

import pytest

from ledgerflow.plans import bank
from ledgerflow.plans.bank_sql import _STAGED_ALL, _gap_band
from tests.oracle import data_dir, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_are_amounts_within_rank_tolerance(spark, scale):
    base = data_dir(scale)
    got = bank.approx_amount_quantiles(spark, base).collect()
    _, ranks = duck_rows(base, f"""WITH {_STAGED_ALL},
      v AS (SELECT hour, day, amount::DOUBLE AS a FROM wide_all WHERE amount IS NOT NULL)
      SELECT day, hour, a, count(*) OVER (PARTITION BY day, hour) AS n,
             rank() OVER (PARTITION BY day, hour ORDER BY a) AS lo,
             count(*) OVER (PARTITION BY day, hour ORDER BY a RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
      FROM v""")
    span = {}
    runs = {}
    for day, hour, a, n, lo, hi in ranks:
        span[(day, hour, a)] = (lo, hi)
        runs[(day, hour)] = n
    assert {(r["day"], r["hour"]) for r in got} == set(runs)
    assert len(got) == 6 * len(runs)
    for r in got:
        n = runs[(r["day"], r["hour"])]
        assert r["n"] == n
        lo, hi = span[(r["day"], r["hour"], r["amount"])]
        target = math.ceil(r["q"] * n)
        assert max(lo, target - 0.01 * n) <= min(hi, target + 0.01 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_clients_within_five_percent(spark, scale):
    base = data_dir(scale)
    got = {(r["day"], r["hour"], r["category"]): (r["approx_clients"], r["rows"])
           for r in bank.approx_distinct_clients(spark, base).collect()}
    _, exact = duck_rows(base, f"""WITH {_STAGED_ALL}
      SELECT day, hour, {_gap_band('amount')} AS category, count(DISTINCT guid), count(*)
      FROM wide_all GROUP BY ALL""")
    assert set(got) == {(d, h, c) for d, h, c, _, _ in exact}
    for d, h, c, clients, rows in exact:
        approx, n = got[(d, h, c)]
        assert n == rows
        assert abs(approx - clients) <= 0.05 * clients
