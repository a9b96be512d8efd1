"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["person", "card", "person_adress", "account", "songs", "artists", "people", "hr_data",
          "prose_lines", "array_text", "people_salary", "people_department"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("val", v)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, base_dir: str, sql: str, ordered: bool = False) -> None:
    """The Spark result and the SQL result hold the same rows (as multisets, or in order)."""
    cols, expected = duck_rows(base_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(spark_df.columns) == len(cols), (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
        return
    g, e = normalized(got), normalized(expected)
    if g != e:
        missing = [r for r in e if r not in g][:5]
        extra = [r for r in g if r not in e][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
