"""Joins that stay balanced when one key holds a large share of the rows.

A hot key sends all its rows to one task in a plain shuffle join.  Here each
input is first summarised with a frequent-items sketch (``approx_top_k`` over
a 64-bit hash of the key, one partial-aggregate pass); key hashes whose
estimated rows exceed what one task should hold are hot.  For a hot hash,
the input with most rows for it is spread over ``n`` salt values and every
other input is copied once per salt, so each combination of rows still meets
exactly once, in one of ``n`` tasks.  Cold keys get salt 0 and join as usual.

The hot list is bounded by the sketch size, so it is broadcast.  Which keys
count as hot, and hash collisions, only affect speed, never the result: the
salt plan is a function of the key, the same in every input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that one task should hold at most.
ROWS_PER_TASK = 2_000_000
MAX_SALTS = 512
SKETCH_CANDIDATES = 64
SKETCH_TRACKED = 2048


def _key_hash(keys: list[str]):
    return F.xxhash64(*[F.col(k) for k in keys])


def _not_null(keys: list[str]):
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def hot_keys_per_frame(frames: list[DataFrame], keys: list[str], rows_per_task: int = ROWS_PER_TASK,
                       candidates: int = SKETCH_CANDIDATES) -> list[dict[int, int]]:
    """Per frame, the key hashes estimated to hold more than ``rows_per_task`` rows.

    One job sketches all frames together; each returns at most
    ``candidates`` hashes with their estimated row counts.
    """
    hashes = None
    for i, df in enumerate(frames):
        part = df.where(_not_null(keys)).select(F.lit(i).alias("_f"), _key_hash(keys).alias("_h"))
        hashes = part if hashes is None else hashes.unionByName(part)
    sketches = (hashes.groupBy("_f")
                .agg(F.expr(f"approx_top_k(_h, {candidates}, {SKETCH_TRACKED})").alias("top"))
                .collect())
    found: list[dict[int, int]] = [{} for _ in frames]
    for row in sketches:
        for item in row["top"] or []:
            if item["count"] > rows_per_task:
                found[row["_f"]][int(item["item"])] = int(item["count"])
    return found


def hot_keys(df: DataFrame, keys: list[str], rows_per_task: int = ROWS_PER_TASK,
             candidates: int = SKETCH_CANDIDATES) -> dict[int, int]:
    """Key hashes of one frame estimated to hold more than ``rows_per_task`` rows."""
    return hot_keys_per_frame([df], keys, rows_per_task, candidates)[0]


def skew_safe_inner_join(frames: list[DataFrame], keys: list[str],
                         rows_per_task: int = ROWS_PER_TASK, max_salts: int = MAX_SALTS,
                         sketch_frames: list[DataFrame] | None = None,
                         sketch_keys: list[str] | None = None) -> DataFrame:
    """Inner join of all frames on ``keys``: one row per combination of matching rows.

    ``sketch_keys`` (a subset of ``keys``) and ``sketch_frames`` (for example
    the raw sources of the frames, of which only those columns are read) let
    the sketch run on cheaper inputs; rows that match on ``keys`` match on
    the subset, so the salt plan stays the same for partners.

    The spread input takes its salt from the row's position
    (``monotonically_increasing_id``), which is stable when the frames are
    scans with narrow transformations, as the jobs pass; a recomputed task
    then gives every row the same salt again.
    """
    plan_keys = sketch_keys or keys
    sketched = [df.select(*plan_keys) for df in (sketch_frames or frames)]
    hot: dict[int, tuple[int, int]] = {}
    for i, found in enumerate(hot_keys_per_frame(sketched, plan_keys, rows_per_task)):
        for h, rows in found.items():
            if h not in hot or rows > hot[h][1]:
                hot[h] = (i, rows)
    if not hot:
        out = frames[0]
        for df in frames[1:]:
            out = out.join(df, keys, "inner")
        return out
    spark = frames[0].sparkSession
    plan = spark.createDataFrame(
        [(h, min(max_salts, math.ceil(rows / rows_per_task)), i) for h, (i, rows) in hot.items()],
        "_h long, _salts int, _spread int")
    salted = []
    for i, df in enumerate(frames):
        tagged = df.withColumn("_h", _key_hash(plan_keys)).join(F.broadcast(plan), "_h", "left")
        spread = F.pmod(F.monotonically_increasing_id(), F.col("_salts")).cast("int")
        salt = (F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
                .when(F.col("_spread") == i, F.array(spread))
                .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1)))
        salted.append(tagged.select(*df.columns, F.explode(salt).alias("_salt")))
    out = salted[0]
    for df in salted[1:]:
        out = out.join(df, keys + ["_salt"], "inner")
    return out.drop("_salt")
