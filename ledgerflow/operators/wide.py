"""Joining the four extracts of a run into wide customer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.instants import utc_parts
from ledgerflow.operators.skew import ROWS_PER_TASK, skew_safe_inner_join

WIDE_COLUMNS = ["guid", "card_id", "amount", "gender", "age", "province", "zip", "account",
                "ts_created"]
PART_COLUMNS = ["year", "month", "day", "hour"]
# Stored tables have one folder more below the hour, so runs of the same hour never share one:
# the run instant in microseconds.
STORED_PARTS = [*PART_COLUMNS, "run"]
JOIN_KEYS = ["guid", "ts_created"]


def _check_no_clashes(frames: list[DataFrame], keys: list[str]) -> None:
    seen: dict[str, int] = {}
    for i, df in enumerate(frames):
        for column in df.columns:
            if column in keys:
                continue
            if column in seen:
                raise ValueError(f"column {column!r} appears in inputs {seen[column]} and {i}")
            seen[column] = i


def inner_join_all(frames: list[DataFrame], keys: list[str],
                   rows_per_task: int = ROWS_PER_TASK,
                   sketch_frames: list[DataFrame] | None = None) -> DataFrame:
    """Inner join on the same keys, one row per combination of matching rows.

    Every join uses the same keys (plus a salt), so the shuffle partitioning
    of the first join is reused by the next ones.  Keys holding more rows
    than one task should take are spread over salts (see ``skew``); hot
    keys are looked for by ``guid`` in ``sketch_frames`` when given (the raw
    sources, read for that one column), else in the frames.
    """
    _check_no_clashes(frames, keys)
    sketch_keys = ["guid"] if sketch_frames is not None else None
    return skew_safe_inner_join(frames, keys, rows_per_task, sketch_frames=sketch_frames,
                                sketch_keys=sketch_keys)


def with_utc_parts(df: DataFrame, ts: str = "ts_created") -> DataFrame:
    """Add integer ``year, month, day, hour`` of the instant in UTC."""
    parts = utc_parts(ts)
    return df.select("*", *[parts[p].alias(p) for p in PART_COLUMNS])


def wide_rows(card: DataFrame, person: DataFrame, address: DataFrame, account: DataFrame,
              rows_per_task: int = ROWS_PER_TASK,
              sketch_frames: list[DataFrame] | None = None) -> DataFrame:
    """Wide rows of staged extracts: card, person, address and account joined on guid and run.

    Building the plan runs one small sketch job to find hot customers; the
    join itself runs when the result is used.
    """
    joined = inner_join_all([card, person, address, account], JOIN_KEYS, rows_per_task, sketch_frames)
    return with_utc_parts(joined.select(*WIDE_COLUMNS))


def pair_counts(frames: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """Per key, the number of rows in every frame and the size of their join.

    The join size is the product of the per-key counts, so it is found from
    aggregated rows without building the joined rows themselves.
    """
    counted = [df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{name}_rows"))
               for name, df in frames.items()]
    out = counted[0]
    for df in counted[1:]:
        out = out.join(df, keys, "inner")
    product = None
    for name in frames:
        c = F.col(f"{name}_rows")
        product = c if product is None else product * c
    return out.withColumn("joined_rows", product)
