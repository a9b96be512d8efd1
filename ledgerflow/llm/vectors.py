"""Near-duplicate embeddings by sorted projection passes.

Each pass orders all vectors by random bits, the signs of their products with
random directions, so that similar vectors tend to stand near one another.  Only
neighbours within a window are compared.  What one pass separates, another
brings together: the verified links of all passes are united.  The more vectors
there are, the more bits tell neighbours apart, and the more they crowd in one
direction, the fewer bits do.  So a sample of the vectors shows how often a pass
brings a pair together, and the number of passes keeps the chance to miss one below
a bound.  The passes carry vectors in half precision.  Within the groups
found, every vector is then compared with every other in double precision, block
by block, which tells the links exactly even where a group is larger than any window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.minhash import smallest_reachable
from ledgerflow.sources.lake import Lake

LEAST_PASSES = 20
# Highest chance that all passes miss an isolated pair whose cosine is the threshold.
MISSED = 0.001
BITS = 32
# Most that half precision changes the cosine of two vectors by.
ROUNDING = 0.001
WINDOW = 1024
BLOCK = 4096
SEED = 11
# Vectors, on average, that the chance of a pass is measured on, pairs made from them, and passes tried.
SAMPLE = 4096
TRIAL_PAIRS = 512
TRIALS = 48
EDGE_COLUMNS = ["a", "b", "border", "id", "pass", "size", "vector"]
EDGES = "a long, b long, border int, id long, pass int, size int, vector binary"


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors, all of one size, scaled to length 1 in double precision."""
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def halves(vectors: pd.Series) -> pd.Series:
    """The vectors, scaled to length 1, in half precision."""
    out = np.empty(len(vectors), dtype=object)
    sizes = vectors.map(len)
    for size in sizes.unique():
        chosen = np.flatnonzero(sizes == size)
        for at, row in zip(chosen, unit_rows(vectors.iloc[chosen]).astype(np.float16)):
            out[at] = row.tobytes()
    return pd.Series(out)


def even_chance(count: int, threshold: float) -> float:
    """Chance that a pass brings a pair at the threshold together among vectors spread evenly.

    The bits that part the table into windows must agree; each does with a chance
    that follows from the angle between the two.
    """
    bits = min(max(math.ceil(math.log2(max(count, 1) / WINDOW)), 0), BITS)
    return (1 - math.acos(min(max(threshold, 0.0), 1.0)) / math.pi) ** bits


def measured_chance(units: np.ndarray, count: int, threshold: float) -> float:
    """The same chance among vectors spread like the sample ``units``, of a table of ``count``.

    Partners at the threshold are made for some of the sample.  Trial passes tell
    what share of the table comes to stand between the two.  Windows too small for
    the sample to show are judged by how the chance falls from larger to smaller ones.
    """
    rng = np.random.default_rng(SEED)
    some = units[:TRIAL_PAIRS]
    aside = rng.normal(size=some.shape)
    aside -= (aside * some).sum(axis=1, keepdims=True) * some
    partners = threshold * some + math.sqrt(1 - threshold ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    between = []
    for _ in range(TRIALS):
        directions = rng.normal(size=(units.shape[1], BITS))
        keys, others = ((rows @ directions > 0) @ (1 << np.arange(BITS, dtype=np.int64))[::-1] for rows in (units, partners))
        order = np.sort(keys)
        between.append(np.abs(np.searchsorted(order, keys[:len(some)]) - np.searchsorted(order, others)) / len(units))
    together = lambda share: max(float(np.mean(np.array(between) <= share)), 1e-6)
    window, least = WINDOW / count, 16 / len(units)
    if window >= least:
        return together(window)
    fall = math.log(together(8 * least) / together(least), 8)
    return together(least) * (window / least) ** fall


def passes_needed(count: int, threshold: float, sample: np.ndarray | None = None) -> int:
    """Passes after which a pair at the threshold is missed with a chance of ``MISSED`` at most."""
    together = even_chance(count, threshold)
    if sample is not None and len(sample) and sample.shape[1] > 1 and count > WINDOW:
        together = min(together, measured_chance(sample, count, threshold))
    if together == 1:
        return LEAST_PASSES
    return max(LEAST_PASSES, math.ceil(math.log(MISSED) / math.log1p(-together)))


def sampled_units(nodes: DataFrame, count: int) -> np.ndarray:
    """About ``SAMPLE`` of the vectors, chosen by a hash of their id, those of the commonest size."""
    chosen = nodes.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(-(-count // SAMPLE) or 1)) == 0)
    vectors = pd.Series([row[0] for row in chosen.select("vector").collect()], dtype=object)
    sizes = vectors.map(len)
    return unit_rows(vectors[sizes == sizes.mode()[0]]) if len(vectors) else np.zeros((0, 0))


def pass_keys(vectors: pd.Series, passes: int) -> pd.Series:
    """For each vector one key per pass: the size and the signs, as a number that sorts by them."""
    out = np.empty(len(vectors), dtype=object)
    sizes = vectors.map(len)
    for size in sizes.unique():
        chosen = np.flatnonzero(sizes == size)
        directions = np.random.default_rng(SEED).normal(size=(size, passes * BITS))
        signs = (unit_rows(vectors.iloc[chosen]) @ directions > 0).reshape(len(chosen), passes, BITS)
        keys = signs @ (1 << np.arange(BITS, dtype=np.int64))[::-1]
        for at, row in zip(chosen, keys):
            out[at] = row
    return pd.Series(out)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in blocks of ``WINDOW``, however many a batch has."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch])
        while len(rest) >= WINDOW:
            yield rest.iloc[:WINDOW]
            rest = rest.iloc[WINDOW:]
    if rest is not None and len(rest):
        yield rest


def _links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Likely links among neighbours of the same pass and size: each vector to the first one it reaches."""
    found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
    for _, group in rows.groupby(["pass", "size"]):
        units = np.frombuffer(b"".join(group["vector"]), dtype=np.float16).reshape(len(group), -1).astype(np.float32)
        linked = units @ units.T >= threshold - ROUNDING
        near = np.flatnonzero(linked.sum(axis=1) > 1)
        ids = group["id"].to_numpy()[near]
        pairs = pd.DataFrame({"a": ids, "b": ids[smallest_reachable(linked[np.ix_(near, near)])]}, dtype="int64")
        found.append(pairs[pairs["a"] != pairs["b"]])
    return pd.concat(found)


def _window_links(threshold: float):
    """Links within the sorted rows of a partition, and its first and last rows for the borders to the next ones."""
    def edge(rows: pd.DataFrame, border: int) -> pd.DataFrame:
        return rows[["id", "vector", "size", "pass"]].assign(a=None, b=None, border=border)[EDGE_COLUMNS]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = before = None
        for block in _blocks(batches):
            if last is None:
                yield edge(block, int(block["part"].iat[0]) - 1)
            both = block if last is None else pd.concat([last, block])
            before, last = both, block
            yield _links(both, threshold).assign(id=None, vector=None, size=None, border=None, **{"pass": None})[EDGE_COLUMNS]
        if last is not None:
            yield edge(before.iloc[-WINDOW:], int(last["part"].iat[0]))
    return links


def _border_links(threshold: float):
    """Links between the last rows of a partition and the first of the next."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        return _links(rows, threshold)
    return links


def _count_links(threshold: float):
    """Vectors linked with each one, within a block or between two, and the smallest id it reaches there."""
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        units, ids, block = unit_rows(rows["vector"]), rows["id"].to_numpy(), rows["block"].to_numpy()
        linked = units @ units.T >= threshold
        np.fill_diagonal(linked, False)
        low = ids[smallest_reachable(linked)]
        if rows["low"].iat[0] != rows["high"].iat[0]:
            linked &= block[:, None] != block  # those within a block are counted there
        return pd.DataFrame({"id": ids, "links": linked @ rows["copies"].to_numpy(), "first": low})
    return count


def near_vectors(vectors: DataFrame, lake: Lake, threshold: float = 0.9, vec_id: str = "vec_id",
                 embedding: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors are linked when their cosine is at least ``threshold``; equal vectors
    are one node that counts as often as it occurs.  Vectors that are null, empty
    or zero, or hold null, infinite or undefined components, link with nothing, and
    neither do vectors of different sizes.  Rows without id belong to no component.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("id").isNotNull()
    classes = rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    nodes = lake.replace(classes, "vectors")
    count = nodes.count()
    passes = passes_needed(count, threshold, sampled_units(nodes, count))

    def keys_of(vectors: pd.Series) -> pd.Series:
        return pass_keys(vectors, passes)

    keys = F.pandas_udf(keys_of, "array<long>")("vector")
    ordered = (nodes.select("id", F.pandas_udf(halves, "binary")("vector").alias("vector"), F.size("vector").alias("size"), F.posexplode(keys).alias("pass", "key"))
               .repartitionByRange("pass", "size", "key").sortWithinPartitions("pass", "size", "key")
               .withColumn("part", F.spark_partition_id()))
    found = lake.replace(ordered.mapInPandas(_window_links(threshold), EDGES), "neighbours")
    borders = (found.where("border is not null").select("border", "id", "pass", "size", "vector")
               .groupBy("border").applyInPandas(_border_links(threshold), "a long, b long"))
    found = found.where("border is null").select("a", "b").union(borders)
    groups = lake.replace(connected_components(found, lake, "vectors"), "groups")

    members = nodes.join(groups, F.col("id") == F.col("node"))
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") * 2 / BLOCK).alias("blocks"))
    placed = (members.join(blocks.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks"))), "component")
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", "id", "vector", "copies", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    counted = lake.replace(placed.groupBy("component", "low", "high").applyInPandas(
        _count_links(threshold), "id long, links long, first long"), "links")
    links = counted.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(counted.select(F.col("id").alias("a"), F.col("first").alias("b")), lake, "linked")

    known = (nodes.select("id", "vector", "copies").join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.withColumn("vector", F.when(usable, F.col("vector"))).join(known, "vector", "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(vec_id) == F.col("component_id"), F.lit(False))))
