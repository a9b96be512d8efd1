"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles.  ``PERMUTATIONS`` minima
of hashed shingles sign it; equal groups of minima (bands) make documents
candidates, and of each minimum only the two lowest bits are packed into the
signature that candidates are compared by.  Equal bits also arise by chance,
which the similarity estimate corrects for.  Pairs whose estimate leaves the
threshold within reach are confirmed on the full shingle sets.

No step lists the pairs of a group.  Documents with equal sets are one node,
and members of a band point to its smallest document.  The clusters that arise
are cut into blocks.  Each document is compared with its own block and with the
cluster's pivots, those that resemble most others.  That links nearly all that
belong together, so only documents still apart from a cluster's largest group
are compared with all of it, and work grows with a cluster's size, not its square.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.batches import in_text_batches
from ledgerflow.llm.components import connected_components
from ledgerflow.sources.lake import Lake

PERMUTATIONS = 180
BITS = 2
# Chance that two documents just at the threshold share no band.
MISSED = 1e-6
# Most shingles and documents of a block, on average; a task compares two blocks at most.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 2_000
# Clusters of fewer documents are compared together, about so many documents at a time: most have two or three,
# and a call for each would take longer than its comparisons.
SMALL_CLUSTER = 32
PACKED_DOCUMENTS = 64
# Documents of a cluster that are compared with all of its blocks.
PIVOTS = 200
COLUMNS = 512
# Rows of a block's square matrices that are computed at a time, so that only results have its full size.
STRIP = 256
MULTIPLIERS = np.random.default_rng(20).integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FIELD_MASK = np.uint64(0x5555555555555555)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``size`` words.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words is one shingle; one without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    size = min(size, len(words))
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    out = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for offset in range(size):
        out = _mixed(out + hashed[offset:offset + len(out)])
    return np.unique(out)


def minima(values: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(values), 512):
        np.minimum(low, (MULTIPLIERS[:, None] * values[None, start:start + 512]).min(axis=1), out=low)
    return low


def packed_bits(low: np.ndarray) -> bytes:
    """The two lowest bits of each (mixed) minimum, padded to whole 64-bit words."""
    bits = np.unpackbits((_mixed(low) & np.uint64(3)).astype(np.uint8)[:, None], axis=1)[:, -BITS:]
    return np.packbits(np.pad(bits.ravel(), (0, -bits.size % 64))).tobytes()


def strips(count: int) -> list[slice]:
    """Consecutive ranges of at most ``STRIP`` rows."""
    return [slice(start, start + STRIP) for start in range(0, count, STRIP)]


def estimated_similarity(some: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Estimated similarity of each of ``some`` signatures (rows of 64-bit words) to all, chance matches taken out."""
    unequal = np.zeros((len(some), len(signatures)), dtype=np.int32)
    for own, word in zip(some.T, signatures.T):
        differ = own[:, None] ^ word[None, :]
        unequal += np.bitwise_count((differ | (differ >> np.uint64(1))) & FIELD_MASK)
    chance = 2.0 ** -BITS
    return (1 - unequal / PERMUTATIONS - chance) / (1 - chance)


def band_rows(percent: int) -> int:
    """Most minima per band that keep the chance to miss a pair at the threshold below ``MISSED``."""
    return max([1, *(rows for rows in range(2, 13)
                     if (1 - (percent / 100) ** rows) ** (PERMUTATIONS // rows) <= MISSED)])


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    kept = shared[column]
    owner, column = owner[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets),) * 2, dtype=np.int32)
    for start in range(0, int(shared.sum()), COLUMNS):
        lo, hi = np.searchsorted(column, [start, start + COLUMNS])
        cells = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        cells[owner[lo:hi], column[lo:hi] - start] = 1
        for part in strips(len(sets)):
            out[part] += (cells[part] @ cells.T).astype(np.int32)
    return out


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row reachable from it."""
    first = np.arange(len(linked))
    if not len(linked):
        return first
    while True:
        reached = np.concatenate([np.where(linked[part], first, len(linked)).min(axis=1) for part in strips(len(linked))])
        reached = np.minimum(reached, first)
        reached = reached[reached]
        if (reached == first).all():
            return first
        first = reached


def _likely_links(percent: int):
    """Documents that may be linked with one of another group, and with how many, judged by signatures."""
    reach = percent / 100 - 6 * np.sqrt(0.25 / PERMUTATIONS) / (1 - 2.0 ** -BITS)

    def likely(rows: pd.DataFrame) -> pd.DataFrame:
        signatures = np.frombuffer(b"".join(rows["low"]), dtype=np.uint64).reshape(len(rows), -1)
        groups = rows["group"].to_numpy()
        near = np.concatenate([((estimated_similarity(signatures[part], signatures) >= reach)
                                & (groups[part, None] != groups)).sum(axis=1) for part in strips(len(rows))])
        return rows.assign(near=near).loc[near > 0, ["component", "first", "second", "id", "near"]]
    return likely


def _confirmed_links(percent: int):
    """Links among the documents compared, each to the smallest one it reaches there."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        common, sizes = common_counts(sets), np.array([len(s) for s in sets])
        linked = np.concatenate([100 * common[part].astype(np.int64) >= percent * (sizes[part, None] + sizes - common[part])
                                 for part in strips(len(rows))])
        ids = rows["id"].to_numpy()
        pairs = pd.DataFrame({"a": ids, "b": ids[smallest_reachable(linked)]})
        return pairs[pairs["a"] != pairs["b"]]
    return links


def _links_to_pivots(members: DataFrame, likely) -> DataFrame:
    """Comparisons of every document with its block and with the pivots of its cluster."""
    resemblance = Window.partitionBy("component").orderBy(F.desc("near"), "id")
    wide = members.where("blocks > 1").select("component", "id", F.col("id").alias("group"), "low",
                                              F.col("block").alias("first"), F.col("block").alias("second"))
    pivots = (likely(wide).withColumn("place", F.row_number().over(resemblance)).where(F.col("place") <= PIVOTS)
              .select("id", F.lit(True).alias("pivot")))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    return (members.join(pivots, "id", "left")
            .withColumn("first", F.explode(F.when(F.col("pivot"), everywhere).otherwise(F.array("block"))))
            .select("component", "id", F.col("id").alias("group"), "low", "first", F.col("first").alias("second")))


def _links_still_missing(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Comparisons of the documents outside the largest group of their cluster with all of the cluster."""
    grouped = (members.where("blocks > 1").join(groups.select("node", F.col("component").alias("group")), F.col("id") == F.col("node"), "left")
               .withColumn("group", F.coalesce("group", "id")))
    sizes = grouped.groupBy("component", "group").agg(F.count("*").alias("size"))
    largest = (sizes.groupBy("component").agg(F.max_by("group", F.struct("size", "group")).alias("largest"),
                                              (1 - F.max("size") / F.sum("size")).alias("apart")).where("apart > 0"))
    placed = (grouped.join(largest, "component").withColumn("parts", F.ceil(F.col("apart") * F.col("blocks")))
              .withColumn("part", F.pmod(F.xxhash64("id"), "parts")))
    zero = F.lit(0).cast("long")
    with_parts = F.transform(F.sequence(zero, F.col("parts") - 1), lambda part: F.struct(part.alias("first"), F.col("block").alias("second")))
    with_blocks = F.transform(F.sequence(zero, F.col("blocks") - 1), lambda block: F.struct(F.col("part").alias("first"), block.alias("second")))
    met = F.when(F.col("group") == F.col("largest"), with_parts).otherwise(F.array_union(with_parts, with_blocks))
    return placed.select("component", "id", "group", "low", F.explode(met).alias("met")).select("component", "id", "group", "low", "met.*")


def near_duplicates(docs: DataFrame, lake: Lake, size: int = 5, percent: int = 80,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Documents are linked when ``100 * common shingles >= percent * all shingles``;
    ``component_id`` is the smallest id reachable over links, itself included, and
    ``kept`` marks the document of that id.  A text without words links with
    nothing.  Rows that repeat an id are one document; a row without id belongs
    to no component and is not kept.
    """
    rows = band_rows(percent)

    def sign(texts: pd.Series) -> pd.DataFrame:
        out = []
        for value in texts:
            found = shingles(value, size)
            low = minima(found)
            bands = _mixed(low[:len(low) // rows * rows].reshape(-1, rows))
            keys = np.arange(len(bands), dtype=np.uint64)
            for column in bands.T:
                keys = _mixed(keys + column)
            out.append((len(found), xxhash.xxh128_digest(found.tobytes()), keys.view(np.int64), packed_bits(low)))
        return pd.DataFrame(out, columns=["n", "content", "bands", "low"])

    def sets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: shingles(value, size).tobytes())

    source = in_text_batches(docs).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = F.pandas_udf(sign, "n long, content binary, bands array<long>, low binary")
    signatures = lake.replace(source.select("id", signed("text").alias("s")).select("id", "s.*"), "signatures")

    filled = signatures.where("n > 0 and id is not null")
    classes = lake.replace(filled.groupBy("content").agg(F.min("id").alias("first")), "classes")
    nodes = filled.join(classes.select(F.col("first").alias("id"), "content"), ["id", "content"], "left_semi")
    bands = nodes.select("id", F.explode("bands").alias("band"))
    meeting = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    clusters = connected_components(
        bands.join(meeting, "band").select(F.col("id").alias("a"), F.col("low").alias("b")), lake, "clusters")
    clusters = lake.replace(clusters, "clusters")

    members = nodes.select("id", "n", "low").dropDuplicates(["id"]).join(clusters, F.col("id") == F.col("node"))
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).alias("blocks"),
        ((F.count("*") < SMALL_CLUSTER) & (F.sum("n") < BLOCK_SHINGLES / PACKED_DOCUMENTS)).alias("small"))
    pack = -1 - F.pmod(F.xxhash64("component"), F.lit(clusters.count() // PACKED_DOCUMENTS + 1))
    members = lake.replace(members.join(blocks, "component").select(
        F.when(F.col("small"), pack).otherwise(F.col("component")).alias("component"),
        "id", "low", "blocks", F.pmod(F.xxhash64("id"), "blocks").alias("block")), "members")
    # Signatures are few bytes for the work they make, so tasks are not merged by size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def likely(compared: DataFrame) -> DataFrame:
        return compared.repartition(tasks, "component", "first", "second").groupBy("component", "first", "second").applyInPandas(
            _likely_links(percent), "component long, first long, second long, id long, near long")

    def confirmed(compared: DataFrame) -> DataFrame:
        return (likely(compared).join(source, "id")
                .select("component", "first", "second", "id", F.pandas_udf(sets, "binary")("text").alias("shingles"))
                .groupBy("component", "first", "second").applyInPandas(_confirmed_links(percent), "a long, b long"))

    reached = connected_components(confirmed(_links_to_pivots(members, likely)), lake, "groups")
    if not members.where("blocks > 1").isEmpty():
        missing = confirmed(_links_still_missing(members, reached))
        reached = connected_components(reached.select(F.col("node").alias("a"), F.col("component").alias("b")).union(missing),
                                       lake, "documents")

    named = classes.join(reached, F.col("first") == F.col("node"), "left").select(
        "content", F.coalesce("component", "first").alias("component_id"))
    return (signatures.join(named, "content", "left")
            .withColumn("component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")))
            .select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(doc_id) == F.col("component_id"), F.lit(False))))
