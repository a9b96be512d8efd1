"""Groups of similar rows, found by k-means."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.lake import Lake

# A cell's side, as a part of the standard deviation.
CELL = 0.01
# Starting points tried; k-means only improves the one it is given.
STARTS = 8
# Below so many cells, starting points are drawn at random: the guided choice may find fewer than wanted, which Spark can't handle.
FEW_CELLS = 1000


def with_clusters(rows: DataFrame, measures: list[str], k: int, lake: Lake) -> DataFrame:
    """The rows with ``cluster``, a number from 1 to ``k``, such that rows of a cluster have similar measures.

    Measures count in standard deviations from their mean; none may be NULL.  The
    clusters are found on small cells of similar rows, each weighted by its rows,
    so the many passes of k-means don't read the rows again.  With fewer different
    rows than ``k`` there are fewer clusters.
    """
    stats = rows.agg(*(f(F.col(m).cast("double")).alias(f"{name}_{m}") for m in measures
                       for name, f in (("mean", F.avg), ("deviation", F.stddev_pop)))).first()
    if stats[f"mean_{measures[0]}"] is None:
        return rows.withColumn("cluster", F.lit(1))
    scaled = [(F.col(m).cast("double") - stats[f"mean_{m}"]) / (stats[f"deviation_{m}"] or 1.0) for m in measures]
    places = [f"_place_{i}" for i in range(len(measures))]
    placed = rows.select("*", *(value.alias(place) for value, place in zip(scaled, places)))
    cells = lake.replace(placed.groupBy(*(F.round(F.col(p) / CELL).alias(f"_cell{p}") for p in places))
                         .agg(F.count(F.lit(1)).cast("double").alias("weight"), *(F.avg(p).alias(p) for p in places)), "cells")
    count = cells.count()
    if count == 1 or k == 1:
        return rows.withColumn("cluster", F.lit(1))
    vectors = VectorAssembler(inputCols=places, outputCol="_vector")
    training = vectors.transform(cells).select("_vector", "weight").persist()

    def fitted(seed: int):
        return KMeans(featuresCol="_vector", predictionCol="_cluster", weightCol="weight", k=min(k, count), seed=seed, maxIter=100,
                      initMode="random" if count < FEW_CELLS else "k-means||").fit(training)

    with ThreadPoolExecutor(max_workers=4) as pool:
        best = min(pool.map(fitted, range(STARTS)), key=lambda model: model.summary.trainingCost)
    training.unpersist()
    return best.transform(vectors.transform(placed)).select(*rows.columns, (F.col("_cluster") + 1).alias("cluster"))
