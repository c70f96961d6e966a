"""Groups of similar rows by k-means."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STARTS = 4


def squared_distance(terms: list[str], point: np.ndarray) -> Column:
    """Squared Euclidean distance of a row to a point."""
    gaps = [F.col(f"`{t}`") - F.lit(float(p)) for t, p in zip(terms, point)]
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])


def nearest(terms: list[str], points: np.ndarray) -> Column:
    """Place (from 0) of the point nearest to a row; the first one of equally near points."""
    return F.array_min(F.array(*[F.struct(squared_distance(terms, p).alias("d"), F.lit(i).alias("i"))
                                 for i, p in enumerate(points)]))["i"]


def cluster_points(rows: DataFrame, terms: list[str], k: int, starts: int = STARTS) -> np.ndarray:
    """Points that split ``rows`` into ``k`` groups of nearest rows with small squared distances to the group's mean.

    The best of several random starts is taken.  With fewer than ``k`` different rows, each is a group of its own.
    ``rows`` must have no nulls in ``terms``; it is read many times, so it should be a stored table.
    """
    vectors = VectorAssembler(inputCols=terms, outputCol="vector").transform(rows).select("vector")
    models = [KMeans(featuresCol="vector", k=k, seed=seed, maxIter=40).fit(vectors) for seed in range(starts)]
    points = np.array(min(models, key=lambda m: m.summary.trainingCost).clusterCenters())
    while True:
        # A start can end with too few groups; the row farthest from its group's mean then founds another one.
        placed = rows.withColumn("__at", nearest(terms, points))
        found = placed.groupBy("__at").agg(*[F.avg(f"`{t}`") for t in terms]).orderBy("__at").collect()
        if len(found) >= k:
            return points
        points = np.array([r[1:] for r in found], dtype=float)
        gap = F.array_min(F.array(*[squared_distance(terms, p) for p in points]))
        far = rows.agg(F.max(F.struct(gap.alias("gap"), *[F.col(f"`{t}`") for t in terms])).alias("row")).first()["row"]
        if far["gap"] <= 1e-18:
            return points
        points = np.vstack([points, far[1:]])
