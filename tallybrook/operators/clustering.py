"""Repeatable k-means for profiles of a few shares between 0 and 1.

MLlib's k-means draws its starting centres per partition, so the same rows can be grouped
differently on another cluster. Here the start comes from a coarse histogram of the profiles, and
all sums are exact decimals. Being nearly converged, it needs only a pass or two over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from tallybrook.storage import truncate_lineage

# The histogram has at most this many cells, whatever the number of rows.
HISTOGRAM_CELLS = 400_000

HISTOGRAM_RESTARTS = 6
HISTOGRAM_MAX_ITERATIONS = 100
SEED = 7

# The passes over the rows end when no centre moves further than this.
TOLERANCE = 0.004


def cluster_profiles(
    rows: DataFrame, shares: Sequence[str], clusters: int
) -> DataFrame:
    """Add ``cluster_no``, from 0. All clusters are used if there are enough distinct profiles."""
    rows = truncate_lineage(rows)
    centres = _init_centroids(rows, shares, clusters)
    if not centres:
        return rows.withColumn("cluster_no", lit(0))
    profile = array(*shares)
    while True:
        assigned = rows.withColumn(
            "cluster_no", expr(_nearest_centroid_sql(shares, centres))
        )
        found = sorted(
            assigned.groupBy("cluster_no")
            .agg(
                expr(_mean(shares)),
                F.min(profile).alias("low"),
                F.max(profile).alias("high"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in found]
        outliers = [cluster.high for cluster in found if cluster.low != cluster.high]
        if len(found) < clusters and outliers:
            means.append(outliers[0])
        elif len(found) == len(centres):
            if np.linalg.norm(np.subtract(means, centres), axis=1).max() <= TOLERANCE:
                return assigned
        centres = means


def _mean(shares: Sequence[str]) -> str:
    means = (
        f"double(sum(CAST({share} AS decimal(18, 17)))) / count(*)" for share in shares
    )
    return f"array({', '.join(means)}) AS mean"


def _nearest_centroid_sql(shares: Sequence[str], centres: list[list[float]]) -> str:
    options = []
    for number, centre in enumerate(centres):
        terms = (
            f"pow({share} - {at!r}D, 2)"
            for share, at in zip(shares, centre, strict=True)
        )
        options.append(f"struct({' + '.join(terms)} AS distance, {number} AS number)")
    return f"array_min(array({', '.join(options)})).number"


def _init_centroids(
    rows: DataFrame, shares: Sequence[str], clusters: int
) -> list[list[float]]:
    steps = int(HISTOGRAM_CELLS ** (1 / len(shares))) - 1
    cell = [expr(f"floor({share} * {steps})") for share in shares]
    histogram = rows.groupBy(*cell).agg(expr(_mean(shares)), expr("count(*) AS weight"))
    cells = sorted(histogram.select("mean", "weight").collect())
    if len(cells) <= clusters:
        return [mean for mean, _ in cells]
    points, weights = (
        np.array(column, dtype=float) for column in zip(*cells, strict=True)
    )
    random = np.random.default_rng(SEED)
    fits = [
        _fit_weighted_kmeans(points, weights, clusters, random)
        for _ in range(HISTOGRAM_RESTARTS)
    ]
    return sorted(min(fits)[1])


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, clusters: int, random: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """The cost and centres of weighted k-means from one random start."""
    centres = random.choice(points, clusters, replace=False, p=weights / weights.sum())
    for _ in range(HISTOGRAM_MAX_ITERATIONS):
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        members = np.eye(clusters)[distances.argmin(axis=1)].T * weights
        sizes = members.sum(axis=1, keepdims=True)
        moved = np.divide(members @ points, sizes, out=centres.copy(), where=sizes > 0)
        if np.allclose(moved, centres):
            break
        centres = moved
    return float(weights @ distances.min(axis=1)), centres.tolist()
