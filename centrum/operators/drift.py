"""Centroid drift between successive iterations and the convergence test.

Drift of a centroid is its distance to the nearest centroid of the iteration
before, identity ignored. A pair of iterations converges when the greatest
drift is within the threshold, inclusive (a directed Hausdorff distance, so a
previous centroid with no current one nearby does not matter).

Each iteration's previous set is gathered into one array (k elements) and
joined to the current centroids on ``(run, iteration)``, so no
centroid-by-centroid rows are stored. Sets too large for that are cut into tiles
of the plane and searched there (``centrum.operators.nearest``).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.geometry import nearest_distance, with_nearest
from centrum.operators.nearest import nearest_places


def nearest_previous(current: Sequence, previous: Sequence, distance: Callable) -> list[float]:
    """Distance from each current centroid to the nearest previous one; infinite if there is none.

    For the few rows per run that steer a fit. Previous centroids are sorted by their first
    coordinate and searched outwards from the current one, until that coordinate alone is
    farther away than the best so far. This gives the same minimum as comparing all pairs."""
    ordered = sorted(previous)
    drifts = []
    for c in current:
        at, best = bisect_left(ordered, c), math.inf
        for side in (range(at, len(ordered)), range(at - 1, -1, -1)):
            for i in side:
                if abs(ordered[i][0] - c[0]) > best:
                    break
                best = min(best, distance(c, ordered[i]))
        drifts.append(best)
    return drifts


# Most previous centroids gathered into one array: about 2.4 MB a row.
ARRAY_CENTROIDS = 100_000


def centroid_drift(centroids: DataFrame, key: Sequence[str], limit: int = ARRAY_CENTROIDS) -> DataFrame:
    """Per centroid of iteration i (where i-1 exists): key, iteration, ord, cx, cy, drift.

    ``centroids`` holds ``key..., iteration, ord, cx, cy``.
    """
    largest = centroids.groupBy(*key, "iteration").count().agg(F.max("count")).first()[0]
    if (largest or 0) > limit:
        return _drift_in_tiles(centroids, key)
    previous = (
        centroids.groupBy(*key, "iteration")
        .agg(F.array_sort(F.collect_list(F.struct("ord", "cx", "cy"))).alias("centroids"))
        .withColumn("iteration", F.col("iteration") + 1)
    )
    current = centroids.select(*key, "iteration", "ord", "cx", "cy")
    joined = current.withColumn("x", F.col("cx")).withColumn("y", F.col("cy")).join(
        previous, [*key, "iteration"]
    )
    return with_nearest(joined).select(
        *key,
        F.col("iteration").cast("int").alias("iteration"),
        "ord",
        "cx",
        "cy",
        nearest_distance(F.col("_best")).alias("drift"),
    )


def _drift_in_tiles(centroids: DataFrame, key: Sequence[str]) -> DataFrame:
    group = [*key, "iteration"]
    before = centroids.select(*key, (F.col("iteration") + 1).cast("int").alias("iteration"), F.col("cx").alias("before_x"), F.col("cy").alias("before_y"))
    current = centroids.select(*key, F.col("iteration").cast("int").alias("iteration"), "ord", F.col("cx").alias("x"), F.col("cy").alias("y"))
    return nearest_places(current, before, [*group, "ord"], group).where(F.col("distance").isNotNull()).select(
        *group, "ord", F.col("x").alias("cx"), F.col("y").alias("cy"), F.col("distance").alias("drift"))


def pair_convergence(drift: DataFrame, key: Sequence[str], thresholds: DataFrame) -> DataFrame:
    """Per (key, iteration): threshold, max_drift and converged.

    ``thresholds`` maps ``key`` to ``threshold``."""
    return (
        drift.groupBy(*key, "iteration")
        .agg(F.max("drift").alias("max_drift"))
        .join(thresholds, list(key))
        .select(
            *key,
            "iteration",
            "threshold",
            "max_drift",
            (F.col("max_drift") <= F.col("threshold")).alias("converged"),
        )
    )
