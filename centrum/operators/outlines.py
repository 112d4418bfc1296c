"""Convex outlines of clusters of integer points.

Each task reduces its points of a cluster to their hull, which has few corners however many
points there are. Hulls of hulls are then merged in two steps, so that no task gets
the hulls of all others for a large cluster. Corners are compared in exact integers.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CORNERS_SCHEMA = "run_id string, ord int, x array<long>, y array<long>, n_points long"
MERGE_PARTS = 64

Point = tuple[int, int]


def _half(points: Sequence[Point]) -> list[Point]:
    """The corners on the right-hand side of the way through ``points``, which are in order."""
    corners: list[Point] = []
    for x, y in points:
        while len(corners) > 1:
            (ax, ay), (bx, by) = corners[-2:]
            if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                break
            corners.pop()
        corners.append((x, y))
    return corners


def convex_hull(x: np.ndarray, y: np.ndarray) -> list[Point]:
    """The corners counter-clockwise from the one with the least x, then y.

    Points on one line have two, equal points one."""
    order = np.lexsort((y, x))
    x, y = x[order], y[order]
    # Of the points with one x, only the lowest and the highest can be corners.
    ends = np.diff(x, prepend=x[0] - 1) > 0
    ends |= np.append(ends[1:], True)
    points = sorted(set(zip(x[ends].tolist(), y[ends].tolist())))
    return points if len(points) < 2 else _half(points)[:-1] + _half(points[::-1])[:-1]


def double_area(corners: Sequence[Point]) -> int:
    """Twice the area of a polygon whose corners run counter-clockwise."""
    return sum(ax * by - bx * ay for (ax, ay), (bx, by) in zip(corners, [*corners[1:], *corners[:1]]))


def task_hulls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hull per run and cluster in the task, from rows of points or of earlier hulls."""
    found: dict[tuple[str, int], tuple[list[Point], int]] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        runs, ords = batch.column("run_id").dictionary_encode(), batch.column("ord").to_numpy()
        keys, inverse = np.unique(np.stack([runs.indices.to_numpy(), ords], axis=1), axis=0, return_inverse=True)
        for i, (run, ord_) in enumerate(keys.tolist()):
            part = batch.take(pa.array(np.nonzero(inverse.ravel() == i)[0]))
            x, y = (part.column(c).flatten().to_numpy() for c in ("x", "y"))
            key = runs.dictionary[run].as_py(), ord_
            corners, n = found.get(key, ([], 0))
            if corners:
                x, y = (np.append(v, old) for v, old in zip((x, y), zip(*corners)))
            found[key] = convex_hull(x, y), n + int(part.column("n_points").to_numpy().sum())
    columns = [[r for r, _ in found], [o for _, o in found], *([[p[i] for p in c] for c, _ in found.values()] for i in (0, 1)), [n for _, n in found.values()]]
    kinds = [pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["run_id", "ord", "x", "y", "n_points"])


def _drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in task_hulls(batches):
        rows = [(r["run_id"], r["ord"], r["n_points"], list(zip(r["x"], r["y"]))) for r in batch.to_pylist()]
        columns = [[r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows], ["|".join(f"{x},{y}" for x, y in r[3]) for r in rows], [double_area(r[3]) / 2 for r in rows]]
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["run_id", "ord", "n_points", "outline", "area"])


def outlines(labelled: DataFrame) -> DataFrame:
    """``run_id, ord, n_points, outline, area`` of labelled, weighted points
    (``run_id, ord, x, y, w``); an outline is ``x,y|x,y|...``."""
    points = labelled.select("run_id", "ord", F.array("x").alias("x"), F.array("y").alias("y"), F.col("w").alias("n_points"))
    hulls = points.mapInArrow(task_hulls, CORNERS_SCHEMA).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGE_PARTS)))
    merged = hulls.repartition("run_id", "ord", "part").drop("part").mapInArrow(task_hulls, CORNERS_SCHEMA)
    return merged.repartition("run_id", "ord").mapInArrow(_drawn, "run_id string, ord int, n_points long, outline string, area double")
