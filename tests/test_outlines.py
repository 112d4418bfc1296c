"""Outlines of clusters and repaired vectors, against plain versions of each."""

from __future__ import annotations

import math
import os
import random
from fractions import Fraction

from centrum.operators.outlines import convex_hull, double_area, outlines
from centrum.plans import clustering


def turns(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def test_outlines_hold_all_points_tightly(spark):
    dice = random.Random(6)
    clusters = {0: [(5, 5)], 1: [(3, 3)] * 4, 2: [(i, 2 * i) for i in (4, 1, 9, 1)], 3: [(0, 0), (4, 0), (4, 4), (0, 4), (2, 0), (4, 2), (2, 2)], 5: [(2, y) for y in range(7)]}
    clusters[4] = [(dice.randint(-50, 50), dice.randint(-2**31, 2**31 - 1)) for _ in range(500)]
    rows = [("r", o, x, y, 2) for o, points in clusters.items() for x, y in points]
    found = {r["ord"]: r for r in outlines(spark.createDataFrame(rows, "run_id string, ord int, x long, y long, w long").repartition(7)).collect()}
    assert {o: found[o]["outline"] for o in (0, 1, 2, 3, 5)} == {0: "5,5", 1: "3,3", 2: "1,2|9,18", 3: "0,0|4,0|4,4|0,4", 5: "2,0|2,6"}
    assert {o: found[o]["area"] for o in (0, 1, 2, 3, 5)} == {0: 0, 1: 0, 2: 0, 3: 16, 5: 0}
    assert {o: r["n_points"] for o, r in found.items()} == {o: 2 * len(points) for o, points in clusters.items()}
    corners = [tuple(map(int, c.split(","))) for c in found[4]["outline"].split("|")]
    sides = list(zip(corners, corners[1:] + corners[:1]))
    assert corners[0] == min(corners) and set(corners) <= set(clusters[4])
    assert all(turns(a, b, p) >= 0 for a, b in sides for p in clusters[4])
    assert all(turns(a, b, c) > 0 for (a, b), (_, c) in zip(sides, sides[1:] + sides[:1]))
    assert found[4]["area"] == float(Fraction(double_area(corners), 2))


def test_outlines_count_the_points_of_the_clusters(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    finals = {(r["run_id"], r["ord"]): r["n_points"] for r in clustering.configured_runs(spark, small).collect() if r["variant"] == "cluster"}
    found = clustering.cluster_outlines(spark, small).collect()
    # A cluster's size after the last update may differ a little from that by final centroids.
    assert {(r["run_id"], r["ord"]) for r in found} <= finals.keys()
    assert sum(r["n_points"] for r in found) == sum(finals.values())
