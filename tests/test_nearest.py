"""The nearest place for every point, against all pairs."""

from __future__ import annotations

import random

import pytest

from centrum.operators.drift import centroid_drift
from centrum.operators.nearest import nearest_places

POINTS, PLACES = "g string, id long, x long, y long", "g string, px long, py long, kind string"


@pytest.mark.parametrize("limits", [(None, None), (12, 30)])
def test_nearest_place_of_every_point(spark, limits):
    dice = random.Random(4)
    at = lambda reach: (dice.randint(0, reach), dice.randint(0, reach))
    places = [("a", *at(60), kind) for kind in "nnnnss" for _ in range(40)] + [("b", 2**31 - 1, -2**31, "n"), ("b", 3, 3, "n")]
    # Points amid the places, far away from all, in one spot, and with a key that has no place.
    points = [("a", i, *at(80)) for i in range(300)] + [("a", 300, -10**6, 5), ("a", 301, 2**31 - 1, 2**31 - 1)]
    points += [("a", 400 + i, 7, 7) for i in range(90)] + [("b", 500, -2**31, 2**31 - 1), ("c", 501, 1, 1)]
    found = nearest_places(
        spark.createDataFrame(points, POINTS), spark.createDataFrame(places + places[:9], PLACES), ["id"], ["g"], *limits).collect()
    wanted = {}
    for g, i, x, y in points:
        near = min((((x - px) ** 2 + (y - py) ** 2, px, py, kind) for k, px, py, kind in places if k == g), default=None)
        wanted[i] = near and (*near[1:], round(near[0] ** 0.5, 3))
    assert {r["id"]: None if r["px"] is None else (r["px"], r["py"], r["kind"], round(r["distance"], 3)) for r in found} == wanted
    assert len(found) == len(points)


def test_no_places_at_all(spark):
    points, places = spark.createDataFrame([("a", 1, 2, 3)], POINTS), spark.createDataFrame([], PLACES).drop("g")
    assert [tuple(r) for r in nearest_places(points, places, ["id"]).select("id", "px", "distance").collect()] == [(1, None, None)]


def test_drift_of_sets_too_large_for_an_array(spark):
    dice = random.Random(8)
    rows = [(run, i, o, dice.randint(-50, 50), dice.randint(-50, 50)) for run in "ab" for i in (1, 2, 4, 5) for o in range(30)]
    centroids = spark.createDataFrame(rows, "run_id string, iteration int, ord int, cx long, cy long")
    drifts = lambda limit: sorted((*r[:5], round(r[5], 9)) for r in centroid_drift(centroids, ["run_id"], limit).collect())
    assert drifts(10) == drifts(100) and len(drifts(100)) == 2 * 2 * 30
