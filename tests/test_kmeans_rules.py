"""Rules of the integer k-means on small hand-made point sets."""

from __future__ import annotations

import math
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from centrum.operators import labelling
from centrum.operators.drift import nearest_previous
from centrum.operators.kernels import nearest_positions
from centrum.operators.spatial import CentroidSet, nearest_centroids, tree_of
from centrum.plans import kmeans
from centrum.sources import points as point_src


def weighted(spark, pts, dataset="d"):
    rows = [("f", i, dataset, f"{x},{y}", None, None) for i, (x, y) in enumerate(pts)]
    raw = spark.createDataFrame(
        rows, "file_name string, line_no long, dataset string, line string, observed_at timestamp, loaded_at timestamp"
    )
    return point_src.weighted_points(raw).persist()


def history(spark, pts, seeds, iterations, engine):
    w = weighted(spark, pts)
    run = kmeans.Run("r", "d", seeds, iterations, 0.5, stop_early=False)
    out = kmeans.fit(w, [run], engine=engine)["r"]
    steps = {}
    for it, o, cx, cy, n in out.history:
        steps.setdefault(it, []).append((cx, cy))
    return [steps[i] for i in sorted(steps)], out


CASES = [
    # points, seeds, centroids after each iteration (in ord order)
    ([(0, 0), (1, 0), (0, 1), (10, 10), (11, 10), (10, 13)], [(1, 1), (9, 9)],
     [[(0, 0), (10, 11)], [(0, 0), (10, 11)]]),
    ([(0, 0), (5, 0), (10, 0)], [(10, 0), (0, 0)], [[(0, 0), (7, 0)]]),
    # A later tie is broken by the byte order of the previous centroid's text.
    ([(4, 0), (8, 0), (10, 0)], [(9, 0), (10, 0)], [[(10, 0), (6, 0)], [(9, 0), (4, 0)], [(4, 0), (9, 0)]]),
    ([(-3, 3), (-4, 4)], [(0, 0)], [[(-3, 3)]]),
    ([(0, 0), (2, 2)], [(1, 1), (100, 100)], [[(1, 1)]]),
    ([(0, 0), (2, 2)], [(1, 1), (1, 1)], [[(1, 1)]]),
    ([(0, 0), (0, 1), (1, 0)], [(1, 1), (0, 0)], [[(0, 0), (0, 0)], [(0, 0)]]),
]


@pytest.mark.parametrize("engine", ["arrow", "jvm"])
@pytest.mark.parametrize("pts,seeds,expected", CASES)
def test_small_cases(spark, engine, pts, seeds, expected):
    got, _ = history(spark, pts, seeds, len(expected), engine)
    assert got == expected


def test_truncation_toward_zero():
    assert kmeans.trunc_div(-7, 2) == -3
    assert kmeans.trunc_div(7, 2) == 3
    assert kmeans.trunc_div(-8, 2) == -4


@pytest.mark.parametrize(
    "previous,current,threshold,drift,verdict",
    [
        ([(0, 0), (9, 9)], [(9, 9), (0, 0)], 0.5, 0.0, True),
        ([(0, 0), (9, 9)], [(0, 0)], 0.5, 0.0, True),
        ([(0, 0)], [(0, 0), (9, 9)], 0.5, 12.727922, False),
        ([(0, 0)], [(1, 0)], 0.7, 1.0, False),
        ([(0, 0)], [(3, 4)], 5, 5.0, True),
        ([(0, 0)], [], 0.5, None, True),
        ([], [(0, 0)], 0.5, None, False),
    ],
)
def test_convergence(previous, current, threshold, drift, verdict):
    assert kmeans.converged(current, previous, threshold) is verdict
    got = kmeans.max_drift(current, previous)
    assert (got is None and drift is None) or round(got, 6) == drift


def test_nearest_previous_equals_all_pairs():
    dice = random.Random(3)
    for size in (1, 2, 40):
        for scale in (3, 1000):
            now, before = ([[dice.randint(-scale, scale) / 2 for _ in range(3)] for _ in range(size)] for _ in range(2))
            assert nearest_previous(now, before, math.dist) == [min(math.dist(c, p) for p in before) for c in now]
    assert nearest_previous([(0, 0)], [], math.dist) == [math.inf]


@pytest.mark.parametrize("scale", [4, 10**9])
def test_centroid_blocks_do_not_change_labels(scale):
    """Many ties at the small scale; squared distances beyond exact doubles at the large one."""
    dice = np.random.default_rng(4)
    x, y, cx, cy = (dice.integers(-scale, scale, n) for n in (50, 50, 33, 33))
    expected = [min(range(33), key=lambda j: (int(x[i] - cx[j]) ** 2 + int(y[i] - cy[j]) ** 2, j)) for i in range(50)]
    for pairs in (1, 100, 350, 1 << 22):
        assert nearest_positions(x, y, cx, cy, pairs).tolist() == expected


def test_stop_counts_confirming_iteration(spark):
    pts = [(0, 0), (1, 0), (0, 1), (10, 10), (11, 10), (10, 13)]
    w = weighted(spark, pts)
    out = kmeans.fit(w, [kmeans.Run("r", "d", [(1, 1), (9, 9)], 50, 0.5)])["r"]
    assert (out.iterations, out.converged) == (2, True)
    again = kmeans.fit(w, [kmeans.Run("r", "d", [(0, 0), (10, 11)], 50, 0.5)])["r"]
    assert (again.iterations, again.converged) == (2, True)


def brute_force(pts, seeds, max_iter, threshold, stop_early):
    """Plain-Python model of the fit, point by point."""
    cur = list(seeds)
    it = 0
    verdict = False
    while True:
        it += 1
        groups = {}
        for x, y in pts:
            d = [(x - a) ** 2 + (y - b) ** 2 for a, b in cur]
            groups.setdefault(d.index(min(d)), []).append((x, y))
        order = sorted(groups, key=lambda o: f"{cur[o][0]},{cur[o][1]}")
        new = [(kmeans.trunc_div(sum(p[0] for p in groups[o]), len(groups[o])),
                kmeans.trunc_div(sum(p[1] for p in groups[o]), len(groups[o]))) for o in order]
        ok = kmeans.converged(new, cur, threshold)
        cur = new
        if stop_early and it >= 2 and ok:
            return cur, it, True
        if it >= max_iter:
            return cur, it, (not stop_early) and ok


@pytest.mark.parametrize("engine", ["arrow", "jvm"])
def test_matches_brute_force_on_table(spark, data_root, engine):
    raw = spark.read.parquet(f"{data_root}/sf0.001/point_lines.parquet")
    pts_df = point_src.valid_points(raw).where("dataset = 'drone_pads'")
    pts = [(r["x"], r["y"]) for r in pts_df.collect()]
    seeds = [pts[i] for i in (0, 7, 19, 33, 41)] + [pts[0]]
    w = point_src.weighted_points(raw.where("dataset = 'drone_pads'")).persist()
    for max_iter, stop in ((12, True), (6, False)):
        want = brute_force(pts, seeds, max_iter, 0.5, stop)
        out = kmeans.fit(w, [kmeans.Run("r", "drone_pads", seeds, max_iter, 0.5, stop)], engine=engine)["r"]
        assert ([(cx, cy) for _, cx, cy, _ in out.final], out.iterations, out.converged) == want


# Coordinates and centroids: few and many ties, centroids by tree and by grid, values too large for doubles.
SEARCHES = [(1, 1, 5), (100, 3, 4), (1000, 50, 20), (3000, 200, 10**4), (3000, 2000, 10**4), (2000, 2000, 40), (3000, 700, 2**24),
            (500, 40, 2**31 - 1), (500, 900, 2**31 - 1), (0, 40, 10)]


@pytest.mark.parametrize("n, k, scale", SEARCHES)
def test_search_equals_full_scan(n, k, scale):
    dice = np.random.default_rng(n + k)
    (x, y), (cx, cy) = dice.integers(-scale, scale, (2, n)), dice.integers(-scale, scale, (2, k))
    cx[-1], cy[-1] = cx[0], cy[0]
    x[5:6] = 2**31 - 1
    found, few = nearest_centroids(x, y, [CentroidSet(cx, cy), CentroidSet(cx[:7], cy[:7])])
    if n:
        assert (found == nearest_positions(x, y, cx, cy)).all() and (few == nearest_positions(x, y, cx[:7], cy[:7])).all()


def test_more_centroids_take_hardly_more_comparisons():
    dice = np.random.default_rng(0)
    x, y = dice.integers(0, 10_000, (2, 10_000))
    compared = []
    for k in (10, 1000, 100_000):
        tree = tree_of(x, y)[1]
        tree.search(CentroidSet(*dice.integers(0, 10_000, (2, k))))
        compared.append(tree.compared)
    assert compared[0] < 10_000 * 10 / 5 and compared[2] < 3 * compared[1] < 10_000 * 100


def test_settled_points_skip_the_search(spark):
    dice = random.Random(5)
    pts = [(round(dice.gauss(cx, 60)), round(dice.gauss(cy, 60))) for cx in (0, 900, 2000) for cy in (0, 700) for _ in range(600)]
    seeds = [(i * 300, i * 100) for i in range(8)]
    got, out = history(spark, pts, seeds, 12, "arrow")
    assert (got, out.iterations) == (history(spark, pts, seeds, 12, "jvm")[0], 12)
    assert 0 < out.compared < len(set(pts)) * 6 * 12 / 2


def test_blocks_within_one_cluster_are_not_unpacked():
    """Their sums are enough, so an iteration reads no points far from a border between clusters."""
    dice = np.random.default_rng(5)
    x, y = dice.integers(0, 100, (2, 5000))
    x[2500:] += 10_000
    w = np.full(5000, 3)
    batch = pa.RecordBatch.from_pydict({"dataset": ["d"] * 5000, "x": x, "y": y, "w": w})
    blocks = pa.Table.from_batches(labelling.point_blocks(iter([batch])))
    shared = SimpleNamespace(value={"d": [("r", CentroidSet(np.array([50, 10_050]), np.array([50, 50])))]})
    border = next(i for i, (x0, x1) in enumerate(zip(blocks["x0"].to_pylist(), blocks["x1"].to_pylist())) if x0 < 5000 < x1)
    for name in "xyw":
        packed = [value if i == border else None for i, value in enumerate(blocks[name].to_pylist())]
        blocks = blocks.set_column(blocks.column_names.index(name), name, pa.array(packed, pa.binary()))
    sums = pa.Table.from_batches(labelling.make_partial_sums(shared)(iter(blocks.combine_chunks().to_batches()))).to_pylist()
    assert [(r["sx"], r["sy"], r["n"]) for r in sums if r["ord"] >= 0] == [
        (3 * x[half].sum(), 3 * y[half].sum(), 7500) for half in (slice(2500), slice(2500, None))]


def test_points_of_large_inputs_are_brought_near_each_other(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SORTED_POINTS", 100)
    dice = random.Random(6)
    pts = list({(dice.randint(-500, 500), dice.randint(-500, 500)) for _ in range(900)})
    w = weighted(spark, pts)
    spans = [r["span"] for r in kmeans.near_together(w).groupBy(F.spark_partition_id()).agg((F.max("x") - F.min("x")).alias("span")).collect()]
    assert len(spans) >= len(pts) / 100 and max(spans) < 500
    runs = [kmeans.Run(str(k), "d", pts[:k], 20, 0.5) for k in (2, 7, 600)]
    assert {r: o.final for r, o in kmeans.fit(w, runs).items()} == {r: o.final for r, o in kmeans.fit(w, runs, engine="jvm").items()}
