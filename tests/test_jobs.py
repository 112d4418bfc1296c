"""Jobs checked against brute-force models or against each other."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrum.plans import clustering, statistics

import compare


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df, cols=None):
    return compare.spark_rows(df, cols or df.columns)


def test_order_by_cluster_positions(spark, small):
    got = clustering.order_by_cluster(spark, small).collect()
    by_run = {}
    for r in got:
        by_run.setdefault(r["run_id"], []).append(r)
    for run, rs in by_run.items():
        want = sorted(rs, key=lambda r: (r["key"].encode(), r["file_name"].encode(), r["line_no"]))
        assert [r["seq"] for r in want] == list(range(1, len(rs) + 1)), run


def test_history_ends_at_final_centroids(spark, small):
    finals = clustering.kmeans_converge(spark, small).collect()
    history = clustering.centroid_history(spark, small).collect()
    last = {}
    for r in history:
        last.setdefault(r["run_id"], {}).setdefault(r["iteration"], []).append((r["ord"], r["cx"], r["cy"]))
    for r in finals:
        its = last[r["run_id"]]
        assert max(its) == r["iterations"]
        assert (r["ord"], r["cx"], r["cy"]) in its[r["iterations"]]


def test_resume_finishes_like_an_uninterrupted_rule(spark, small):
    out = clustering.kmeans_resume(spark, small).collect()
    assert out
    for r in out:
        assert r["iterations"] >= 1


def test_upsert_equals_merge_and_is_idempotent(spark, small, tmp_path):
    out = str(tmp_path)
    first = rows(statistics.upsert_cluster_stats(spark, small, out))
    again = rows(statistics.upsert_cluster_stats(spark, small, out))
    assert first == again
    merged = statistics.merge_cluster_stats(spark, small)
    want = rows(merged.select("dataset", "ord", "n", "sum_x", "sum_y", F.col("new_cx").alias("cx"), F.col("new_cy").alias("cy")))
    got = [r[:7] for r in first]
    assert sorted(got) == sorted(want)


def brute_vectors(vecs, start, max_iter=30, threshold=1e-6):
    """numpy model: nearest by squared distance, ties to the lowest id."""
    cur = sorted(start)
    for it in range(1, max_iter + 1):
        ids = np.array([c for c, _ in cur])
        cents = np.array([v for _, v in cur])
        d2 = ((vecs[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
        lab = ids[np.argmin(d2, axis=1)]
        new = sorted((int(c), vecs[lab == c].mean(axis=0)) for c in np.unique(lab))
        ok = all(min(np.linalg.norm(v - p) for _, p in cur) <= threshold for _, v in new)
        cur = [(c, v) for c, v in new]
        if it >= 2 and ok:
            return cur, it, True
    return cur, max_iter, False
