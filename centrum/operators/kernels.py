"""Arrow-batched numpy kernels for the hot loop of k-means.

Spark's higher-order functions are interpreted, at roughly a microsecond per
point-centroid pair, and an iteration touches every point once per centroid of
every run on its data set. These kernels do the same arithmetic vectorised
inside ``mapInArrow`` tasks. Spark still partitions the points, ships the
centroid sets once per executor as a broadcast variable (its size is checked by
the caller) and merges the per-task partial sums in a grouped aggregate.

Exactness: squared distances are compared in float64, which is exact below
2^53, and a larger true value never rounds below 2^53; a point whose best value
is not below that bound is recomputed with Python integers. ``argmin`` returns
the first minimum, so ties go to the lowest position (the lowest ``ord``).
Per-task sums are int64; the merge across tasks uses Spark's checked 64-bit
``sum``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship these functions by value: executors then need only numpy and pyarrow,
# not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXACT_DOUBLE = float(2**53)

# Most point-centroid pairs held at once: 32 MB an array, whatever the number of centroids.
PAIRS = 1 << 22


def nearest_positions(x: np.ndarray, y: np.ndarray, cx: np.ndarray, cy: np.ndarray, pairs: int = PAIRS) -> np.ndarray:
    """Index of the nearest centroid for every point; ties to the lowest index.

    Centroids are worked through in blocks of at most ``pairs`` pairs with the points,
    or one by one where there are more points than that."""
    width = max(1, pairs // max(1, len(x)))
    px, py = x.astype(np.float64)[:, None], y.astype(np.float64)[:, None]
    best, least = np.zeros(len(x), np.int64), np.full(len(x), np.inf)
    for start in range(0, len(cx), width):
        dx = px - cx[start:start + width].astype(np.float64)
        dy = py - cy[start:start + width].astype(np.float64)
        d2 = dx * dx + dy * dy
        at = np.argmin(d2, axis=1)
        found = d2[np.arange(len(x)), at]
        closer = found < least
        best[closer], least[closer] = at[closer] + start, found[closer]
    far = least >= EXACT_DOUBLE
    if far.any():
        cxl = [int(v) for v in cx]
        cyl = [int(v) for v in cy]
        for i in np.nonzero(far)[0]:
            px, py = int(x[i]), int(y[i])
            dists = [(px - a) ** 2 + (py - b) ** 2 for a, b in zip(cxl, cyl)]
            best[i] = dists.index(min(dists))
    return best


DISTANCE_SUMS_SCHEMA = "grp string, own long, pkey string, cluster long, s double, wsum long"


def _distance_sums(pts: np.ndarray, mem: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Per point, the weighted sum of Euclidean distances to all members.

    Squared differences are added position by position in one buffer, in
    place, to keep memory traffic to a few passes over the pair matrix."""
    sq = np.subtract.outer(pts[:, 0], mem[:, 0])
    sq *= sq
    for j in range(1, pts.shape[1]):
        d = np.subtract.outer(pts[:, j], mem[:, j])
        d *= d
        sq += d
    np.sqrt(sq, out=sq)
    return sq @ w


# Point rows held by ``block_distance_sums`` before it emits them.
FLUSH_POINTS = 200_000


def _flush(acc: dict) -> pa.RecordBatch:
    grp, own, key, cluster, sums, wsum = [], [], [], [], [], []
    for (g, _, c), (p_own, p_key, s, w) in acc.items():
        n = len(s)
        grp += [g] * n
        own.append(p_own)
        key.append(p_key)
        cluster.append(np.full(n, c, np.int64))
        sums.append(s)
        wsum.append(np.full(n, w, np.int64))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(grp, pa.string()),
            pa.concat_arrays(own).cast(pa.int64()),
            pa.concat_arrays(key).cast(pa.string()),
            pa.array(np.concatenate(cluster), pa.int64()),
            pa.array(np.concatenate(sums), pa.float64()),
            pa.array(np.concatenate(wsum), pa.int64()),
        ],
        names=["grp", "own", "pkey", "cluster", "s", "wsum"],
    )


def block_distance_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each (point block, member chunk) row, every point's weighted sum of
    Euclidean distances to the chunk's members, added up over the chunks of the
    same block and cluster that this task sees.

    Input columns: ``grp``, ``_block``; ``p_own`` (list<long>), ``p_key``
    (list<string>), ``p_c`` (list<list<double>>) for the block's points;
    ``cluster``, ``m_c`` (list<list<double>>) and ``m_w`` (list<long>) for the
    chunk. Output rows ``grp, own, pkey, cluster, s, wsum`` are partial sums per
    point and cluster; the caller adds up partials from different tasks.
    """
    acc: dict = {}
    held = 0
    for batch in batches:
        cols = {name: batch.column(name) for name in batch.schema.names}
        for i in range(batch.num_rows):
            n_p = len(cols["p_own"][i])
            n_m = len(cols["m_w"][i])
            if n_p == 0 or n_m == 0:
                continue
            p_c = cols["p_c"][i].values.flatten()
            m_c = cols["m_c"][i].values.flatten()
            dim = len(p_c) // n_p
            pts = np.asarray(p_c.to_numpy(zero_copy_only=False), np.float64).reshape(n_p, dim)
            mem = np.asarray(m_c.to_numpy(zero_copy_only=False), np.float64).reshape(n_m, dim)
            w = np.asarray(cols["m_w"][i].values.to_numpy(zero_copy_only=False), np.float64)
            sums = _distance_sums(pts, mem, w)
            key = (cols["grp"][i].as_py(), cols["_block"][i].as_py(), cols["cluster"][i].as_py())
            entry = acc.get(key)
            if entry is None:
                acc[key] = [cols["p_own"][i].values, cols["p_key"][i].values, sums, int(w.sum())]
                held += n_p
            else:
                entry[2] = entry[2] + sums
                entry[3] += int(w.sum())
            if held >= FLUSH_POINTS:
                yield _flush(acc)
                acc, held = {}, 0
    if acc:
        yield _flush(acc)


VECTOR_SUMS_SCHEMA = "centroid_set string, cluster_id int, n long, sums array<double>"


def nearest_vectors(feats: np.ndarray, cents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid row and squared distance for every vector.

    Squared differences are added position by position, in order, exactly as
    the Spark expression ``aggregate(zip_with(...))`` adds them, so distances
    and ties agree bit for bit; ``argmin`` keeps the first (lowest) row."""
    d2 = np.zeros((feats.shape[0], cents.shape[0]))
    for j in range(feats.shape[1]):
        d = np.subtract.outer(feats[:, j], cents[:, j])
        d *= d
        d2 += d
    best = np.argmin(d2, axis=1)
    return best, d2[np.arange(feats.shape[0]), best]


def make_vector_partial_sums(sets_broadcast):
    """Build the ``mapInArrow`` function of one vector k-means iteration.

    ``sets_broadcast.value`` is a list of ``(centroid_set, ids int array,
    centroids float64 (k, dim))`` with ids ascending. Input batches carry
    ``features`` (list<double> of one length); the function emits one partial
    ``(centroid_set, cluster_id, n, sums)`` per set and centroid this task hit.
    """

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = sets_broadcast.value
        counts: dict[str, np.ndarray] = {}
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            flat = batch.column("features").flatten().to_numpy(zero_copy_only=False)
            feats = np.asarray(flat, np.float64).reshape(batch.num_rows, -1)
            for name, ids, cents in sets:
                k = len(ids)
                if k == 0:
                    continue
                pos, _ = nearest_vectors(feats, cents)
                if name not in counts:
                    counts[name] = np.zeros(k, np.int64)
                    totals[name] = np.zeros((k, feats.shape[1]))
                counts[name] += np.bincount(pos, minlength=k)
                for j in range(feats.shape[1]):
                    totals[name][:, j] += np.bincount(pos, weights=feats[:, j], minlength=k)
        names, cluster_ids, ns, sums = [], [], [], []
        for name, ids, _ in sets:
            if name not in counts:
                continue
            for i in np.nonzero(counts[name])[0]:
                names.append(name)
                cluster_ids.append(int(ids[i]))
                ns.append(int(counts[name][i]))
                sums.append(totals[name][i].tolist())
        if names:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names, pa.string()),
                    pa.array(cluster_ids, pa.int32()),
                    pa.array(ns, pa.int64()),
                    pa.array(sums, pa.list_(pa.float64())),
                ],
                names=["centroid_set", "cluster_id", "n", "sums"],
            )

    return partial_sums
