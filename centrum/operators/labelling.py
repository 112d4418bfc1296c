"""Arrow functions that find points' nearest centroids inside Spark tasks.

Centroid sets reach the tasks as a broadcast variable whose size the caller checks;
points stay in their partitions. The search itself is ``centrum.operators.spatial``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from centrum.operators.spatial import LEAF_POINTS, CentroidSet, PointTree, boxes_of, leaves, nearest_centroids, ranges

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS_SCHEMA = (
    "dataset string, x binary, y binary, w binary, x0 long, x1 long, y0 long, y1 long, "
    "sx long, sy long, n long"
)
SUMS_SCHEMA = "run_id string, ord int, sx long, sy long, n long"
LABEL_COUNTS_SCHEMA = "dataset string, labels array<int>, n long"

# Points that a task puts in order together: the more, the smaller the area of a block.
SORTED_POINTS = 1_000_000
BLOCK_POINTS = 256
OPEN_BLOCKS = 1024  # blocks unpacked at once
# How the x, y and w of a block's points are packed. Coordinates have 32 bits in every source.
POINT_KINDS = (pa.int32(), pa.int32(), pa.int64())
# The ``ord`` of a row that counts comparisons instead of points.
COMPARED = -1


def longs(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in names]


def by_dataset(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """The data sets of a batch and the rows of each."""
    codes = batch.column("dataset").dictionary_encode()
    places = codes.indices.to_numpy(zero_copy_only=False)
    for place, dataset in enumerate(codes.dictionary.to_pylist()):
        yield dataset, np.nonzero(places == place)[0]


def point_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather weighted points (``dataset, x, y, w``) into blocks of near ones, with each block's
    bounding box and sums. The blocks serve every later search of the same points, which
    unpacks only those on a border between clusters."""
    def packed(values: np.ndarray, kind: pa.DataType, starts: np.ndarray) -> pa.Array:
        # The cast fails on values that don't fit.
        data = pa.array(values).cast(kind).buffers()[1]
        ends = pa.py_buffer((starts * (kind.bit_width // 8)).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, ends, data])

    def gathered(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        for dataset, rows in by_dataset(table):
            x, y, w = (v[rows] for v in longs(table, "x", "y", "w"))
            order, starts = leaves(x, y, BLOCK_POINTS)
            x, y, w = x[order], y[order], w[order]
            points = [packed(v, kind, starts) for v, kind in zip((x, y, w), POINT_KINDS)]
            sums = [np.add.reduceat(v, starts[:-1]) for v in (w * x, w * y, w)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([dataset] * (len(starts) - 1), pa.string()), *points, *map(pa.array, boxes_of(x, y, starts)), *map(pa.array, sums)],
                names=["dataset", "x", "y", "w", "x0", "x1", "y0", "y1", "sx", "sy", "n"])

    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= SORTED_POINTS:
            yield from gathered(held)
            held, n = [], 0
    if held:
        yield from gathered(held)


def _unpacked(blocks: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """The points of some blocks (x, y, w), and where their leaves start, with the end."""
    points = [np.frombuffer(b"".join(blocks.column(name).to_pylist()), kind.to_pandas_dtype()).astype(np.int64)
              for name, kind in zip(("x", "y", "w"), POINT_KINDS)]
    ends = np.cumsum([len(held) * 8 // POINT_KINDS[0].bit_width for held in blocks.column("x").to_pylist()])
    starts = np.concatenate([[0], ends[:-1]])
    number = -(-(ends - starts) // LEAF_POINTS)
    within = ranges(np.zeros_like(number), number) * LEAF_POINTS
    return points, np.append(np.repeat(starts, number) + within, ends[-1])


def make_partial_sums(shared):
    """Build the function of one k-means iteration over ``point_blocks``.

    ``shared.value`` maps a data set to its ``(run_id, CentroidSet)`` pairs. A task adds up
    all it reads and emits ``(run_id, ord, sx, sy, n)`` per run and centroid it hit. A block
    that lies wholly with one centroid in every run counts by its sums; only the others are
    unpacked and searched leaf by leaf. One more row per run, with ``ord`` -1, has the number of
    distances and box tests in ``n``."""

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        compared: dict[str, int] = {}

        def add(run_id: str, nearest: np.ndarray, sums: list[np.ndarray]) -> None:
            for total, values in zip(totals[run_id], sums):
                np.add.at(total, nearest, values)

        for batch in batches:
            boxes, of_block = longs(batch, "x0", "x1", "y0", "y1"), longs(batch, "sx", "sy", "n")
            for dataset, rows in by_dataset(batch):
                runs = [(run_id, centroids) for run_id, centroids in shared.value.get(dataset, ()) if len(centroids)]
                outlines = PointTree(rows[:0], rows[:0], np.arange(len(rows) + 1), [b[rows] for b in boxes])
                whole = []
                for run_id, centroids in runs:
                    totals.setdefault(run_id, np.zeros((3, len(centroids)), np.int64))
                    before = outlines.compared
                    whole.append(outlines.settled(centroids))
                    compared[run_id] = compared.get(run_id, 0) + outlines.compared - before
                in_runs = sum((np.bincount(blocks, minlength=len(rows)) for blocks, _ in whole), np.zeros(len(rows), np.int64))
                for (run_id, _), (blocks, theirs) in zip(runs, whole):
                    everywhere = in_runs[blocks] == len(runs)
                    add(run_id, theirs[everywhere], [v[rows[blocks[everywhere]]] for v in of_block])
                left = rows[in_runs < len(runs)]
                for part in (left[i:i + OPEN_BLOCKS] for i in range(0, len(left), OPEN_BLOCKS)):
                    (x, y, w), starts = _unpacked(batch.take(pa.array(part)))
                    tree = PointTree(x, y, starts, boxes_of(x, y, starts))
                    of_point = [w * x, w * y, w]
                    of_leaf = [np.add.reduceat(v, starts[:-1]) for v in of_point]
                    for run_id, centroids in runs:
                        before = tree.compared
                        settled, theirs, points, nearest = tree.search(centroids)
                        add(run_id, theirs, [v[settled] for v in of_leaf])
                        add(run_id, nearest, [v[points] for v in of_point])
                        compared[run_id] += tree.compared - before
        for run_id, sums in totals.items():
            hit = np.nonzero(sums[2])[0]
            columns = [np.append(hit, COMPARED).astype(np.int32), *(np.append(v[hit], last) for v, last in zip(sums, (0, 0, compared[run_id])))]
            yield pa.RecordBatch.from_arrays([pa.array([run_id] * (len(hit) + 1), pa.string()), *map(pa.array, columns)], names=["run_id", "ord", "sx", "sy", "n"])

    return partial_sums


def make_label_counts(shared):
    """Build a function that counts weighted points by their labels in all runs.

    ``shared.value`` is that of ``make_partial_sums``. A row ``(dataset, labels, n)`` stands for n
    points whose nearest centroids are ``labels``, one per run in order."""

    def label_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, w = longs(batch, "x", "y", "w")
            for dataset, rows in by_dataset(batch):
                if dataset not in shared.value:
                    continue
                labels = np.stack(nearest_centroids(x[rows], y[rows], [c for _, c in shared.value[dataset]]), axis=1)
                distinct, inverse = np.unique(labels, axis=0, return_inverse=True)
                n = np.zeros(len(distinct), np.int64)
                np.add.at(n, inverse.ravel(), w[rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([dataset] * len(n), pa.string()), pa.array(distinct.tolist(), pa.list_(pa.int32())), pa.array(n)],
                    names=["dataset", "labels", "n"])

    return label_counts


def distances(x: np.ndarray, y: np.ndarray, cx: np.ndarray, cy: np.ndarray) -> np.ndarray:
    """Euclidean distances, pair by pair; differences are exact for 32-bit coordinates."""
    dx, dy = (x - cx).astype(np.float64), (y - cy).astype(np.float64)
    return np.sqrt(dx * dx + dy * dy)


def make_labels(shared, key: Sequence[str]):
    """Build a function that adds the nearest centroid of every set to each point.

    ``shared.value`` maps the values of ``key`` to ``(extra, ords, CentroidSet)`` triples, where
    ``extra`` has the set's own columns, one value each. Points come out once per set of
    their key, followed by ``extra, ord, cx, cy, distance``."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: dict[tuple, list[int]] = {}
            codes = [batch.column(c).dictionary_encode() for c in key]
            places = np.stack([c.indices.fill_null(-1).to_numpy() for c in codes], axis=1)
            distinct, inverse = np.unique(places, axis=0, return_inverse=True)
            for i, place in enumerate(distinct):
                if (place >= 0).all():
                    keys[tuple(c.dictionary[int(p)].as_py() for c, p in zip(codes, place))] = np.nonzero(inverse.ravel() == i)[0]
            for values, rows in keys.items():
                sets = [s for s in shared.value.get(values, ()) if len(s[2])]
                if not sets:
                    continue
                points = batch.take(pa.array(rows))
                x, y = longs(points, "x", "y")
                for (extra, ords, centroids), at in zip(sets, nearest_centroids(x, y, [s[2] for s in sets])):
                    cx, cy = centroids.cx[at], centroids.cy[at]
                    own = {name: value.take(pa.array(np.zeros(len(rows), np.int64))) for name, value in extra.items()}
                    found = [pa.array(ords[at]), pa.array(cx), pa.array(cy), pa.array(distances(x, y, cx, cy))]
                    yield pa.RecordBatch.from_arrays(
                        [*points.columns, *own.values(), *found], names=[*points.schema.names, *own, "ord", "cx", "cy", "distance"])

    return label
