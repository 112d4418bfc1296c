"""Lloyd's k-means with integer-truncated means, for many runs at once.

Rules the fit follows:

- each point takes the centroid at least Euclidean distance; ties go to the
  centroid listed first in the current order;
- a centroid that received points becomes the truncated-toward-zero mean of
  their x and of their y; one that received none vanishes, so k never grows;
- after an iteration the new centroids are ordered by the bytes of the text
  ``x,y`` of the centroid each one replaces, which is the order the next
  iteration breaks ties in;
- iteration i (i >= 2) converges when every new centroid lies within the
  threshold, inclusive, of some centroid of iteration i-1 (directed Hausdorff
  distance; identity ignored).

Execution: the point table is first collapsed to distinct coordinates with a
weight. Near points are then gathered into blocks, which keep their bounding box
and sums for all iterations and are checkpointed. Every iteration is one Spark job over
all active runs together: every task searches its blocks for the centroids of all
runs on their data set (a size-checked broadcast) and emits partial
``sum(w*x)``, ``sum(w*y)``, ``sum(w)`` per run and centroid, which a grouped
sum merges. A block within one cluster counts as a whole, so only points near the
borders between clusters are compared with centroids. The same step written
as Spark expressions (a broadcast join and ``array_min``) is kept as the
``"jvm"`` engine. Only those k rows per run reach the driver, which applies
the ordering and stopping rules above in exact integer arithmetic.
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum import workspace
from centrum.functions.geometry import CENTROID_ARRAY, with_nearest
from centrum.functions.literal import literal_table
from centrum.operators.assign import BROADCAST_LIMIT
from centrum.operators.drift import nearest_previous
from centrum.operators.labelling import BLOCKS_SCHEMA, COMPARED, SORTED_POINTS, SUMS_SCHEMA, make_partial_sums, point_blocks
from centrum.operators.spatial import CentroidSet

Centroid = tuple[int, int]

# Preset iteration caps and thresholds of the five run variants.
PRESETS = {
    "step": (1, 0.5),
    "fixed": (30, 0.5),
    "converge": (50, 0.5),
    "preaggregated": (100, 0.7),
    "cluster": (30, 0.5),
}
VARIANTS = tuple(PRESETS)


def trunc_div(a: int, b: int) -> int:
    """Integer quotient truncated toward zero (-7 over 2 gives -3)."""
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def text_key(c: Centroid) -> str:
    """The centroid's decimal text ``x,y``; Python orders ASCII text by bytes."""
    return f"{c[0]},{c[1]}"


def _distance(a: Centroid, b: Centroid) -> float:
    return math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2)


def max_drift(current: Sequence[Centroid], previous: Sequence[Centroid]) -> float | None:
    """Greatest distance from a current centroid to its nearest previous one.

    None when either set is empty (no pair to measure)."""
    if not current or not previous:
        return None
    return max(nearest_previous(current, previous, _distance))


def converged(current: Sequence[Centroid], previous: Sequence[Centroid], threshold: float) -> bool:
    """Every current centroid within ``threshold`` of some previous one.

    An empty current set passes; a non-empty one fails against an empty set."""
    if not current:
        return True
    if not previous:
        return False
    return max_drift(current, previous) <= threshold


@dataclass
class Run:
    """One fit: start state, cap and stopping rule.

    ``start`` holds the centroids after iteration ``first - 1`` in ord order
    (the start file for a fresh run). ``stop_early`` is false for runs that
    always do every iteration. ``before_start``, when known, holds the centroids
    of iteration ``first - 2``, so a resumed run can test iteration ``first - 1``.
    """

    run_id: str
    dataset: str
    start: list[Centroid]
    max_iter: int
    threshold: float
    stop_early: bool = True
    first: int = 1
    before_start: list[Centroid] | None = None


@dataclass
class Outcome:
    run_id: str
    iterations: int
    converged: bool
    final: list[tuple[int, int, int, int]]  # (ord, cx, cy, n_points)
    history: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    elapsed_ms: int = 0
    ran: int = 0  # iterations run in this call
    compared: int = 0  # distances and box tests that took


@dataclass
class _State:
    run: Run
    current: list[Centroid]
    counts: list[int | None]
    previous: list[Centroid] | None
    iteration: int
    started: float
    done: bool = False
    verdict: bool = False
    history: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    ran: int = 0
    compared: int = 0
    finished: float = 0.0


def _initial(run: Run, started: float) -> _State:
    st = _State(
        run=run,
        current=list(run.start),
        counts=[None] * len(run.start),
        previous=run.before_start,
        iteration=run.first - 1,
        started=started,
    )
    last_done = run.first - 1
    tested = run.stop_early and last_done >= 2 and run.before_start is not None
    if tested and converged(st.current, run.before_start, run.threshold):
        st.done, st.verdict = True, True
    elif last_done >= run.max_iter:
        st.done = True
        if run.before_start is not None and last_done >= 1 and (not run.stop_early or tested):
            st.verdict = converged(st.current, run.before_start, run.threshold)
    if st.done:
        st.finished = started
    return st


def _advance(st: _State, sums: dict[int, tuple[int, int, int]], now: float) -> None:
    """Apply one iteration's per-centroid sums to a run's state."""
    run = st.run
    kept = sorted(
        (text_key(st.current[o]), o) for o in sums if 0 <= o < len(st.current)
    )
    new: list[Centroid] = []
    counts: list[int] = []
    for _, o in kept:
        sx, sy, n = sums[o]
        new.append((trunc_div(sx, n), trunc_div(sy, n)))
        counts.append(n)
    st.iteration += 1
    st.ran += 1
    for ord_, (c, n) in enumerate(zip(new, counts)):
        st.history.append((st.iteration, ord_, c[0], c[1], n))
    previous, st.previous = st.current, st.current
    st.current, st.counts = new, counts
    if run.stop_early and st.iteration >= 2 and converged(new, previous, run.threshold):
        st.done, st.verdict = True, True
    elif st.iteration >= run.max_iter:
        st.done = True
        st.verdict = (not run.stop_early) and converged(new, previous, run.threshold)
    if st.done:
        st.finished = now


def _batches(states: list[_State], limit: int) -> list[list[_State]]:
    """Split runs into groups whose centroid sets together stay within ``limit``."""
    if any(len(st.current) > limit for st in states):
        raise ValueError(f"a centroid set has more than {limit} centroids")
    batches: list[list[_State]] = [[]]
    used = 0
    for st in states:
        k = len(st.current)
        if batches[-1] and used + k > limit:
            batches.append([])
            used = 0
        batches[-1].append(st)
        used += k
    return batches


def _sums_jvm(spark: SparkSession, points: DataFrame, batch: list[_State]) -> DataFrame:
    """Per-run, per-centroid sums with the assignment done by Spark expressions."""
    rows = [
        (st.run.run_id, st.run.dataset, [(o, c[0], c[1]) for o, c in enumerate(st.current)])
        for st in batch
    ]
    sets = literal_table(spark, rows, f"run_id string, dataset string, centroids {CENTROID_ARRAY}")
    datasets = sorted({st.run.dataset for st in batch})
    joined = points.where(F.col("dataset").isin(datasets)).join(F.broadcast(sets), "dataset")
    return (
        with_nearest(joined)
        .select("run_id", F.col("_best.ord").alias("ord"), "x", "y", "w")
        .where(F.col("ord").isNotNull())
        .groupBy("run_id", "ord")
        .agg(
            F.sum(F.col("w") * F.col("x")).alias("sx"),
            F.sum(F.col("w") * F.col("y")).alias("sy"),
            F.sum("w").alias("n"),
        )
    )


def in_blocks(points: DataFrame) -> DataFrame:
    """Weighted points gathered into blocks within their partitions."""
    return points.select("dataset", "x", "y", "w").mapInArrow(point_blocks, BLOCKS_SCHEMA)


def near_together(points: DataFrame) -> DataFrame:
    """Points with near ones in the same partition, so that blocks are small and few of them
    lie on a border between clusters."""
    n = points.count()
    if n <= SORTED_POINTS // 10:
        return points
    slots = points.sparkSession.sparkContext.defaultParallelism
    return points.repartitionByRange(max(slots, -(-n // SORTED_POINTS)), "dataset", "x", "y")


def _sums_arrow(spark: SparkSession, points: DataFrame, batch: list[_State]):
    """Per-run, per-centroid sums over points in blocks, searched by numpy kernels.

    Returns the DataFrame and the broadcast variable to release afterwards."""
    sets: dict[str, list] = {}
    for st in batch:
        cx, cy = np.array(st.current, dtype=np.int64).reshape(-1, 2).T
        sets.setdefault(st.run.dataset, []).append((st.run.run_id, CentroidSet(cx, cy)))
    shared = spark.sparkContext.broadcast(sets)
    partial = (
        points.where(F.col("dataset").isin(sorted(sets)))
        .mapInArrow(make_partial_sums(shared), SUMS_SCHEMA)
    )
    merged = partial.groupBy("run_id", "ord").agg(
        F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.sum("n").alias("n")
    )
    return merged, shared


def _iteration_sums(
    spark: SparkSession, points: DataFrame, states: list[_State], limit: int, engine: str
) -> dict[str, dict[int, tuple[int, int, int]]]:
    """One assignment-and-sum pass for all given runs; returns run -> ord -> sums."""
    frames, shared = [], []
    for batch in _batches(states, limit):
        if engine == "jvm":
            frames.append(_sums_jvm(spark, points, batch))
        else:
            frame, var = _sums_arrow(spark, points, batch)
            frames.append(frame)
            shared.append(var)
    result = frames[0]
    for more in frames[1:]:
        result = result.unionByName(more)
    out: dict[str, dict[int, tuple[int, int, int]]] = {st.run.run_id: {} for st in states}
    for r in result.collect():
        out[r["run_id"]][int(r["ord"])] = (int(r["sx"]), int(r["sy"]), int(r["n"]))
    for var in shared:
        var.unpersist()
    return out


def fit(
    points: DataFrame,
    runs: Sequence[Run],
    limit: int = BROADCAST_LIMIT,
    engine: str = "arrow",
) -> dict[str, Outcome]:
    """Fit every run over ``points`` (``dataset, x, y, w``) and return outcomes.

    All runs share each iteration's Spark job; a run leaves the loop when it
    converges or reaches its cap. ``engine`` picks the assignment step:
    ``"arrow"`` (numpy kernel, the default) or ``"jvm"`` (Spark expressions);
    both give identical results.
    """
    spark = points.sparkSession
    started = time.monotonic()
    states = [_initial(r, started) for r in runs]
    if engine == "arrow" and any(not st.done for st in states):
        points = workspace.cut_lineage(in_blocks(near_together(points)))
    while True:
        active = [st for st in states if not st.done]
        if not active:
            break
        sums = _iteration_sums(spark, points, active, limit, engine)
        now = time.monotonic()
        for st in active:
            st.compared += sums[st.run.run_id].pop(COMPARED, (0, 0, 0))[2]
            _advance(st, sums[st.run.run_id], now)
    outcomes = {}
    for st in states:
        final = [
            (o, c[0], c[1], n if n is not None else 0)
            for o, (c, n) in enumerate(zip(st.current, st.counts))
        ]
        outcomes[st.run.run_id] = Outcome(
            run_id=st.run.run_id,
            iterations=st.iteration,
            converged=st.verdict,
            final=final,
            history=st.history,
            elapsed_ms=int(round((st.finished - st.started) * 1000)),
            ran=st.ran,
            compared=st.compared,
        )
    return outcomes


def run_for(run_id: str, dataset: str, variant: str, start: list[Centroid],
            max_iter: int, threshold: float) -> Run:
    """The Run a configured variant stands for.

    'step' is one iteration tested against its start; 'fixed' never stops early
    and tests its last two iterations; the other three stop at convergence.
    """
    if variant == "step":
        return Run(run_id, dataset, start, 1, threshold, stop_early=False)
    if variant == "fixed":
        return Run(run_id, dataset, start, max_iter, threshold, stop_early=False)
    return Run(run_id, dataset, start, max_iter, threshold, stop_early=True)


def first_sums(
    points: DataFrame, runs: Sequence[Run], limit: int = BROADCAST_LIMIT, engine: str = "arrow"
) -> dict[str, dict[int, tuple[int, int, int]]]:
    """Per run and start centroid (by ord): sums and count of the points it
    attracts in the first iteration; centroids attracting none are absent."""
    states = [_initial(Run(r.run_id, r.dataset, r.start, 1, r.threshold, False), 0.0) for r in runs]
    if not states:
        return {}
    points = in_blocks(points) if engine == "arrow" else points
    sums = _iteration_sums(points.sparkSession, points, states, limit, engine)
    for of_run in sums.values():
        of_run.pop(COMPARED, None)
    return sums
