"""Nearest-centroid joins.

Points are never shuffled to find their centroid. The centroid sets (one
ordered array per key, such as a data set or a run) are broadcast, and each task
searches them for its own points (``centrum.operators.spatial``); no
point-by-centroid row is ever stored.

The broadcast side is bounded by a checked entry count. Sets that together
exceed it are processed in batches, each its own broadcast; a single set larger
than the limit is cut into parts whose per-part winners are combined by an exact
``min`` per point.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.functions.geometry import CENTROID_ARRAY, euclidean, exact_sq_distance
from centrum.functions.literal import literal_table
from centrum.operators.labelling import make_labels
from centrum.operators.spatial import CentroidSet

# Most centroid entries (ord, cx, cy) shipped in one broadcast: about 24 MB.
BROADCAST_LIMIT = 1_000_000


def set_sizes(sets: DataFrame, key: Sequence[str]) -> list[tuple[tuple, int]]:
    """(key, k) of every centroid set; one row per set reaches the driver."""
    rows = sets.select(*key, F.size("centroids").alias("k")).collect()
    return [(tuple(r[c] for c in key), int(r["k"])) for r in rows]


def plan_batches(sizes: list[tuple[tuple, int]], limit: int) -> list[list[tuple[tuple, int, int]]]:
    """Group sets into broadcast batches of at most ``limit`` entries.

    Each batch entry is (key, part, parts); a set above the limit is split into
    ``parts`` consecutive slices.
    """
    batches: list[list[tuple[tuple, int, int]]] = []
    current: list[tuple[tuple, int, int]] = []
    used = 0
    for key, k in sizes:
        parts = max(1, -(-k // limit))
        for part in range(parts):
            size = min(limit, k - part * limit) if parts > 1 else k
            if current and used + size > limit:
                batches.append(current)
                current, used = [], 0
            current.append((key, part, parts))
            used += size
    if current:
        batches.append(current)
    return batches


def label(
    points: DataFrame,
    sets: DataFrame,
    key: Sequence[str],
    point_key: Sequence[str],
    limit: int = BROADCAST_LIMIT,
) -> DataFrame:
    """Join every point to the centroid sets of its key and keep the nearest.

    ``points`` has ``x``, ``y``, the ``key`` columns and a unique ``point_key``;
    ``sets`` has the ``key`` columns, ``centroids`` (``array<struct(ord, cx, cy)>``)
    and any extra columns, such as a run id, that tell sets of one key apart.
    Returns the points with the extra set columns, ``ord``, ``cx``, ``cy`` and
    ``distance``; ties go to the lowest ``ord``.
    """
    set_cols = [c for c in sets.columns if c not in (*key, "centroids")]
    set_id = list(key) + set_cols
    batches = plan_batches(set_sizes(sets, set_id), limit)
    split = any(parts > 1 for batch in batches for _, _, parts in batch)
    schema = T.StructType([*points.schema, *(sets.schema[c] for c in set_cols), *T.StructType.fromDDL("ord int, cx long, cy long, distance double")])

    pieces = []
    for batch in batches:
        wanted = _key_filter(set_id, [(k, part) for k, part, _ in batch])
        part_sets = sets.select(*set_id, F.posexplode(_parts(F.col("centroids"), limit)).alias("_part", "centroids")).where(wanted)
        shared = points.sparkSession.sparkContext.broadcast(_kernel_sets(part_sets.drop("_part").toArrow(), key, set_cols))
        pieces.append(points.mapInArrow(make_labels(shared, key), schema))
    if not pieces:
        added = schema.fields[len(points.columns):]
        return points.where(F.lit(False)).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in added])
    labelled = pieces[0]
    for more in pieces[1:]:
        labelled = labelled.unionByName(more)
    if split:
        # Of the winners of the parts the nearest wins, then the one listed first.
        exact = exact_sq_distance(F.col("x") - F.col("cx"), F.col("y") - F.col("cy"))
        rank = F.struct(exact.isNull(), exact, F.col("distance"), F.col("ord"))
        rest = [c for c in labelled.columns if c not in (*point_key, *set_cols)]
        labelled = labelled.groupBy(*point_key, *set_cols).agg(F.min_by(F.struct(*rest), rank).alias("_best"))
        labelled = labelled.select(*point_key, *set_cols, "_best.*").select(*schema.names)
    return labelled


def _kernel_sets(sets: pa.Table, key: Sequence[str], set_cols: Sequence[str]) -> dict[tuple, list]:
    """Centroid sets by the values of ``key``, as the labelling function takes them."""
    found: dict[tuple, list] = {}
    table = sets.combine_chunks()
    for i in range(len(table)):
        ord_, cx, cy = (table.column("centroids")[i].values.field(c).to_numpy(zero_copy_only=False) for c in ("ord", "cx", "cy"))
        extra = {c: pa.array([table.column(c)[i].as_py()], table.schema.field(c).type) for c in set_cols}
        found.setdefault(tuple(table.column(c)[i].as_py() for c in key), []).append((extra, ord_, CentroidSet(cx, cy)))
    return found


def _parts(centroids: F.Column, limit: int) -> F.Column:
    """Cut a centroid array into consecutive slices of at most ``limit``."""
    n_parts = F.greatest(F.lit(1), F.ceil(F.size(centroids) / F.lit(limit)).cast("int"))
    return F.transform(
        F.sequence(F.lit(0), n_parts - 1),
        lambda i: F.slice(centroids, i * limit + 1, F.lit(limit)),
    )


def _key_filter(cols: Sequence[str], wanted: list[tuple[tuple, int]]) -> F.Column:
    cond = F.lit(False)
    for values, part in wanted:
        term = F.col("_part") == part
        for c, v in zip(cols, values):
            term = term & (F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)))
        cond = cond | term
    return cond


def distances(points: DataFrame, centroids: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every point with every centroid of its key and the Euclidean distance.

    This is the one operator whose output is all point-centroid pairs. The
    centroid side is small (a few files) and is broadcast when its row count is
    within the limit; otherwise the join is a plain shuffle join on ``key``.
    """
    n = centroids.count()
    side = F.broadcast(centroids) if n <= BROADCAST_LIMIT else centroids
    return points.join(side, list(key)).withColumn(
        "distance", euclidean(F.col("x"), F.col("y"), F.col("cx"), F.col("cy"))
    )


def sets_frame(spark: SparkSession, rows: list[tuple], extra: Sequence[tuple[str, str]]) -> DataFrame:
    """A centroid-set table from driver-side rows ``(*extra values, centroids)``.

    ``centroids`` is a list of (ord, cx, cy)."""
    ddl = ", ".join([f"{name} {kind}" for name, kind in extra] + [f"centroids {CENTROID_ARRAY}"])
    return literal_table(spark, rows, ddl)
