"""Distances and nearest-centroid selection as Spark expressions.

Integer points compare exact squared distances in 64-bit arithmetic. Points and
centroids lie in the 32-bit range, so a difference can reach 2^32 and its square
can overflow a long; ``try_multiply``/``try_add`` turn that into null, and such a
pair falls back to comparing doubles after every exactly computed pair. Ties go
to the lowest ``ord``, because ``ord`` is the last field of the compared struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Element type of a centroid-set array column.
CENTROID_ELEMENT = "struct<ord:int,cx:long,cy:long>"
CENTROID_ARRAY = f"array<{CENTROID_ELEMENT}>"


def exact_sq_distance(dx: Column, dy: Column) -> Column:
    """dx^2 + dy^2 as a long, or null if it does not fit in 64 bits."""
    return F.try_add(F.try_multiply(dx, dx), F.try_multiply(dy, dy))


def float_sq_distance(dx: Column, dy: Column) -> Column:
    fx = dx.cast("double")
    fy = dy.cast("double")
    return fx * fx + fy * fy


def euclidean(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    """sqrt((x - cx)^2 + (y - cy)^2) as a double, from the exact square when it fits."""
    dx = x - cx
    dy = y - cy
    exact = exact_sq_distance(dx, dy)
    return F.sqrt(F.coalesce(exact.cast("double"), float_sq_distance(dx, dy)))


# Squared distances below 2^53 are exact in double arithmetic, and a larger
# true value never computes below 2^53, so comparing doubles finds the exact
# nearest centroid whenever its squared distance is below this bound.
EXACT_DOUBLE = float(2**53)


def _nearest_exact(x: Column, y: Column, centroids: Column) -> Column:
    """Position of the nearest by exact 64-bit squared distance, with that
    distance as a double; overflowing pairs are compared after all others."""

    def key(c: Column, i: Column) -> Column:
        dx = x - c["cx"]
        dy = y - c["cy"]
        d2 = exact_sq_distance(dx, dy)
        return F.struct(
            d2.isNull().alias("overflow"),
            F.coalesce(d2, F.lit(0).cast("long")).alias("d2"),
            float_sq_distance(dx, dy).alias("d2f"),
            i.alias("pos"),
        )

    best = F.array_min(F.transform(centroids, key))
    return F.struct(
        best["pos"].alias("pos"),
        F.when(best["overflow"], best["d2f"]).otherwise(best["d2"].cast("double")).alias("d2f"),
    )


def with_nearest(
    df: DataFrame, centroids: str = "centroids", x: str = "x", y: str = "y", out: str = "_best"
) -> DataFrame:
    """Add ``out = struct(ord, cx, cy, d2f)``: the nearest element of the centroid
    array column to the point, ``d2f`` its squared distance; null for an empty array.

    Ties go to the element listed first, which is the lowest ``ord`` for arrays
    kept in ord order. The fast path computes squared distances in doubles and
    takes the first minimum; a row whose best value is not provably exact is
    recomputed in 64-bit integers. The distance array is built once per row in
    its own projection.
    """
    xf = F.col(x).cast("double")
    yf = F.col(y).cast("double")
    d2s = F.transform(
        F.col(centroids),
        lambda c: (xf - c["cx"].cast("double")) * (xf - c["cx"].cast("double"))
        + (yf - c["cy"].cast("double")) * (yf - c["cy"].cast("double")),
    )
    staged = df.withColumn("_d2s", d2s).withColumn("_d2min", F.array_min("_d2s"))
    fast_pos = (F.array_position("_d2s", F.col("_d2min")) - 1).cast("int")
    exact = _nearest_exact(F.col(x), F.col(y), F.col(centroids))
    staged = staged.withColumn(
        "_pick",
        F.when(
            F.col("_d2min") < F.lit(EXACT_DOUBLE),
            F.struct(fast_pos.alias("pos"), F.col("_d2min").alias("d2f")),
        ).otherwise(exact),
    )
    element = F.get(F.col(centroids), F.col("_pick.pos"))
    return staged.withColumn(
        out,
        F.when(
            F.col("_d2min").isNotNull(),
            F.struct(
                element["ord"].alias("ord"),
                element["cx"].alias("cx"),
                element["cy"].alias("cy"),
                F.col("_pick.d2f").alias("d2f"),
            ),
        ),
    ).drop("_d2s", "_d2min", "_pick")


def nearest_distance(best: Column) -> Column:
    """Euclidean distance from a ``with_nearest`` struct."""
    return F.sqrt(best["d2f"])


# ---- real-valued vectors -------------------------------------------------

VECTOR_CENTROID_ELEMENT = "struct<cluster_id:int,centroid:array<double>>"


def vector_sq_distance(a: Column, b: Column) -> Column:
    """Sum over positions of (a_i - b_i)^2 for equal-length double arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda acc, t: acc + t
    )


def nearest_vector(features: Column, centroids: Column) -> Column:
    """The nearest of ``array<struct<cluster_id, centroid>>``; ties to the lowest id.

    Returns ``struct(d2, cluster_id)``.
    """
    return F.array_min(
        F.transform(
            centroids,
            lambda c: F.struct(
                vector_sq_distance(features, c["centroid"]).alias("d2"),
                c["cluster_id"].alias("cluster_id"),
            ),
        )
    )
