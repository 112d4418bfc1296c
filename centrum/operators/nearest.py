"""The nearest place for every point, where both sides may be too large to broadcast.

The plane is cut into tiles that hold about equally many places. A point first searches the
tile it lies in. Only if another tile begins within the distance found there does it search
that one too, so most points are settled in one step, and one that lies far from all places still
finds its nearest. Tiles with very many points are split, each part with a copy of the tile's
places. No task gets more than a bounded number of either.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum import workspace
from centrum.operators.labelling import distances
from centrum.operators.spatial import CentroidSet, nearest_centroids

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Places in a tile, and points searched together there: some 10 MB each.
TILE_PLACES = 200_000
TILE_POINTS = 500_000


def _band(cuts: str, value: Column) -> Column:
    """Which band between ascending ``cuts`` a value lies in, from 0."""
    return F.size(F.filter(cuts, lambda cut: cut < value))


def _cuts(places: DataFrame, by: Sequence[str], axis: str, bands: int) -> DataFrame:
    """Per group, the values of ``axis`` that cut its places into about equal bands.

    Each band ends with a place of its own, so none is empty."""
    shares = [i / bands for i in range(1, bands)]
    if not shares:
        return places.select(*by).distinct().withColumn(f"_{axis}_cuts", F.array().cast("array<long>"))
    found = places.groupBy(*by).agg(F.array_distinct(F.percentile_approx(axis, shares, 10_000)).alias("_cuts"), F.max(axis).alias("_end"))
    return found.select(*by, F.filter("_cuts", lambda cut: cut < F.col("_end")).alias(f"_{axis}_cuts"))


def _search(place_columns: Sequence[str], schema: T.StructType):
    """The function that finds each point's nearest place in one tile."""
    from pyspark.sql.pandas.types import to_arrow_schema

    names, nothing = schema.names, to_arrow_schema(schema).empty_table()

    def search(points: pa.Table, places: pa.Table) -> pa.Table:
        if not len(points) or not len(places):
            return nothing
        places = places.sort_by([(c, "ascending") for c in place_columns])
        x, y, px, py = (t.column(c).to_numpy() for t, cs in ((points, ("x", "y")), (places, place_columns[:2])) for c in cs)
        at, = nearest_centroids(x, y, [CentroidSet(px, py)])
        found = {c: places.column(c).take(pa.array(at)) for c in place_columns} | {"distance": pa.array(distances(x, y, px[at], py[at]))}
        return pa.table([found[c] if c in found else points.column(c) for c in names], names=names)

    return search


def nearest_places(
    points: DataFrame, places: DataFrame, point_key: Sequence[str], key: Sequence[str] = (),
    tile_places: int | None = None, tile_points: int | None = None,
) -> DataFrame:
    """``points`` with the columns of their nearest place and its ``distance``.

    ``points`` has integer ``x`` and ``y`` and a unique ``point_key``. The first two columns of
    ``places`` besides ``key`` are its integer coordinates; of equally near places the one with the
    least columns, in their order, wins. With ``key``, only places with an equal key count.
    Points without any place keep nulls."""
    tile_places, tile_points = tile_places or TILE_PLACES, tile_points or TILE_POINTS
    columns = [c for c in places.columns if c not in key]
    px, py = columns[:2]
    places = workspace.cut_lineage(places.where(F.col(px).isNotNull() & F.col(py).isNotNull()).distinct())
    keyed = lambda df: df if key else df.withColumn("_all", F.lit(0))
    by = list(key) or ["_all"]
    places, points = keyed(places), keyed(points)
    most = places.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    bands = max(1, int(np.ceil(np.sqrt(most / tile_places))))

    located = places.withColumnsRenamed({px: "x", py: "y"})
    columns_cut = F.broadcast(_cuts(located, by, "x", bands))
    located = located.join(columns_cut, by).withColumn("_column", _band("_x_cuts", F.col("x")))
    rows_cut = F.broadcast(workspace.cut_lineage(_cuts(located, [*by, "_column"], "y", bands)))
    tile = [*by, "_column", "_row"]

    def in_tile(df: DataFrame, x: str, y: str) -> DataFrame:
        banded = df.join(columns_cut, by).withColumn("_column", _band("_x_cuts", F.col(x))).drop("_x_cuts")
        return banded.join(rows_cut, [*by, "_column"]).withColumn("_row", _band("_y_cuts", F.col(y))).drop("_y_cuts")

    tiled = workspace.cut_lineage(in_tile(places, px, py))
    schema = T.StructType([*in_tile(points, "x", "y").schema, *places.select(*columns).schema, T.StructField("distance", T.DoubleType())])

    def searched(visits: DataFrame) -> DataFrame:
        """Every visit of a point to a tile with the nearest place there."""
        parts = F.broadcast(visits.groupBy(*tile).agg(F.ceil(F.count("*") / F.lit(tile_points)).cast("int").alias("_parts")))
        split = visits.join(parts, tile).withColumn("_part", F.pmod(F.xxhash64(*point_key), F.col("_parts")).cast("int")).drop("_parts")
        copies = tiled.join(parts, tile).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
        groups = [*tile, "_part"]
        return split.groupBy(*groups).cogroup(copies.groupBy(*groups)).applyInArrow(_search(columns, schema), schema)

    own = workspace.cut_lineage(searched(in_tile(points, "x", "y")))
    # Whole numbers, a little beyond the distance.
    reach = F.ceil("distance") + 1
    wide = (
        own.withColumnRenamed("_column", "_own_column").withColumnRenamed("_row", "_own_row").join(columns_cut, by)
        .withColumn("_column", F.explode(F.sequence(_band("_x_cuts", F.col("x") - reach), _band("_x_cuts", F.col("x") + reach))))
        .join(rows_cut, [*by, "_column"])
        .withColumn("_row", F.explode(F.sequence(_band("_y_cuts", F.col("y") - reach), _band("_y_cuts", F.col("y") + reach))))
        .where((F.col("_column") != F.col("_own_column")) | (F.col("_row") != F.col("_own_row")))
    )
    others = workspace.cut_lineage(searched(wide.select(*own.columns[:-len(columns) - 1])))
    elsewhere = others.groupBy(*point_key).agg(F.min(_found(columns)).alias("_there"))
    here = own.join(elsewhere, list(point_key), "left").withColumn("_here", _found(columns))
    nearest = here.withColumn("_best", F.when(F.col("_there") < F.col("_here"), F.col("_there")).otherwise(F.col("_here")))
    found = nearest.select(*point_key, *[F.col(f"_best.{c}").alias(c) for c in (*columns, "distance")])
    return points.drop("_all").join(found, list(point_key), "left")


def _found(columns: Sequence[str]) -> Column:
    """A found place as a struct that orders by exact squared distance, then by the place."""
    square = lambda a, b: ((F.col(a) - F.col(b)).cast("decimal(11,0)") * (F.col(a) - F.col(b)).cast("decimal(11,0)"))
    return F.struct((square("x", columns[0]) + square("y", columns[1])).alias("_square"), *columns, "distance")

