"""Assignment and per-cluster statistics against each data set's start file.

Every data set D is labelled with the centroids of the start file ``D_k5``
(``D_k200`` and so on for other sizes). Statistics are mergeable partial
sums: per file, per day or per task, they add up to the per-cluster totals,
and the new centroid is the total divided once, truncated toward zero.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum import workspace
from centrum.operators import assign
from centrum.operators.nearest import nearest_places
from centrum.plans.tables import Tables
from centrum.sources import centroids as centroid_src
from centrum.sources import points as point_src


def truncated_mean(total: str, count: str) -> F.Column:
    """``total div count``: integer quotient truncated toward zero."""
    return F.expr(f"{total} div {count}")


def _start_files(centroid_files: DataFrame, suffix: str) -> DataFrame:
    """The start files ``<dataset><suffix>`` with the data set that they name."""
    return centroid_files.where(F.col("centroid_set").endswith(suffix)).select(
        "centroid_set", "content", F.expr(f"left(centroid_set, length(centroid_set) - {len(suffix)})").alias("dataset")
    )


def start_sets(centroid_files: DataFrame, suffix: str = "_k5") -> DataFrame:
    """Per data set, the ordered centroids of its start file ``<dataset><suffix>``:
    ``dataset, centroids`` (one row per data set with a valid file)."""
    return centroid_src.centroid_sets(centroid_src.read_centroids(_start_files(centroid_files, suffix)), ["dataset"])


def start_centroid_rows(centroid_files: DataFrame, suffix: str = "_k5") -> DataFrame:
    """Per data set, one row per line of its start file: dataset, ord, cx, cy."""
    return centroid_src.read_centroids(_start_files(centroid_files, suffix)).select("dataset", "ord", "cx", "cy")


def labels(points: DataFrame, centroid_files: DataFrame, suffix: str = "_k5") -> DataFrame:
    """Every point with the nearest centroid of its data set's start file."""
    sets = start_sets(centroid_files, suffix)
    return assign.label(points, sets, key=["dataset"], point_key=["file_name", "line_no"])


def _points(t: Tables, with_times: bool = False) -> DataFrame:
    """Valid points without their line text, which no statistic needs."""
    return (point_src.timed_coordinates if with_times else point_src.point_coordinates)(t["point_lines"])


def centroid_distances(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distance from every point to every line of its data set's start file."""
    t = Tables(spark, folder)
    pts = _points(t)
    cents = start_centroid_rows(t["centroid_files"])
    return assign.distances(pts, cents, ["dataset"]).select(
        "dataset", "file_name", "line_no", "ord", "cx", "cy", "distance"
    )


def assign_nearest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every point labelled with its nearest start centroid (ties to the line
    listed first) and the distance to it."""
    t = Tables(spark, folder)
    return labels(_points(t), t["centroid_files"]).select(
        "dataset", "file_name", "line_no", "x", "y", "ord", "cx", "cy", "distance"
    )


def assign_nearest_large_k(
    spark: SparkSession, folder: str, out: str | None = None, dataset: str = "survey_main", k: int = 200
) -> DataFrame:
    """Points of one data set labelled against its ``k``-centroid start file."""
    t = Tables(spark, folder)
    pts = _points(t).where(F.col("dataset") == dataset)
    return labels(pts, t["centroid_files"], suffix=f"_k{k}").select(
        "file_name", "line_no", "x", "y", "ord", "cx", "cy", "distance"
    )


def nearest_depots(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The nearest depot, north or south, for every fleet stop, however far it lies."""
    points = _points(Tables(spark, folder))
    stops = points.where(F.col("dataset") == "fleet_stops").select("file_name", "line_no", "x", "y")
    depots = points.where(F.col("dataset").isin("depots_north", "depots_south")).select(
        F.col("x").alias("depot_x"), F.col("y").alias("depot_y"), F.col("dataset").alias("depot_dataset"))
    return nearest_places(stops, depots, ["file_name", "line_no"]).select(
        "file_name", "line_no", "x", "y", "depot_dataset", "depot_x", "depot_y", "distance")


def cluster_means(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One centroid update per data set: the truncated mean of each start
    centroid's points."""
    t = Tables(spark, folder)
    lab = labels(_points(t), t["centroid_files"])
    return (
        lab.groupBy("dataset", "ord")
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.sum("x").alias("sum_x"),
            F.sum("y").alias("sum_y"),
        )
        .select(
            "dataset",
            "ord",
            "n_points",
            truncated_mean("sum_x", "n_points").alias("new_cx"),
            truncated_mean("sum_y", "n_points").alias("new_cy"),
        )
    )


def file_stats(lab: DataFrame) -> DataFrame:
    """Partial statistics per (dataset, file_name, ord): sum_x, sum_y, n."""
    return lab.groupBy("dataset", "file_name", "ord").agg(
        F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"), F.count(F.lit(1)).alias("n")
    )


def merge_stats(partials: DataFrame, key=("dataset", "ord")) -> DataFrame:
    """Add partial statistics per key and divide once (truncated toward zero)."""
    return (
        partials.groupBy(*key)
        .agg(F.sum("sum_x").alias("sum_x"), F.sum("sum_y").alias("sum_y"), F.sum("n").alias("n"))
        .where(F.col("n") >= 1)
        .withColumn("new_cx", truncated_mean("sum_x", "n"))
        .withColumn("new_cy", truncated_mean("sum_y", "n"))
    )


def cluster_stats(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mergeable partial statistics per point file and start centroid."""
    t = Tables(spark, folder)
    return file_stats(labels(_points(t), t["centroid_files"]))


def merge_cluster_stats(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-file partials merged into per-cluster totals and new centroids."""
    t = Tables(spark, folder)
    partials = file_stats(labels(_points(t), t["centroid_files"]))
    return merge_stats(partials).select("dataset", "ord", "sum_x", "sum_y", "n", "new_cx", "new_cy")


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_stats(lab: DataFrame) -> DataFrame:
    """Per (dataset, day of first arrival, ord): n, sum_x, sum_y."""
    return (
        lab.withColumn("day", utc_day(F.col("loaded_at")))
        .groupBy("dataset", "day", "ord")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"))
    )


def daily_cluster_stats(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per data set, UTC day of arrival and start centroid: count and sums of
    the points that first arrived that day."""
    t = Tables(spark, folder)
    return daily_stats(labels(_points(t, with_times=True), t["centroid_files"]))


def _state_root(spark: SparkSession, out: str | None, name: str, folder: str) -> str:
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    base = out if out else workspace.path(spark, "state")
    return posixpath.join(base, name, tag)


def upsert_days(spark: SparkSession, daily: DataFrame, state_path: str) -> DataFrame:
    """Merge ``daily`` statistics into the table at ``state_path``; return the totals.

    The table holds the statistics of each (dataset, day, ord). A merge replaces the
    days that ``daily`` brings and keeps all others, so a repeated day changes nothing and a
    day that has grown since counts with its new points. Each merge writes a new version,
    and its number goes to a list of finished versions last: one that was stopped half-way
    is never read. Totals are ``dataset, ord, n, sum_x, sum_y, last_day``."""
    days_path, done_path = posixpath.join(state_path, "days"), posixpath.join(state_path, "finished")
    written, finished = workspace.read_if_written(spark, days_path), workspace.read_if_written(spark, done_path)
    last = finished.agg(F.max("version")).first()[0] if finished is not None else None
    newest = written.agg(F.max("version")).first()[0] if written is not None else None
    columns = ["dataset", "day", "ord", "n", "sum_x", "sum_y"]
    merged = daily = workspace.cut_lineage(daily.select(*columns))
    if last is not None:
        before = written.where(F.col("version") == last).select(*columns)
        merged = before.join(daily.select("dataset", "day").distinct(), ["dataset", "day"], "left_anti").unionByName(daily)
    version = max(last or 0, newest or 0) + 1
    merged.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(days_path)
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(done_path)
    return spark.read.parquet(days_path).where(F.col("version") == version).groupBy("dataset", "ord").agg(
        F.sum("n").alias("n"), F.sum("sum_x").alias("sum_x"), F.sum("sum_y").alias("sum_y"), F.max("day").alias("last_day")
    )


def upsert_cluster_stats(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep a per-cluster statistics table current by merging each day's newly
    arrived points into it; reruns and restarts never count a day twice."""
    t = Tables(spark, folder)
    daily = daily_stats(labels(_points(t, with_times=True), t["centroid_files"]))
    table = upsert_days(spark, daily, _state_root(spark, out, "cluster_stats", folder))
    return table.select(
        "dataset",
        "ord",
        "n",
        "sum_x",
        "sum_y",
        truncated_mean("sum_x", "n").alias("cx"),
        truncated_mean("sum_y", "n").alias("cy"),
        "last_day",
    )
