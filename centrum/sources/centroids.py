"""Centroid files: start sets, saved iterations and their validation.

A centroid file is ordered text, one ``x,y`` per line; k is the number of
lines and line order is the tie-break order. Files are read whole (the
``content`` column, or ``spark.read.text(wholetext=True)``) so line order is kept
without relying on scan order. Both tables are small by nature (one row per
file), but nothing here assumes it: every step is a per-file projection or an
explode, with no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.functions.text import split_lines, strip_one_cr, xy_struct
from centrum.sources.text_folders import read_whole


def read_files(spark: SparkSession, path: str, column: str = "centroid_set") -> DataFrame:
    """Read the folders ``<column>=<name>`` as start files: ``centroid_set, content``.

    Written centroids read back as start sets with ``column="run_id"``."""
    return read_whole(spark, path, column).withColumnRenamed(column, "centroid_set")


def _checked_lines(files: DataFrame, key: list[str], lines: F.Column) -> DataFrame:
    """Add ``parsed``: the lines of each file as ``array<struct(ok, x, y)>``."""
    return files.withColumn("lines", lines).withColumn("parsed", F.transform("lines", xy_struct))


def validate_files(files: DataFrame) -> DataFrame:
    """One row per centroid file: centroid_set, k, valid, first_bad_ord, distinct_k."""
    checked = _checked_lines(files, ["centroid_set"], split_lines(F.col("content")))
    bad = F.filter(
        F.transform("parsed", lambda p, i: F.when(~p["ok"], i)), lambda i: i.isNotNull()
    )
    k = F.size("lines")
    valid = (k >= 1) & (F.size(bad) == 0)
    distinct_k = F.size(
        F.array_distinct(F.transform("parsed", lambda p: F.struct(p["x"], p["y"])))
    )
    return checked.select(
        "centroid_set",
        k.cast("int").alias("k"),
        valid.alias("valid"),
        F.get(bad, 0).cast("int").alias("first_bad_ord"),
        F.when(valid, distinct_k).cast("int").alias("distinct_k"),
    )


def read_centroids(files: DataFrame) -> DataFrame:
    """Rows of valid centroid files: centroid_set, ord, cx, cy (plus other
    columns of ``files`` such as ``dataset``). Invalid files yield no rows."""
    checked = _checked_lines(files, ["centroid_set"], split_lines(F.col("content")))
    ok = (F.size("parsed") >= 1) & F.forall("parsed", lambda p: p["ok"])
    extra = [c for c in files.columns if c not in ("centroid_set", "content")]
    return (
        checked.where(ok)
        .select("centroid_set", *extra, F.posexplode("parsed").alias("ord", "p"))
        .select(
            "centroid_set",
            *extra,
            F.col("ord").cast("int").alias("ord"),
            F.col("p.x").alias("cx"),
            F.col("p.y").alias("cy"),
        )
    )


def saved_lines(content: F.Column) -> F.Column:
    """Lines of a saved iteration, or null when the file is empty or cut off.

    A saved file is complete only if it is non-empty and ends in LF; every
    LF-terminated piece, less one CR, is a line.
    """
    pieces = F.split(content, "\n", -1)
    complete = (F.length(content) > 0) & content.endswith("\n")
    return F.when(
        complete, F.transform(F.slice(pieces, 1, F.size(pieces) - 1), strip_one_cr)
    )


def validate_saved(saved: DataFrame) -> DataFrame:
    """One row per saved iteration file: run_id, iteration, lines, valid, reason."""
    checked = saved.withColumn("lines", saved_lines(F.col("content"))).withColumn(
        "parsed", F.transform("lines", xy_struct)
    )
    reason = (
        F.when(F.length("content") == 0, F.lit("empty"))
        .when(~F.col("content").endswith("\n"), F.lit("cut_off"))
        .when(~F.forall("parsed", lambda p: p["ok"]), F.lit("bad_line"))
    )
    return checked.select(
        "run_id",
        "iteration",
        F.size(F.coalesce("lines", F.array())).cast("int").alias("lines"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def saved_report(saved: DataFrame) -> DataFrame:
    """Which saved iteration files are usable: run_id, iteration, valid, reason, k, restart.

    ``restart`` marks the last usable file of each run, from which the run can go on."""
    checked = validate_saved(saved)
    last = F.max(F.when(F.col("valid"), F.col("iteration"))).over(Window.partitionBy("run_id"))
    return checked.select(
        "run_id", "iteration", "valid", F.when(F.col("reason") == "bad_line", "format").otherwise(F.col("reason")).alias("reason"),
        F.when(F.col("valid"), F.col("lines")).alias("k"), (F.col("valid") & F.col("iteration").eqNullSafe(last)).alias("restart"),
    )


def read_saved(saved: DataFrame) -> DataFrame:
    """Rows of valid saved iteration files: run_id, iteration, ord, cx, cy."""
    checked = saved.withColumn("lines", saved_lines(F.col("content"))).withColumn(
        "parsed", F.transform("lines", xy_struct)
    )
    ok = F.col("lines").isNotNull() & F.forall("parsed", lambda p: p["ok"])
    return (
        checked.where(ok)
        .select("run_id", "iteration", F.posexplode("parsed").alias("ord", "p"))
        .select(
            "run_id",
            F.col("iteration").cast("int").alias("iteration"),
            F.col("ord").cast("int").alias("ord"),
            F.col("p.x").alias("cx"),
            F.col("p.y").alias("cy"),
        )
    )


def centroid_sets(centroids: DataFrame, key: list[str]) -> DataFrame:
    """Collapse centroid rows to one ordered ``array<struct(ord, cx, cy)>`` per key.

    Each array holds one file's lines, so its size is the file's k."""
    return centroids.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("ord", "cx", "cy"))).alias("centroids")
    )
