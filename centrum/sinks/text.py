"""Plain-text outputs: centroid files, labelled points, cluster lists, scores.

Each output is one folder per group (a run or a list file) written with
``partitionBy``; dynamic partition overwrite replaces the groups being written
and leaves the others alone. Line order inside a group comes from a global
sort (range partitioning plus a sort within partitions), so the part files of a
group, read in name order, give its lines in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.operators.ordering import sorted_by


def write_grouped_text(
    df: DataFrame, path: str, group: str, order: Sequence[str], text: str = "text",
    mode: str = "overwrite",
) -> None:
    """Write ``text`` lines under ``path/<group>=<value>/`` in ``order``.

    ``mode='overwrite'`` replaces the written groups only; ``'errorifexists'``
    refuses to write into an existing output folder.
    """
    ordered = sorted_by(df, [group, *order]).select(group, F.col(text).alias("value"))
    writer = ordered.write.partitionBy(group)
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.text(path)


def write_centroids(centroids: DataFrame, path: str, group: str = "run_id") -> None:
    """Write ``cx,cy`` lines per group in ord order; readable as start files."""
    lines = centroids.withColumn(
        "text", F.concat_ws(",", F.col("cx").cast("string"), F.col("cy").cast("string"))
    )
    write_grouped_text(lines, path, group, ["ord"])


def write_iterations(history: DataFrame, path: str) -> None:
    """Write the centroids of every iteration as ``cx,cy`` lines in ord order, a folder
    ``iteration=<i>/run_id=<run>`` each."""
    text = F.concat_ws(",", F.col("cx").cast("string"), F.col("cy").cast("string"))
    ordered = sorted_by(history, ["iteration", "run_id", "ord"]).select("iteration", "run_id", text.alias("value"))
    ordered.write.partitionBy("iteration", "run_id").mode("overwrite").text(path)
