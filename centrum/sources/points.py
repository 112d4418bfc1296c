"""Point-file lines: parsing, quarantine and delivery reports.

Input is a table of delivered lines ``(file_name, line_no, dataset, line,
observed_at, loaded_at)``; a re-delivered line is an exact copy of another row
with the same ``(file_name, line_no)``. A line is a valid point when, after one
trailing CR is removed, it reads ``x,y`` or ``x,y,rest`` with ``x`` and ``y``
signed decimal integers in the 32-bit range. Every distinct line is either a
point or a quarantined line with the first rule it breaks.

All de-duplication groups on ``(file_name, line_no)`` (plus columns that copies
share), so a single large file spreads over all tasks. Few valid lines are combined
before the shuffle; many are dealt out first, as combining them would take a task as much
memory as its part of a file has lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.text import POINT_START, int32, point_line_fields, point_line_reason, strip_one_cr
from centrum.sources.text_folders import read_numbered

LINE_KEY = ["file_name", "line_no"]
TASK_LINES = 500_000  # delivered lines that one task groups


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read a point-lines table stored as Parquet."""
    return spark.read.parquet(path)


def parse(raw: DataFrame) -> DataFrame:
    """Add ``text`` (line without its trailing CR), ``reason`` (null when
    valid), ``crlf`` and the integer ``x``, ``y`` of valid lines."""
    text = strip_one_cr(F.col("line"))
    f0, f1, _ = point_line_fields(F.col("text"))
    return (
        raw.withColumn("text", text)
        .withColumn("crlf", F.col("line").endswith("\r"))
        .withColumn("reason", point_line_reason(F.col("text")))
        .withColumn("x", F.when(F.col("reason").isNull(), int32(f0)))
        .withColumn("y", F.when(F.col("reason").isNull(), int32(f1)))
    )


def valid_lines(raw: DataFrame) -> DataFrame:
    """The rows that ``parse`` finds valid, with ``text``, ``x`` and ``y``.

    One pattern tells whether both coordinates are integers, so that lines are taken apart
    once."""
    text = F.when(F.col("line").endswith("\r"), F.left("line", F.length("line") - 1)).otherwise(F.col("line"))
    return (
        raw.withColumn("text", text)
        .where(F.col("text").rlike(POINT_START))
        .withColumn("x", int32(F.substring_index("text", ",", 1)))
        .withColumn("y", int32(F.split_part("text", F.lit(","), F.lit(2))))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def dealt_out(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """``rows`` of many ``raw`` lines, dealt out by line before they are grouped. Each task then
    groups a bounded number, whatever the size of the files and however well they compress."""
    tasks = -(-raw.count() // TASK_LINES)
    if tasks <= 1:
        return rows
    return rows.repartition(max(tasks, raw.sparkSession.sparkContext.defaultParallelism), *LINE_KEY)


def valid_points(raw: DataFrame, with_times: bool = False) -> DataFrame:
    """One row per distinct valid line: file_name, line_no, dataset, x, y, line.

    ``with_times`` adds ``observed_at`` and ``loaded_at`` (the least among copies).
    Copies agree in every column, so the descriptive columns join the grouping
    key; the aggregate then keeps fixed-width buffers and runs as a hash
    aggregate with map-side combining.
    """
    parsed = dealt_out(valid_lines(raw), raw)
    keys = [*LINE_KEY, "dataset", "x", "y", F.col("text").alias("line")]
    if not with_times:
        return parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).drop("_copies")
    return parsed.groupBy(*keys).agg(
        F.min("observed_at").alias("observed_at"), F.min("loaded_at").alias("loaded_at")
    )


def point_coordinates(raw: DataFrame) -> DataFrame:
    """Distinct valid lines reduced to ``(file_name, line_no, dataset, x, y)``.

    The original text is not carried through the shuffle."""
    return dealt_out(valid_lines(raw).select(*LINE_KEY, "dataset", "x", "y"), raw).distinct()


def timed_coordinates(raw: DataFrame) -> DataFrame:
    """Distinct valid lines without their text, with the least ``observed_at`` and
    ``loaded_at`` among copies."""
    return dealt_out(valid_lines(raw), raw).groupBy(*LINE_KEY, "dataset", "x", "y").agg(
        F.min("observed_at").alias("observed_at"), F.min("loaded_at").alias("loaded_at")
    )


def weighted_points(raw: DataFrame) -> DataFrame:
    """Distinct valid lines collapsed to ``(dataset, x, y, w)``, w the line count.

    Points with equal coordinates always take the same centroid, so k-means over
    this table gives exactly the sums and counts of the full point table while
    touching each distinct coordinate once per iteration.
    """
    return (
        point_coordinates(raw)
        .groupBy("dataset", "x", "y")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def invalid_lines(raw: DataFrame) -> DataFrame:
    """The quarantine: one row per distinct invalid line with its reason."""
    parsed = parse(raw).where(F.col("reason").isNotNull())
    return parsed.select(*LINE_KEY, "dataset", F.col("text").alias("line"), "reason").distinct()


def repeated_deliveries(raw: DataFrame) -> DataFrame:
    """Lines that arrived in more than one row, with the number of copies."""
    return (
        raw.groupBy(*LINE_KEY, "dataset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def file_report(raw: DataFrame) -> DataFrame:
    """Per point file: rows, distinct lines, valid and invalid lines, CRLF lines
    and the arrival window.

    Two aggregation levels: per line (combining copies), then per file; both
    pre-aggregate before their shuffle.
    """
    per_line = (
        parse(raw)
        .groupBy(*LINE_KEY, "dataset")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max(F.col("reason").isNull().cast("int")).alias("valid"),
            F.max(F.col("crlf").cast("int")).alias("crlf"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return per_line.groupBy("file_name", "dataset").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("valid").cast("long").alias("valid_points"),
        F.sum(1 - F.col("valid")).cast("long").alias("invalid_lines"),
        F.sum("crlf").cast("long").alias("crlf_lines"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def invalid_line_counts(raw: DataFrame) -> DataFrame:
    """Rejected lines per (dataset, reason): distinct lines and distinct files."""
    return invalid_lines(raw).groupBy("dataset", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files")
    )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the point files of the folders ``dataset=<name>`` into the point-lines layout.

    Only LF ends a line. ``file_name`` is a file's path and ``line_no`` the line's place
    in its data set; every line counts, whatever its text."""
    return read_numbered(spark, path, "dataset").select(F.col("file_path").alias("file_name"), "line_no", "dataset", "line")
