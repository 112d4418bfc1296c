"""Incremental, idempotent loading of point lines into a typed points table.

Each load takes the rows that arrived after the last committed load (by
``loaded_at``), keeps each (file_name, line_no) once with its least
``loaded_at``, drops keys the table already holds (a line delivered again later
is not added twice), and appends the new points partitioned by data set and
load number; malformed lines go to a quarantine table. A load commits by
appending its number to the progress table last. Readers see the loads listed
there and no others, so a load stopped mid-write stays invisible for good; the
next one starts from the last commit with a new number. Nothing is rewritten.
"""

from __future__ import annotations

import datetime
import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum import workspace
from centrum.plans.tables import Tables
from centrum.sources import points as point_src

POINT_COLUMNS = ["file_name", "line_no", "dataset", "x", "y", "line", "observed_at", "loaded_at"]


class PointStore:
    """A points table with its quarantine and load progress under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.points_path = posixpath.join(root, "points")
        self.quarantine_path = posixpath.join(root, "quarantine")
        self.progress_path = posixpath.join(root, "progress")

    def _read(self, path: str) -> DataFrame | None:
        return workspace.read_if_written(self.spark, path)

    def _committed(self, path: str) -> DataFrame | None:
        """The rows of ``path`` that belong to committed loads."""
        table, progress = self._read(path), self._read(self.progress_path)
        if table is None or progress is None:
            return None
        return table.join(progress.select("load"), "load", "left_semi")

    def progress(self) -> tuple[int, object]:
        """(last committed load number, its loaded_at high-water mark)."""
        rows = self._read(self.progress_path)
        if rows is None:
            return 0, None
        last = rows.orderBy(F.col("load").desc()).first()
        return (int(last["load"]), last["high_water"]) if last else (0, None)

    def points(self) -> DataFrame | None:
        return self._committed(self.points_path)

    def quarantine(self) -> DataFrame | None:
        return self._committed(self.quarantine_path)

    def next_load(self) -> int:
        committed, _ = self.progress()
        written = [self._read(path) for path in (self.points_path, self.quarantine_path)]
        latest = [seen.agg(F.max("load")).first()[0] for seen in written if seen is not None]
        return max(committed, *(int(n or 0) for n in latest), 0) + 1

    def load(self, raw: DataFrame, until=None) -> int:
        """Ingest rows with loaded_at from the high-water mark on (and up to
        ``until`` when given); returns the number of new points. Lines may still
        turn up with the time of the mark itself; known lines are skipped by key."""
        committed, high_water = self.progress()
        batch = raw
        if high_water is not None:
            batch = batch.where(F.col("loaded_at") >= F.lit(high_water))
        if until is not None:
            batch = batch.where(F.col("loaded_at") <= F.lit(until))
        batch = workspace.cut_lineage(batch)
        top = batch.agg(F.max("loaded_at")).first()[0]
        if top is None:
            return 0
        number = self.next_load()
        fresh = point_src.valid_points(batch, with_times=True).select(*POINT_COLUMNS)
        existing = self.points()
        if existing is not None:
            fresh = fresh.join(existing.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        fresh = workspace.cut_lineage(fresh)
        added = fresh.count()
        fresh.withColumn("load", F.lit(number)).write.mode("append").partitionBy("dataset", "load").parquet(
            self.points_path
        )
        bad, known = point_src.invalid_lines(batch), self.quarantine()
        if known is not None:
            bad = bad.join(known.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        bad.withColumn("load", F.lit(number)).write.mode("append").partitionBy(
            "load"
        ).parquet(self.quarantine_path)
        self.spark.createDataFrame(
            [(number, top, added)], "load int, high_water timestamp, added long"
        ).write.mode("append").parquet(self.progress_path)
        return added


def ingest_points(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all point lines month by month of arrival into the points table and
    return its committed content; rerunning adds nothing."""
    raw = Tables(spark, folder)["point_lines"]
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    store = PointStore(spark, posixpath.join(out, tag) if out else workspace.path(spark, "ingest", tag))
    months = [
        r["m"]
        for r in raw.select(F.date_trunc("month", "loaded_at").alias("m")).distinct().orderBy("m").collect()
    ]
    for start in months[1:]:
        store.load(raw, until=start - datetime.timedelta(microseconds=1))
    store.load(raw)
    table = store.points()
    if table is None:
        return spark.createDataFrame([], ", ".join(
            ["file_name string", "line_no long", "dataset string", "x long", "y long", "line string",
             "observed_at timestamp", "loaded_at timestamp"]))
    return table.select(*POINT_COLUMNS)
