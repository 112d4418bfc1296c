"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from centrum import workspace

# Tables at least this large are spread over all task slots when their scan
# yields fewer partitions (a file written as one row group is one scan task).
SPREAD_BYTES = 4 << 20


class Tables:
    """Reads the tables of one folder by name, as they are when the job starts.

    Every job makes its own ``Tables``; within it a table is read once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._read: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._read:
            path = self.path(name)
            self._read[name] = spread(self.spark.read.parquet(path), path)
        return self._read[name]


def _size(spark: SparkSession, path: str) -> int:
    """Bytes under ``path`` through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def spread(df: DataFrame, path: str) -> DataFrame:
    """Spread a large input over all task slots when its scan is narrower.

    Parsing and validation are CPU-heavy; a wide input (many files or row
    groups) is left as it is and costs nothing. A narrow one is repartitioned
    and checkpointed: a plain repartition would not help, because the optimizer
    pushes the parsing filters below the exchange into the single scan task."""
    spark = df.sparkSession
    slots = spark.sparkContext.defaultParallelism
    if slots <= 1 or _size(spark, path) < SPREAD_BYTES:
        return df
    if df.rdd.getNumPartitions() >= slots:
        return df
    return workspace.cut_lineage(df.repartition(slots))
