"""Tables whose groups of rows, such as runs, are replaced as a whole.

Every write puts its groups into a folder ``version=N`` of their own and then commits a
snapshot: a small table next to the data that names the version in which each group is
current. Readers take the newest snapshot, so they see every group once, never half a write, and
can go back to an earlier one. A write that was stopped before its commit is never seen, and two
writers of one version can't both commit. Nothing is deleted here; ``replaced`` lists what
no longer belongs to the newest snapshot, for whoever looks after the storage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.functions.literal import literal_table


def _snapshots(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def _versions(spark: SparkSession, path: str, finished: bool) -> list[int]:
    """The numbers of the folders ``version=N`` in ``path``, in order."""
    fs_package = spark.sparkContext._jvm.org.apache.hadoop.fs
    folders = fs_package.Path(path + "/version=*")
    fs = folders.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.globStatus(folders) or ()]
    # Spark adds this file once all others are in place.
    done = [p for p in found if not finished or fs.exists(fs_package.Path(p, "_SUCCESS"))]
    return sorted(int(p.getName().split("=")[1]) for p in done)


def _versioned(fields: Iterable[T.StructField]) -> T.StructType:
    return T.StructType([*fields, T.StructField("version", T.IntegerType())])


def versions(spark: SparkSession, path: str) -> list[int]:
    """The snapshots of the table at ``path`` that can be read."""
    return _versions(spark, _snapshots(path), finished=True)


def _current(spark: SparkSession, path: str, group: T.StructField, version: int | None) -> DataFrame | None:
    """``group, version``: where each group's rows stand in a snapshot."""
    known = versions(spark, path)
    if version is None and not known:
        return None
    chosen = known[-1] if version is None else version
    return spark.read.schema(_versioned([group])).parquet(f"{_snapshots(path)}/version={chosen}")


def replace(rows: DataFrame, path: str, group: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``rows`` as the only ones of their groups; returns the new snapshot's number.

    ``rows`` is read twice."""
    spark, field = rows.sparkSession, rows.schema[group]
    known = _current(spark, path, field, None)
    number = 1 + max([0, *_versions(spark, path, finished=False), *_versions(spark, _snapshots(path), finished=False)])
    folders = [group, *partition_by]
    # A fixed number of tasks: the rows are few, but every folder is a file to write.
    rows.repartition(spark.sparkContext.defaultParallelism, *folders).write.partitionBy(*folders).parquet(f"{path}/version={number}")
    new = rows.select(group).distinct().withColumn("version", F.lit(number))
    if known is not None:
        new = known.join(new.select(group), group, "left_anti").unionByName(new)
    new.coalesce(1).write.parquet(f"{_snapshots(path)}/version={number}")
    return number


def read(spark: SparkSession, path: str, schema: str | T.StructType, group: str, version: int | None = None) -> DataFrame:
    """The rows of the newest snapshot, or of an earlier one; none if nothing was written."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    current = _current(spark, path, schema[group], version)
    if current is None:
        return literal_table(spark, [], schema)
    stored = spark.read.schema(_versioned(schema)).parquet(path)
    return stored.join(current, [group, "version"], "left_semi").select(*schema.names)


def replaced(spark: SparkSession, path: str, schema: str | T.StructType, group: str) -> DataFrame:
    """``group, version``: stored rows that the newest snapshot no longer has."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    stored = spark.read.schema(_versioned(schema)).parquet(path)
    current = _current(spark, path, schema[group], None)
    groups = stored.select(group, "version").distinct()
    return groups if current is None else groups.join(current, [group, "version"], "left_anti")
