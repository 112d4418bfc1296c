"""Sorted output and row positions without putting a group in one task.

``row_number`` over a window partitioned by a run would send all of a run's
rows to one task. Instead rows are range-partitioned on the full sort key and
sorted within partitions; each partition's row count per group gives an offset
(one small row per partition and group), and a row's position is its offset
plus its index within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low bits


def sorted_by(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition on ``order`` and sort within partitions: a global order."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def with_position(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str = "seq") -> DataFrame:
    """Add the 1-based position of each row within its group under ``order``.

    ``order`` must start with the ``group`` columns and make rows unique.
    """
    ordered = (
        sorted_by(df, order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_idx",
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_INDEX_BITS) - 1)),
        )
        .persist()
    )
    counts = ordered.groupBy(*group, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return ordered.join(offsets, [*group, "_part"]).select(
        *df.columns,
        (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("long").alias(out),
    )
