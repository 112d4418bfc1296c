"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum import workspace

# Most rows of the broadcast that marks key buckets, 64 buckets a row: 16 bytes each, so its
# size has a bound that does not depend on the data. A million keys mark 3% of all buckets.
MARK_ROWS = 1 << 19
# Groups that hold at least this share of all rows are joined by broadcast; there can't be more than 10,000.
HOT_SHARE = 10_000


def spare(df: DataFrame, name: str) -> str:
    """A column name starting with ``name`` that ``df`` does not use."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_text(column: str | Column) -> Column:
    """The text itself, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of shared storage and read it back.

    Later steps, and tasks that replace those of lost executors, start from the
    written rows instead of repeating the work."""
    path = workspace.fresh(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_keys(rows: DataFrame, keys: list[Column], wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``wanted`` and the others.

    ``wanted`` has the key's columns only. Both parts together are all rows, and
    no row with a wanted key is in the second part. Rows are not shuffled: they
    meet a broadcast of the hash buckets that hold a wanted key, 64 to a row and at most
    ``MARK_ROWS`` rows at any size of the data."""
    marks, row = spare(rows, "_marks"), spare(rows, "_row")
    row_of = lambda *of: F.pmod(F.shiftright(F.xxhash64(*of), 6), F.lit(MARK_ROWS))
    bit_of = lambda *of: F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(*of).bitwiseAND(F.lit(63)).cast("int"))
    table = wanted.select(row_of(*wanted.columns).alias(row), bit_of(*wanted.columns).alias(marks)).groupBy(row).agg(F.bit_or(marks).alias(marks))
    marked = rows.withColumn(row, row_of(*keys)).join(F.broadcast(table), row, "left").drop(row)
    hit = F.col(marks).bitwiseAND(bit_of(*keys)) != 0
    # As it is, the first filter lets Spark join only the rows with marks.
    return marked.filter(hit).drop(marks), marked.filter(~F.coalesce(hit, F.lit(False))).drop(marks)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` left-joined to ``groups``, which has one row per ``key`` with its group's ``size``.

    The few groups with a large share of all ``total`` rows are broadcast, and their rows then
    spread over all tasks, so that no task gets a whole large group."""
    hot = groups.filter(F.col(size) * HOT_SHARE >= total)
    others = [c for c in groups.columns if c != key]
    found = rows.join(F.broadcast(hot.select(key, F.struct(*others).alias("_hot"))), key, "left")
    # A key that no group has, a different one for each row.
    found = found.withColumn("_key", F.when(F.col("_hot").isNull(), F.col(key)).otherwise(F.concat(F.lit("spread "), F.monotonically_increasing_id().cast("string"))))
    rest = groups.filter(F.col(size) * HOT_SHARE < total).select(F.col(key).alias("_key"), F.struct(*others).alias("_rest"))
    joined = found.join(rest, "_key", "left").withColumn("_group", F.coalesce("_hot", "_rest"))
    return joined.select(*rows.columns, *[F.col(f"_group.{c}").alias(c) for c in others])


def without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not among the keys of ``dropped`` (one column).

    Rows with a null key stay. Only rows that share a hash bucket with a dropped
    key are shuffled. ``dropped`` is read twice, so pass a stored table."""
    name = dropped.columns[0]
    suspects, clear = split_by_keys(rows, [F.col(key)], dropped)
    return clear.unionByName(suspects.join(dropped, suspects[key] == dropped[name], "left_anti"))
