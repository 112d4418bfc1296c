"""Cluster-list files: one clustering per file, one cluster per line.

A line reads ``head|x,y|x,y|...``. Trailing ``|`` are dropped, then the line is
split at ``|``; field 0 (the head) is ignored whatever it holds, and every
further field is a member that must be a strict ``x,y``. The cluster id is the
line's number within its file, so a line without members still uses up an id.
One malformed member makes the whole file unusable.

Text files can also be read field by field (``read_text_members``), so that a cluster of
any size spreads over many tasks.

The file-level verdict is an aggregate over the file's lines (one shuffle on
``list_file`` of one boolean per line), joined back to the members.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.functions.text import xy_struct
from centrum.sources.text_folders import read_numbered

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECES_SCHEMA = (
    "list_file string, file_path string, size long, block long, piece long, line long, start long, "
    "ends long, open boolean, bytes long, member string"
)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the folders ``list_file=<name>`` into ``(list_file, line_no, line)``.

    Only LF ends a line; lines are numbered from 0 in the order of their file."""
    return read_numbered(spark, path, "list_file").select("list_file", "line_no", "line")


def members_of(lines: DataFrame) -> DataFrame:
    """Every member field of every line: list_file, line_no, pos, member, ok, x, y."""
    fields = F.split(F.regexp_replace("line", r"\|+\z", ""), r"\|", -1)
    members = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    return (
        lines.select("list_file", "line_no", F.posexplode(members).alias("pos", "member"))
        .withColumn("p", xy_struct(F.col("member")))
        .select(
            "list_file",
            "line_no",
            F.col("pos").cast("int").alias("pos"),
            "member",
            F.col("p.ok").alias("ok"),
            F.col("p.x").alias("x"),
            F.col("p.y").alias("y"),
        )
    )


def malformed(members: DataFrame) -> DataFrame:
    """The malformed ones of parsed members: list_file, line_no, pos, member (text as split)."""
    return members.where(~F.col("ok")).select("list_file", "line_no", "pos", "member")


def invalid_members(lines: DataFrame) -> DataFrame:
    """Every malformed member of the lines."""
    return malformed(members_of(lines))


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Per list file: ``valid`` (no malformed member), ``members`` and ``clusters``
    (lines with at least one member)."""
    per_member = members_of(lines)
    per_line = per_member.groupBy("list_file", "line_no").agg(
        F.min(F.col("ok").cast("int")).alias("ok"), F.count(F.lit(1)).alias("members")
    )
    files = lines.select("list_file").distinct()
    stats = per_line.groupBy("list_file").agg(
        F.min("ok").alias("ok"),
        F.sum("members").alias("members"),
        F.count(F.lit(1)).alias("clusters"),
    )
    return files.join(stats, "list_file", "left").select(
        "list_file",
        (F.coalesce(F.col("ok"), F.lit(1)) == 1).alias("valid"),
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        F.coalesce("clusters", F.lit(0)).cast("long").alias("clusters"),
    )


def read_members(lines: DataFrame) -> DataFrame:
    """Members of valid files: list_file, cluster_id, pos, x, y."""
    return of_valid_files(members_of(lines))


def of_valid_files(members: DataFrame) -> DataFrame:
    """Parsed members without those of files that have a malformed one."""
    bad_files = members.where(~F.col("ok")).select("list_file").distinct()
    return members.join(bad_files, "list_file", "left_anti").select(
        "list_file",
        F.col("line_no").cast("long").alias("cluster_id"),
        "pos",
        "x",
        "y",
    )


def number_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces between ``|`` within each block of a file.

    A piece holds one member, up to its first LF, and the heads of the lines that begin after
    each of its ``ends``. ``line`` counts the line ends before it and ``start`` is the last
    piece before it in which a line began, if there is one in the block."""
    place, count, lines, start = None, 0, 0, -1
    for batch in batches:
        if not batch.num_rows:
            continue
        paths, blocks = batch.column(1).dictionary_encode().indices.to_numpy(), batch.column(3).to_numpy()
        borders = np.nonzero((np.diff(paths) != 0) | (np.diff(blocks) != 0))[0] + 1
        for first, stop in zip([0, *borders], [*borders, batch.num_rows]):
            part = batch.slice(first, stop - first)
            here = part.column(1)[0].as_py(), part.column(3)[0].as_py()
            if here != place:
                place, count, lines, start = here, 0, 0, -1
            text, piece = part.column(4), count + np.arange(len(part))
            ends = pc.count_substring(text, "\n").to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.maximum.accumulate(np.append(start, np.where(ends > 0, piece, -1)))
            before = lines + np.cumsum(ends) - ends
            yield pa.RecordBatch.from_arrays([
                *part.columns[:4], pa.array(piece), pa.array(before), pa.array(starts[:-1], mask=starts[:-1] < 0), pa.array(ends),
                pc.invert(pc.ends_with(text, "\n")), pc.binary_length(text).cast(pa.int64()), pc.list_element(pc.split_pattern(text, "\n", max_splits=1), 0),
            ], names=["list_file", "file_path", "size", "block", "piece", "line", "start", "ends", "open", "bytes", "member"])
            count, lines, start = int(piece[-1]) + 1, int(before[-1] + ends[-1]), int(starts[-1])


def read_text_members(spark: SparkSession, path: str) -> DataFrame:
    """Every member field below the folders ``list_file=<name>``, as ``members_of`` gives them.

    Files are split at ``|`` and not at line ends, so no task needs a whole line. Each block
    numbers its pieces on its own, and one row per block tells where it goes on."""
    pieces = spark.read.schema("value string, list_file string").text(path, lineSep="|").select(
        "list_file", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"), "value").mapInArrow(number_pieces, PIECES_SCHEMA)
    block = ["list_file", "file_path", "block"]
    of_block = pieces.groupBy(*block).agg(
        F.count("*").alias("pieces"), F.sum("ends").alias("ends"), F.max(F.when(F.col("ends") > 0, F.col("piece"))).alias("last"),
        F.max_by("open", "piece").alias("open"), F.sum("bytes").alias("bytes"), F.max("size").alias("size"))
    in_file, in_list = (Window.partitionBy(*key).orderBy("file_path", "block") for key in (block[:2], block[:1]))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    # The last line of a file counts without an LF too, even if it is only a | with no piece after it.
    whole = F.sum(F.col("bytes") + F.col("pieces")).over(in_file)
    unfinished = F.lead("block").over(in_file).isNull() & (F.col("open") | (whole == F.col("size")))
    placed = of_block.withColumn("lines", F.col("ends") + unfinished.cast("long")).withColumn(
        "first_piece", F.coalesce(F.sum("pieces").over(before(in_file)), F.lit(0)))
    offsets = placed.select(
        *block, "first_piece", F.coalesce(F.sum("lines").over(before(in_list)), F.lit(0)).alias("first_line"),
        F.coalesce(F.max(F.col("first_piece") + F.col("last")).over(before(in_file)), F.lit(0)).alias("begun"))
    began = F.coalesce(F.col("first_piece") + F.col("start"), F.col("begun"))
    members = pieces.join(F.broadcast(offsets), block).select(
        "list_file", (F.col("first_line") + F.col("line")).alias("line_no"),
        (F.col("first_piece") + F.col("piece") - began - 1).cast("int").alias("pos"), "member").where("pos >= 0")
    # Empty fields at the end of a line are no members; there are few, so only they are looked up.
    line = ["list_file", "line_no"]
    last = members.where("member != ''").groupBy(*line).agg(F.max("pos").alias("_last"))
    inner = members.where("member = ''").join(last, line).where(F.col("pos") < F.col("_last")).drop("_last")
    parsed = members.where("member != ''").unionByName(inner).withColumn("p", xy_struct(F.col("member")))
    return parsed.select(*line, "pos", "member", F.col("p.ok").alias("ok"), F.col("p.x").alias("x"), F.col("p.y").alias("y"))
