"""Web archives: written with an index of their records, read by byte ranges.

Each task writes one archive of gzip-compressed records, one member per record, and
returns an index row for each: file, offset, length, address and payload digest. The
index is written as a table before anything is read. Readers select records in the
index alone, sort them by place, and fetch neighbouring records with one read.

Only the files named in the index count. A task that is repeated writes a file of its
own, so a half-written archive of a lost executor is never read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum import workspace
from centrum.llm.common import split_by_keys, whole_text

INDEX_DDL = "file string, offset long, length long, url string, digest string, page_id long, record_type string"
RECORD_DDL = "page_id long, record_type string, refers_to long, url string, payload binary, payload_digest string, payload_bytes long"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_ID = "urn:page:"
# Compressed bytes of records that one task reads, where there are many.
TASK_BYTES = 64 << 20


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write payload digests."""
    digest = F.sha1(payload)
    # 20 bits at a time: five hexadecimal digits are four of base 32.
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def file_system(folder: str):
    """The pyarrow file system of a folder's address, and the path in it."""
    from pyarrow import fs

    if folder.startswith("file:"):
        folder = "file://" + "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def compressed_record(headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member; headers without a value are left out."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def duplicates(pages: DataFrame, minimum_bytes: int) -> DataFrame:
    """``digest, keep_id`` of payloads of at least ``minimum_bytes`` that occur twice or more."""
    return (
        pages.filter(F.col("payload_bytes") >= minimum_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("keep_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    )


def write_archives(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
    minimum_bytes: int = 0, captured_at: str = "2026-01-01T00:00:00Z",
) -> DataFrame:
    """Archive every page and return the stored index of the records.

    Of pages with equal payloads of at least ``minimum_bytes``, the one with the
    largest id is written in full as ``response``, the others as ``revisit`` records
    that refer to it. A null payload is empty; a null address is left out; line breaks
    in an address are percent-encoded. Rows with a null id are always responses, and so
    are all rows that repeat the largest id."""
    spark = pages.sparkSession
    folder = workspace.fresh(spark, "archives")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.encode(whole_text(html), "UTF-8").alias("payload"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("payload")), "payload_bytes": F.octet_length("payload").cast("long")})
    groups = duplicates(rows, minimum_bytes)
    # Only pages that may have a copy are joined; the others are written where they are read.
    repeated, single = split_by_keys(rows, [F.col("digest")], groups.select("digest"))
    older = (F.col("page_id") < F.col("keep_id")) & (F.col("payload_bytes") >= minimum_bytes)
    repeated = repeated.join(groups, "digest", "left").withColumn("refers_to", F.when(older, F.col("keep_id"))).drop("keep_id")
    rows = single.withColumn("refers_to", F.lit(None).cast("long")).unionByName(repeated)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        store, path = file_system(folder)
        store.create_dir(path, recursive=True)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                revisit = row["refers_to"] is not None
                head = {
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": f"<{RECORD_ID}{'' if row['page_id'] is None else row['page_id']}>",
                    "WARC-Date": captured_at,
                    "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="%/:=&?~#+!$,;'@()*[]"),
                    "WARC-Payload-Digest": f"sha1:{row['digest']}",
                    "WARC-Refers-To": f"<{RECORD_ID}{row['refers_to']}>" if revisit else None,
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                    "Content-Type": "application/http; msgtype=response",
                }
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
                record = compressed_record(head, http.encode() + (b"" if revisit else row["payload"]))
                out.write(record)
                index.append((name, offset, len(record), row["url"], row["digest"], row["page_id"], head["WARC-Type"]))
                offset += len(record)
            if index:
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
                names = ["file", "offset", "length", "url", "digest", "page_id", "record_type"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*index), kinds)], names=names)
        if out:
            out.close()

    order = ["page_id", "url", "payload", "digest", "payload_bytes", "refers_to"]
    index = f"{folder}-index"
    rows.select(*order).mapInArrow(run, INDEX_DDL).withColumn("file", F.concat(F.lit(folder + "/"), "file")).write.parquet(index)
    return spark.read.schema(INDEX_DDL).parquet(index)


def parse_record(member: bytes) -> dict:
    """Headers and payload of one compressed record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda v: int(v) if (v := (v or "").strip("<>").removeprefix(RECORD_ID)) else None
    sizes = [line.split(b": ")[1] for line in http.split(b"\r\n") if line.startswith(b"Content-Length: ")]
    return {
        "page_id": number(headers["WARC-Record-ID"]), "record_type": headers["WARC-Type"],
        "refers_to": number(headers.get("WARC-Refers-To")), "url": headers.get("WARC-Target-URI"),
        "payload": None if headers["WARC-Type"] == "revisit" else payload,
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": int(sizes[0]),
    }


def read_records(selected: DataFrame, gap: int = 64 << 10, most: int = 8 << 20) -> DataFrame:
    """Fetch the records of the ``selected`` index rows.

    Rows are sorted by file and offset over all tasks. Records at most ``gap`` bytes
    apart are fetched with one read of at most ``most`` bytes; a longer record has a
    read of its own. ``payload`` is null for revisits, whose digest and size are those of the
    payload they refer to. No selected rows give no records."""
    names = [c.split()[0] for c in RECORD_DDL.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
        opened, source = None, None

        def fetch(file: str, spans: list[tuple[int, int]]) -> pa.RecordBatch:
            nonlocal opened, source
            if file != opened:
                store, path = file_system(file)
                opened, source = file, store.open_input_file(path)
            first = spans[0][0]
            data = source.read_at(spans[-1][0] + spans[-1][1] - first, first)
            return pa.RecordBatch.from_pylist([parse_record(data[o - first:o - first + n]) for o, n in spans], schema=kinds)

        file, spans = None, []
        for batch in batches:
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if spans and (name != file or offset - sum(spans[-1]) > gap or offset + length - spans[0][0] > most):
                    yield fetch(file, spans)
                    spans = []
                file = name
                spans.append((offset, length))
        if spans:
            yield fetch(file, spans)

    # Index rows are small but stand for much to read: tasks are counted by that.
    total = selected.agg(F.sum("length")).first()[0] or 0
    tasks = max(selected.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    places = selected.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(run, RECORD_DDL).select(*names)
