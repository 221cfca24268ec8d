r"""Web archives (WARC) written and read by Spark tasks.

Pages are written as response records; pages with a payload already archived
become revisit records that refer to it.  Spark's text writer commits the files,
so lost tasks leave no partial archives.

Archives are read in splits, cut wherever ``WARC/1.`` stands.  That may also
stand inside a payload, so every cut is only a candidate.  Each candidate names
its successor by its content length.  A candidate is a record if the chain of
successors from the start of its file reaches it: chains of neighbours are taken as one
link, and links are followed by pointer jumping (doubling their reach each round).
Whatever is not reached belongs to the payload before it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.llm.storage import written

_MAGIC = "WARC/1."
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELD = re.compile(rb"^([A-Za-z-]+): ?(.*?)\r?$", re.MULTILINE)
_PLACE = ["path", "block", "number"]


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in base 32: five hexadecimal digits make four of base 32."""
    digits = F.sha1(data.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", compression: str = "none",
) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every row as a WARC record to ``folder``.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes, that with
    the smallest page_id is a response (rows that repeat it are too), all others
    revisit it.  Null html is an empty payload; a null page_id is never the smallest.
    """
    no_breaks = lambda text: F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    digested = pages.select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("id"), "page_id",
        no_breaks(F.coalesce("url", F.lit(""))).alias("url"), F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", base32_sha1(F.col("html"))).withColumn("size", F.octet_length("html"))
    repeated = (
        digested.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first")
    )
    marked = digested.join(written(repeated, "repeated-payloads"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(_MAGIC + "1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), "id", F.lit(">\r\nWARC-Target-URI: "), "url",
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_REVISIT}\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block,
    )
    marked.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", compression).text(folder)


def _fields(head: bytes) -> dict[bytes, bytes]:
    return {name.lower(): value for name, value in _FIELD.findall(head)}


def _pieces(spark: SparkSession, folder: str, keep: bool) -> DataFrame:
    """What stands between the magics, with its place, its length and where its record should end.

    ``number`` counts the pieces of a split.  ``size`` is null for what is no record.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, number = None, 0
        for batch in batches:
            numbers, lengths, sizes = [], [], []
            for path, block, value in zip(*(batch.column(i).to_pylist() for i in range(3))):
                number = number + 1 if split == (path, block) else 0
                split = path, block
                head, end, _ = value.partition(b"\r\n\r\n")
                size = _fields(head).get(b"content-length", b"") if end else b""
                numbers.append(number)
                lengths.append(len(value))
                sizes.append(len(head) + 4 + int(size) + 4 if size.isdigit() else None)
            columns = [batch.column(0), batch.column(1), pa.array(numbers, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + [batch.column(2)] * keep, [*_PLACE, "length", "size"] + ["value"] * keep)

    lines = spark.read.option("lineSep", _MAGIC).text(folder)
    lines = lines.select(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.col("value").cast("binary"))
    return lines.mapInArrow(measure, "path string, block bigint, number bigint, length bigint, size bigint" + ", value binary" * keep)


def _reached(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The runs reached from the start of their file, and where the chain enters each."""
    reached = runs.where("first = 0").select("path", "run", F.lit(0).cast("bigint").alias("entry"))
    jumps = written(
        runs.join(candidates.select("path", F.col("start").alias("exit"), F.col("run").alias("next")), ["path", "exit"])
        .select("path", "run", "next", F.col("exit").alias("entry")), "jumps",
    )
    while not jumps.isEmpty():
        reached = written(
            reached.union(reached.select("path", "run").join(jumps, ["path", "run"]).select("path", F.col("next").alias("run"), "entry")),
            "reached",
        )
        further = jumps.select("path", F.col("run").alias("next"), F.col("next").alias("last"), F.col("entry").alias("last_entry"))
        jumps = written(
            jumps.join(further, ["path", "next"]).select("path", "run", F.col("last").alias("next"), F.col("last_entry").alias("entry")), "jumps"
        )
    return reached


def _split_records(links: DataFrame) -> DataFrame:
    """The pieces that are not a whole record each, with the record they belong to (or null)."""
    in_file = Window.partitionBy("path").orderBy("block", "number")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    placed = links.withColumn("start", F.sum(F.col("length") + len(_MAGIC)).over(before) - len(_MAGIC))
    placed = placed.withColumn("exit", F.col("start") + len(_MAGIC) + F.col("size"))
    broken = F.lag("exit").over(in_file).eqNullSafe(F.col("start"))
    placed = written(placed.withColumn("run", F.sum(F.when(broken, 0).otherwise(1)).over(in_file)), "placed")
    runs = placed.where("start IS NOT NULL").groupBy("path", "run").agg(F.min("start").alias("first"), F.max_by("exit", "start").alias("exit"))
    reached = _reached(runs, placed.where("size IS NOT NULL"))
    real = placed.join(reached, ["path", "run"], "left").withColumn(
        "owner", F.last(F.when((F.col("start") >= F.col("entry")) & F.col("size").isNotNull(), F.col("start")), True).over(in_file)
    )
    pieces = F.count("*").over(Window.partitionBy("path", "owner"))
    return real.withColumn("pieces", pieces).where("owner IS NULL OR pieces > 1").select(*_PLACE, "owner")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``.

    Returns ``record_id``, ``record_type``, ``uri``, ``refers_to`` (ids without
    brackets), ``payload`` (null for revisits), ``payload_bytes`` and
    ``payload_digest`` (base-32 SHA-1), both of the full payload: measured
    for payloads that are there, else as the record states them.  Payloads may
    hold anything, whole WARC records included.  Only the few records that are cut inside are
    shuffled.
    """
    places = written(_split_records(written(_pieces(spark, folder, keep=False), "links")), "split-records")
    pieces = _pieces(spark, folder, keep=True)
    whole = pieces.join(places, _PLACE, "left_anti").select("value")
    parts = pieces.join(places.where("owner IS NOT NULL"), _PLACE).groupBy("path", "owner").agg(
        F.array_sort(F.collect_list(F.struct("block", "number", F.col("value").cast("string").alias("value")))).alias("parts")
    )
    joined = parts.select(F.array_join(F.col("parts.value"), _MAGIC).cast("binary").alias("value"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [record(value) for value in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    def record(value: bytes) -> dict:
        head, _, rest = value.partition(b"\r\n\r\n")
        fields = _fields(head)
        http, _, payload = rest[: int(fields[b"content-length"])].partition(b"\r\n\r\n")
        text = lambda name: fields[name].decode().strip("<>") if name in fields else None
        revisit = fields.get(b"warc-type") == b"revisit"
        size = int(_fields(http).get(b"content-length", b"0")) if revisit else len(payload)
        digest = text(b"warc-payload-digest").removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return {
            "record_id": text(b"warc-record-id"), "record_type": text(b"warc-type"), "uri": text(b"warc-target-uri"),
            "refers_to": text(b"warc-refers-to"), "payload": None if revisit else payload, "payload_bytes": size, "payload_digest": digest,
        }

    kinds = {
        "record_id": pa.string(), "record_type": pa.string(), "uri": pa.string(), "refers_to": pa.string(), "payload": pa.binary(),
        "payload_bytes": pa.int64(), "payload_digest": pa.string(),
    }
    schema = pa.schema(list(kinds.items()))
    return whole.union(joined).mapInArrow(
        parse, "record_id string, record_type string, uri string, refers_to string, payload binary, payload_bytes bigint, payload_digest string"
    )
