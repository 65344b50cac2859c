"""Write pages as WARC archives, and read archives back by verified record boundaries.

An archive is a compressed text file that one task streams. Wherever the format's first
line occurs there may be a record, or only a payload that quotes it. So a task emits every
candidate with the offset where its successor would begin. Pointer jumping from offset 0
then keeps the candidates that the chain of records reaches, and drops all others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prosopo.llm.tables import stored
from prosopo.session import new_work_dir

BREAK = "\r\n\r\n"
SHORTEST = 100
_MAGIC = b"WARC/1.1\r\n"
_FIELD = re.compile(rb"(?:^|\r\n)([A-Za-z-]+): ?([^\r\n]*)")
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BREAK


def _named(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null. Line breaks cannot enter a header."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   shortest: int = SHORTEST, date: str = "2000-01-01T00:00:00Z", file_records: int = 5000) -> None:
    """Write one record per page into archives of at most ``file_records`` in the new folder ``path``.

    Of pages with equal payloads of at least ``shortest`` bytes, the one with the smallest id
    is a ``response`` with its payload; the others are ``revisit`` records that refer to it.
    A null payload counts as empty. A page without an id can revisit but isn't referred to.
    """
    body = F.coalesce(F.col(html_col), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("body"), F.sha2(body, 256).alias("digest"))
    firsts = (pages.filter((F.octet_length("body") >= shortest)).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1 and first is not null").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    head = F.concat(
        F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"), _named("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "id", F.lit(">"))),
        _named("WARC-Target-URI", F.col("url")), F.lit(f"WARC-Date: {date}\r\n"),
        F.when(revisit, _named("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first", F.lit(">")))).otherwise(""),
        F.lit("WARC-Payload-Digest: sha256:"), "digest", F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "))
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("body")))
    record = F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), head, F.octet_length(block).cast("string"), F.lit(BREAK), block)
    # The writer ends every record with the two line breaks that the format asks for.
    (pages.join(firsts, "digest", "left").select(record.alias("value")).write.option("lineSep", BREAK)
     .option("compression", "gzip").option("maxRecordsPerFile", file_records).text(path))


class _Candidate:
    """A possible record whose block is still being read."""

    def __init__(self, start: int, head: bytes, block: int):
        fields = {k.lower(): v.decode("utf-8", "replace") for k, v in _FIELD.findall(head)}
        self.start, self.fields, self.block = start, fields, block
        length = fields.get(b"content-length", "")
        self.end = block + int(length) if length.isdigit() and len(length) < 16 else -1
        self.payload, self.size, self.hash = None if "http" in fields.get(b"content-type", "") else block, 0, hashlib.sha256()

    def read(self, at: int, segment: bytes) -> None:
        if self.payload is None:  # the first segment of the block holds the HTTP headers
            self.payload = min(at + len(segment), self.end)
            return
        part = segment[max(0, self.payload - at):max(0, self.end - at)]
        self.hash.update(part)
        self.size += len(part)

    def row(self, file: str) -> tuple:
        f = self.fields
        return (file, self.start, self.end + len(BREAK), f.get(b"warc-type"), f.get(b"warc-record-id"), f.get(b"warc-target-uri"),
                f.get(b"warc-refers-to"), f.get(b"warc-payload-digest"), self.size, self.hash.hexdigest())


_RECORD = ("file string, start long, next long, record_type string, record_id string, url string, refers_to string, "
           "stated_digest string, payload_bytes long, payload_digest string")


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file, at, open_, done = None, 0, [], []
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (x.split() for x in _RECORD.split(", "))])

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), schema.types, strict=True)], schema=schema)

    for batch in batches:
        for name, line in zip(batch.column("file").to_pylist(), batch.column("value"), strict=True):
            if name != file:
                file, at, open_ = name, 0, []
            segment = line.as_buffer().to_pybytes() + BREAK.encode()
            for candidate in open_:
                candidate.read(at, segment)
            begin = segment.find(_MAGIC)
            while begin >= 0:
                found = _Candidate(at + begin, segment[begin + len(_MAGIC) - 2:-len(BREAK)], at + len(segment))
                if found.end >= 0:
                    open_.append(found)
                begin = segment.find(_MAGIC, begin + 1)
            at += len(segment)
            done += [c.row(file) for c in open_ if c.end <= at]
            open_ = [c for c in open_ if c.end > at]
        if done:
            yield rows()
            done = []


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``: type, ids, URL, payload size and SHA-256, by file and offset.

    A record whose length leads past the end of its file, and whatever follows it, is left out."""
    lines = spark.read.option("lineSep", BREAK).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    found = stored(lines.mapInArrow(_candidates, _RECORD), "candidates")
    reached, jumps = found.filter("start = 0").select("file", "start"), found.select("file", "start", "next")
    while True:
        # The reached set doubles with each jump, and so does the jump's length.
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        grown = stored(reached.union(further.join(found.select("file", "start"), ["file", "start"], "left_semi")).distinct(), "reached")
        jumps = stored(jumps.join(jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after")), ["file", "next"])
                       .select("file", "start", F.col("after").alias("next")), "jumps")
        reached = grown
        if jumps.isEmpty():
            return found.join(reached, ["file", "start"]).drop("next")


def _page(urn: str) -> Column:
    return F.regexp_extract(urn, "^<urn:page:(.*)>$", 1).try_cast("long")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives, read these back, and report each page's record."""
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = read_archives(spark, path).select("record_type", _page("record_id").alias("page_id"), _page("refers_to").alias("refers_to"),
                                                "payload_bytes", F.regexp_replace("stated_digest", "^sha256:", "").alias("stated"), "payload_digest")
    records = stored(records, "records")
    originals = records.filter("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"))
    originals = originals.join(records.select("refers_to").dropna().distinct(), "refers_to").dropDuplicates(["refers_to"])
    return records.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("full_digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to")
