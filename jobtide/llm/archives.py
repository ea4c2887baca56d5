"""Web archives (WARC) with a two-level capture index.

Pages are written as WARC 1.1 records by Spark's text writer, whose line separator
is the end of a record. A page whose payload an earlier page already has becomes a
``revisit`` record that refers to it. Reading an archive back gives one capture per
record with its place in the file.

The index sorts captures by their URL with the host reversed (``com,example)/``)
into compressed blocks and keeps a sparse directory with the first key of each
block. A lookup searches the directory, reads only the blocks that can hold the
URL, searches those, and reads only the record's bytes from the archive.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit
from uuid import uuid4

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, stored
from ..sources.tables import read_table

END = "\r\n\r\n"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5_000
ENTRIES_PER_BLOCK = 2_000
CAPTURE = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string,"
    " file string, offset long, length long, url_key string"
)


def _base32(hexadecimal: Column) -> Column:
    """Base32 of a SHA-1 in hexadecimal: every five digits make four letters."""

    def letters(n: Column) -> Column:
        bits = F.conv(F.substring(hexadecimal, n * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.concat(*[F.substring(F.lit(LETTERS), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)])

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), letters), "")


def write_archives(pages: DataFrame, folder: str, captured_at: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", revisit_from_bytes: int = 0) -> None:
    """Write one record per page, null payloads as empty ones, into WARC files under ``folder``.

    Payloads of at least ``revisit_from_bytes`` bytes are stored once, with the
    smallest page id that has them. ``captured_at`` is the records' date
    (``YYYY-MM-DDThh:mm:ssZ``). Page ids are unique numbers.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    slim = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    again = slim.where(F.octet_length("html") >= revisit_from_bytes).groupBy("sha1").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    again = stored(again.where("n > 1").select("sha1", "first"), "archive-repeats")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False)) & (F.octet_length("html") >= revisit_from_bytes)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), "id", F.lit(f">\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), "[\\x00-\\x20\\x7F]", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), _base32(F.col("sha1")),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), "first", F.lit(f">\r\nWARC-Profile: {PROFILE}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length("block"), F.lit(END),
    )
    records = slim.join(again, "sha1", "left").withColumn("block", block).select(F.concat(head, "block"))
    records.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def url_key(url: str) -> str:
    """Sort key of a URL: host reversed, scheme, user, ``www`` and fragment left out."""
    try:
        parts = urlsplit(url if "//" in url else f"//{url}")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def parse_records(data: bytes, start: int = 0) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(offset, length, headers, payload) of each record of an archive."""
    while start < len(data):
        head = data.index(b"\r\n\r\n", start)
        headers = dict(line.split(": ", 1) for line in data[start:head].decode("utf-8", "replace").split("\r\n")[1:])
        end = head + 4 + int(headers["Content-Length"])
        yield start, end - start, headers, data[data.index(b"\r\n\r\n", head + 4) + 4 : end]
        start = end + 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One capture per record, in columns ``CAPTURE``; sizes and digests are those of the full payload, also for revisits."""
    number = lambda urn: int(urn.rpartition(":")[2].rstrip(">"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in CAPTURE.split(", ")]
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                rows = []
                for offset, length, headers, payload in parse_records(data):
                    revisit = headers.get("WARC-Refers-To")
                    digest = None if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    url = headers["WARC-Target-URI"]
                    rows.append((number(headers["WARC-Record-ID"]), url, headers["WARC-Type"], number(revisit) if revisit else None, None if revisit else len(payload), digest, file, offset, length, url_key(url)))
                yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64", "payload_bytes": "Int64"})

    records = stored(spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(parse, CAPTURE), "archive-records")
    full = records.where("refers_to IS NULL").select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"))
    revisits = records.where("refers_to IS NOT NULL").join(full, "refers_to", "left").withColumns({"payload_bytes": F.col("full_bytes"), "payload_digest": F.col("full_digest")})
    return records.where("refers_to IS NULL").unionByName(revisits.select(*records.columns))


def write_index(captures: DataFrame, folder: str, entries_per_block: int = ENTRIES_PER_BLOCK) -> None:
    """Write the captures' index: ``folder``/blocks with the compressed entries, ``folder``/directory with their first and last keys."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting = TaskContext.get().partitionId() << 32, []

        def block(rows: list[dict]) -> pd.DataFrame:
            data = zlib.compress("\n".join(json.dumps(r) for r in rows).encode())
            return pd.DataFrame({"block": [number], "first_key": [rows[0]["url_key"]], "last_key": [rows[-1]["url_key"]], "entries": [data]})

        for batch in batches:
            waiting += [json.loads(e) for e in batch["entry"]]
            while len(waiting) >= entries_per_block:
                yield block(waiting[:entries_per_block])
                waiting, number = waiting[entries_per_block:], number + 1
        if waiting:
            yield block(waiting)

    # The page id keeps many captures of one URL from ending up in one range.
    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    blocks = ordered.select(F.to_json(F.struct(*captures.columns)).alias("entry")).mapInPandas(pack, "block long, first_key string, last_key string, entries binary")
    blocks.write.parquet(f"{folder}/blocks")
    written = captures.sparkSession.read.parquet(f"{folder}/blocks")
    written.select("block", "first_key", "last_key").write.parquet(f"{folder}/directory")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of an index, in columns ``CAPTURE``."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["entries"]:
                yield pd.DataFrame({"entry": zlib.decompress(data).decode().split("\n")})

    entries = spark.read.parquet(f"{folder}/blocks").select("entries").mapInPandas(unpack, "entry string")
    return entries.select(F.from_json("entry", CAPTURE).alias("e")).select("e.*")


class CaptureIndex:
    """Looks single URLs up; holds only the sparse directory, one row per block."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.blocks = spark, spark.read.parquet(f"{folder}/blocks")
        rows = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/directory").select("first_key", "last_key", "block").collect())
        self.first, self.last, self.numbers = zip(*rows) if rows else ((), (), ())

    def captures(self, url: str) -> list[dict]:
        """Index entries of a URL, by page id."""
        key = url_key(url)
        hit = list(self.numbers[bisect_left(self.last, key) : bisect_right(self.first, key)])
        found = []
        for row in self.blocks.where(F.col("block").isin(hit)).select("entries").collect() if hit else []:
            entries = [json.loads(e) for e in zlib.decompress(row["entries"]).decode().split("\n")]
            keys = [e["url_key"] for e in entries]
            found += entries[bisect_left(keys, key) : bisect_right(keys, key)]
        return sorted(found, key=lambda e: e["page_id"])

    def record(self, capture: dict) -> bytes:
        """A capture's record, read from its archive by position."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(capture["file"])
        stream = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(capture["offset"])
            return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"]))
        finally:
            stream.close()


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into web archives, read them back, index them, and list every capture of the index."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/web-{uuid4().hex}"
    write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/archives", captured_at="2026-01-01T00:00:00Z")
    write_index(read_archives(spark, f"{folder}/archives"), f"{folder}/index")
    return read_index(spark, f"{folder}/index").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")
