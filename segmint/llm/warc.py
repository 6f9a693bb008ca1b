"""Web pages as deduplicated WARC archives.

Each page becomes one record. Only headers are shuffled by payload digest to find
which page holds the original of each payload; the pages that repeat it are written
as revisit records, which name the original and carry no payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
HEX_DIGITS_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Records in one archive file, which bounds what a reading task holds.
RECORDS_PER_FILE = 5_000

RECORD_SCHEMA = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: five hex digits make four base32 digits."""
    hexed = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*fives)), HEX_DIGITS_32, BASE32_DIGITS)


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, payload_digest, refers_to) of each page whose payload an earlier page has.

    The smallest page id of equal payloads is the original. Payloads under
    `min_bytes` are never revisits, nor are pages without an id or with the original's id.
    """
    headers = headers.filter(F.col("payload_bytes") >= min_bytes).select("page_id", "payload_digest")
    originals = headers.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    originals = originals.filter("n > 1").drop("n")
    return headers.join(originals, "payload_digest").filter("page_id > refers_to").select("page_id", "payload_digest", "refers_to").distinct()


def _one_line(value: Column) -> Column:
    return F.regexp_replace(value, r"[\r\n]+", " ")


def record_text(payload: Column, written_at: Column) -> Column:
    """The WARC record of a page with its columns page_id, url, payload_digest, payload_bytes and refers_to."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(CRLF * 2),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Date", written_at),
        ("WARC-Target-URI", _one_line(F.col("url"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.concat(F.lit(f"<{PAGE_URN}"), F.col("refers_to").cast("string"), F.lit(">"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write `pages` (page_id, url, html) as gzipped WARC files into the folder `path`.

    Null html is an empty payload, a null url gives no target header. Every row becomes
    a record, also where page ids repeat or are missing. Spark's own
    writer commits the files, so a lost executor leaves no partial archive.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(
        "page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"),
        payload_digest(html.cast("binary")).alias("payload_digest"),
    )
    revisits = resolve_revisits(pages, min_bytes)
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records = pages.join(revisits, ["page_id", "payload_digest"], "left").select(record_text(F.col("html"), now).alias("value"))
    # Two line breaks end a record, so they are the writer's line separator.
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: BinaryIO) -> Iterator[tuple]:
    """Rows of RECORD_SCHEMA from one uncompressed WARC stream.

    The payload's size and digest are taken from the payload itself where the record has it.
    """

    def header_lines(stream: BinaryIO) -> dict[str, str]:
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.strip().lower()] = value.strip()
        return fields

    def page_of(uri: str | None) -> int | None:
        found = re.search(r"(-?\d+)>$", uri or "")
        return int(found[1]) if found else None

    while version := archive.readline():
        if not version.strip():
            continue
        head = header_lines(archive)
        block = io.BytesIO(archive.read(int(head["content-length"])))
        http = header_lines(block)
        kind, payload = head["warc-type"], None
        size, digest = int(http["content-length"]), head["warc-payload-digest"].removeprefix("sha1:")
        if kind == "response":
            payload = block.read()
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (
            page_of(head["warc-record-id"]), head.get("warc-target-uri"), size, digest, kind, page_of(head.get("warc-refers-to")), payload,
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all gzipped WARC files in the folder `path`, one row each (RECORD_SCHEMA)."""
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                rows = []
                with gzip.open(io.BytesIO(content)) as archive:
                    for row in parse_records(archive):
                        rows.append(row)
                        if len(rows) == 1_000:
                            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                            rows = []
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(parse, RECORD_SCHEMA)
