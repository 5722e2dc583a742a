"""WARC archives: one gzip member per record, written and read through Spark's own file access.

Every partition becomes an archive file in any store that Spark can write,
under Spark's commit protocol, so a retried task leaves no half file. Reading
is sequential per archive: gzip members are inflated piece by piece, records
are framed by their Content-Length, and block and payload digests are checked.
A payload that another record already holds is written as a revisit record,
which keeps the digest and the length but not the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: An empty gzip member. It stands between records where Spark's text writer wants a separator; readers skip it.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
CHUNK = 1 << 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, "
    "payload_digest string, payload binary, intact boolean"
)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _hex(label: str) -> str | None:
    """The digest of a header as lower-case hex; null if the header is missing or cut short."""
    digits = label.removeprefix("sha1:")
    return base64.b32decode(digits).hex() if re.fullmatch("[A-Z2-7]{32}", digits) else None


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit of ``refers_to`` without the payload, as one gzip member."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: {_digest(payload)}",
        f"WARC-Block-Digest: {_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if uri:
        # White space and control characters would break the header line.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f\x85  ]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def inflate(archive: bytes) -> Iterator[bytes]:
    """The inflated bytes of each gzip member in turn. A broken member ends the archive and comes back as far as it goes."""
    view, at = memoryview(archive), 0
    while at < len(view):
        member, parts = zlib.decompressobj(wbits=31), []
        try:
            while not member.eof and at < len(view):
                parts.append(member.decompress(view[at : at + CHUNK]))
                at += min(CHUNK, len(view) - at) - len(member.unused_data)
        except zlib.error:
            at = len(view)
        yield b"".join(parts)


def read_records(archive: bytes) -> Iterator[tuple]:
    """Records of one archive as rows of ``RECORDS``.

    ``intact`` is false where the record is cut short or a digest differs. A
    revisit has no payload of its own: its length and digest are those of the
    full payload it stands for.
    """
    for data in inflate(archive):
        if not data:
            continue
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
        stated = fields.get("Content-Length", "")  # empty if the header was cut there
        length = int(stated) if stated.isdecimal() else 0
        block = rest[:length]
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields.get("WARC-Type") == "revisit"
        intact = rest[length:] == b"\r\n\r\n" and _digest(block) == fields.get("WARC-Block-Digest")
        declared = re.search(rb"Content-Length: ([0-9]+)", http)
        size = int(declared[1]) if declared else len(payload)
        label = fields.get("WARC-Payload-Digest", "")
        intact = intact and (revisit or (len(payload) == size and _digest(payload) == label))
        yield (
            fields.get("WARC-Record-ID", "").strip("<>"),
            fields.get("WARC-Type"),
            fields.get("WARC-Target-URI"),
            fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
            size,
            _hex(label),
            None if revisit else payload,
            intact,
        )


def with_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 1000) -> DataFrame:
    """``pages`` with ``refers_to``: the largest ``key`` among equal payloads, null for that row itself.

    Payloads below ``least_bytes`` never refer to another. Equal payloads are
    found by digest; the digests that occur once are dropped before the join.
    """
    digest = F.sha1(F.col(payload))
    large = F.octet_length(F.col(payload)) >= least_bytes
    keepers = (
        pages.where(large)
        .groupBy(digest.alias("_digest"))
        .agg(F.max(key).alias("_keeper"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
        .drop("_copies")
    )
    marked = pages.withColumn("_digest", F.when(large, digest)).join(keepers, "_digest", "left")
    return marked.withColumn("refers_to", F.when(F.col("_keeper") != F.col(key), F.col("_keeper"))).drop("_digest", "_keeper")


def write_archives(
    pages: DataFrame, path: str, record_id: Column, uri: Column, payload: Column, refers_to: Column,
    date: str = "2000-01-01T00:00:00Z", records_per_archive: int = 10_000,
) -> None:
    """Write one record per row of ``pages`` to archives under ``path``, which must not exist yet.

    A null payload is written as an empty one and a null address leaves the
    address out. The same rows always give the same bytes.
    """

    @F.pandas_udf("binary")
    def member(ids: pd.Series, uris: pd.Series, payloads: pd.Series, refers: pd.Series) -> pd.Series:
        rows = zip(ids, uris, payloads, refers)
        return pd.Series([record(i, u, bytes(p or b""), r, date) for i, u, p, r in rows], dtype=object)

    (
        pages.select(member(record_id, uri, payload, refers_to).cast("string").alias("value"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", EMPTY_MEMBER.decode("ISO-8859-1"))
        .option("maxRecordsPerFile", records_per_archive)
        .text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, one archive at a time per task."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for archive in batch["content"]:
                rows: list[tuple] = []
                held = 0
                for row in read_records(archive):
                    rows.append(row)
                    held += len(row[6] or b"")
                    if held > 1 << 24 or len(rows) >= 5000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, RECORDS)
