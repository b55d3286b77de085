"""WARC archives with segmented records, written and read by Spark.

A record that is longer than a segment goes on in continuation records. Reading
groups these by the identifier of their origin, orders them by segment number,
verifies the total length and takes off the chunked transfer framing. Pages whose
payload another page has already are written as revisits, without payload.

Archives are gzip files of a bounded number of records, each of bounded length, so
that a task can hold the one it reads.
"""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENT = 1 << 16
CHUNK = 1 << 12
ARCHIVE_RECORDS = 1000
END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, "
           "payload_digest string, payload_bytes bigint, payload binary, complete boolean")
SEGMENTS = RECORDS + ", segment int, total bigint, block binary"


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return b32encode(sha1(payload).digest()).decode()


def frame(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[at:at + CHUNK] for at in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unframe(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        at = end + 2 + size
        if size < 0 or body[at:at + 2] != b"\r\n":
            # Behind the last chunk there may be trailer lines.
            return b"".join(parts) if size == 0 and body.endswith(b"\r\n\r\n") else None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2:at])
        at += 2
    return None


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in (fields | {"Content-Length": len(block)}).items()
             if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def records(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> list[bytes]:
    """The WARC records of one page: a revisit, or a response in as many segments as needed."""
    uri = None if uri is None else "%20".join(uri.split())
    head = {"WARC-Record-ID": f"<{record_id}>", "WARC-Target-URI": uri,
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest(payload)}",
            "Content-Type": "application/http;msgtype=response"}
    if refers_to:
        http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        return [_record({"WARC-Type": "revisit", **head, "WARC-Profile": IDENTICAL,
                         "WARC-Refers-To": f"<{refers_to}>"}, http)]
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + frame(payload)
    parts = [block[at:at + SEGMENT] for at in range(0, len(block), SEGMENT)]
    if len(parts) == 1:
        return [_record({"WARC-Type": "response", **head}, block)]
    out = [_record({"WARC-Type": "response", **head, "WARC-Segment-Number": 1}, parts[0])]
    for k, part in enumerate(parts[1:], 2):
        out.append(_record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{k}>",
            "WARC-Date": head["WARC-Date"], "WARC-Segment-Origin-ID": f"<{record_id}>",
            "WARC-Segment-Number": k,
            "WARC-Segment-Total-Length": len(block) if k == len(parts) else None}, part))
    return out


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (``record_id, uri, payload``: binary) as archives into ``path``.

    Of the pages with an equal payload of ``least_bytes`` or more, the one with the
    smallest ``record_id`` holds it. Rows without an id are left out, as nothing could
    refer to them; a null payload is empty. Rows that repeat an id are records of their
    own: the second is named ``copy2:`` and the id, and so on."""
    copy = F.row_number().over(Window.partitionBy("record_id").orderBy("_sha"))
    rows = (pages.where("record_id is not null")
            .withColumn("payload", F.coalesce("payload", F.lit(b"")))
            .withColumn("_sha", F.unhex(F.sha1("payload")))
            .withColumn("_long", F.octet_length("payload") >= least_bytes)
            .withColumn("_copy", copy))
    name = lambda key, copy: F.concat(
        F.when(copy > 1, F.concat(F.lit("copy"), copy, F.lit(":"))).otherwise(""), key.cast("string"))
    own = F.struct("record_id", "_copy")
    shared = (rows.where("_long").groupBy("_sha")
              .agg(F.min(own).alias("_first"), F.max(own).alias("_last"))
              .where("_first != _last")
              .select("_sha", name(F.col("_first.record_id"), F.col("_first._copy")).alias("_first")))

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, uri, payload, first in batch.itertuples(index=False):
                refers = f"urn:page:{first}" if first and first != key else None
                yield pd.DataFrame({"value": records(f"urn:page:{key}", uri, payload, refers)})

    (rows.join(shared, "_sha", "left")
     .select(name(F.col("record_id"), F.col("_copy")), "uri", "payload", "_first")
     .mapInPandas(written, "value binary")
     .select(F.col("value").cast("string"))  # the same bytes: text files take strings only
     .write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path))


def _fields(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """The header lines of the next record; None at the end."""
    line = stream.readline()
    while line == b"\r\n":
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record starts with {line[:40]!r}")
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _opened(block: bytes, total: int | None, fields: dict[str, object]) -> dict[str, object]:
    """A whole record with the payload of its HTTP response; ``complete`` tells whether
    length, framing and digest are right."""
    head, _, body = block.partition(b"\r\n\r\n")
    named = dict(line.lower().split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    if fields["record_type"] == "revisit":
        return fields | {"payload_bytes": int(named.get(b"content-length", 0)), "complete": True}
    payload = unframe(body) if b"chunked" in named.get(b"transfer-encoding", b"") else body
    if payload is None or total not in (None, len(block)):
        return fields | {"complete": False}
    found = digest(payload)
    return fields | {"payload": payload, "payload_bytes": len(payload), "payload_digest": found,
                     "complete": fields["payload_digest"] in (None, found)}


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.split()[0] for f in SEGMENTS.split(", ")]
    strip = lambda value: value and value.strip("<>")
    for batch in batches:
        for content in batch["content"]:
            stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
            rows, held = [], 0
            while (f := _fields(stream)) is not None:
                block = stream.read(int(f.get("content-length", 0)))
                row = dict.fromkeys(names) | {
                    "record_id": strip(f.get("warc-segment-origin-id") or f["warc-record-id"]),
                    "record_type": f.get("warc-type"), "refers_to": strip(f.get("warc-refers-to")),
                    "target_uri": f.get("warc-target-uri"),
                    "payload_digest": f.get("warc-payload-digest", "").rpartition(":")[2] or None}
                if "warc-segment-number" in f:
                    total = f.get("warc-segment-total-length")
                    row |= {"segment": int(f["warc-segment-number"]), "block": block,
                            "total": total and int(total)}
                else:
                    row = _opened(block, None, row)
                rows.append(row)
                held += len(block)
                if held > 1 << 23:
                    yield pd.DataFrame(rows, columns=names).astype(object)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names).astype(object)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, segments put together again.

    A segment that is there twice counts once. If one is missing, or length, framing or
    digest are wrong, ``complete`` is false. A revisit has no payload, but the size and
    digest of the one it refers to."""
    parsed = (spark.read.format("binaryFile").load(path).select("content")
              .mapInPandas(_parsed, SEGMENTS))
    names = [f.split()[0] for f in RECORDS.split(", ")]
    segmented = (parsed.where("segment is not null").groupBy("record_id").agg(
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in
          ("record_type", "refers_to", "target_uri", "payload_digest")),
        F.max("total").alias("total"),
        F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts")))

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.to_dict("records"):
                parts, total = r.pop("parts"), r.pop("total")
                whole = [p["segment"] for p in parts] == [*range(1, len(parts) + 1)]
                block = b"".join(bytes(p["block"]) for p in parts)
                rows.append(_opened(block, int(total) if whole and pd.notna(total) else -1, r))
            yield pd.DataFrame(rows, columns=names).astype(object)

    return (parsed.where("segment is null").select(*names)
            .unionByName(segmented.mapInPandas(joined, RECORDS)))
