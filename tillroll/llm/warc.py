"""Web archives: writing pages as WARC records and reassembling them.

The writer stores each payload once; pages with an equal payload become
revisit records.  Responses travel in chunked transfer framing, and blocks
longer than a segment continue in further records.  The reader takes archives
of any writer: Spark cuts them wherever a version line could begin, and each
record takes as many pieces as its ``Content-Length`` asks for.  Continuation
records are grouped by the record they continue and ordered by segment number;
then the total length is checked and the framing decoded.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import key_runs, run_bounds, staged, with_lookup

VERSION = "WARC/1.1"
END = b"\r\n\r\n"
#: What archives are cut at, the start of the version line of any 1.x record.  Its first byte
#: doesn't recur in it, which line readers need to find it also where their buffers meet.
BOUNDARY = b"WARC/1."
#: More bytes than this without an empty line are no record header, and no record that says it
#: is longer than a binary value can be is believed.
MOST_HEADER, MOST_BLOCK = 1 << 20, (1 << 31) - 1
PAGE = "urn:page:"
DATE = "1970-01-01T00:00:00Z"
RECORDS = ("record_type string, record_id string, target_uri string, refers_to string, "
           "payload binary, payload_digest string, complete boolean")
PARTS = "record_id string, intact boolean, number long, total long, record_type string, target_uri string, block binary"


def digest(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(fields: dict[str, object], block: bytes) -> bytes:
    """Version and header lines, an empty line and the block.  Line breaks in
    values become blanks."""
    lines = [VERSION, *(f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}" for k, v in fields.items() if v is not None)]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + END + block


def http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """The payload as a chunked response.  A chunk also ends inside anything
    that looks like the start of a record, so that readers needn't join pieces."""
    parts = [b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"]
    pieces = payload.split(BOUNDARY)
    pieces = [(BOUNDARY[4:] if i else b"") + p + (BOUNDARY[:4] if i < len(pieces) - 1 else b"")
              for i, p in enumerate(pieces)]
    for piece in pieces:
        for at in range(0, len(piece), chunk_bytes):
            chunk = piece[at:at + chunk_bytes]
            parts += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def http_payload(block: bytes) -> tuple[bytes, bool]:
    """The payload of an HTTP response, and whether its framing is whole."""
    head, _, body = block.partition(END)
    if not re.search(rb"(?i)\r\ntransfer-encoding:[^\r\n]*chunked", head):
        return body, True
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.match(rb"[0-9A-Fa-f]+", body[at:end]) if end >= 0 else None
        if not size:
            return b"".join(parts), False
        length = int(size[0], 16)
        if not length:
            return b"".join(parts), True
        parts.append(body[end + 2:end + 2 + length])
        at = end + 2 + length + 2


def _response_records(page: int, url: str | None, payload: bytes, segment_bytes: int, chunk_bytes: int) -> list[bytes]:
    block = http_response(payload, chunk_bytes)
    cuts = range(0, len(block), segment_bytes)
    own = f"<{PAGE}{page}>"
    fields = {"WARC-Type": "response", "WARC-Record-ID": own, "WARC-Date": DATE, "WARC-Target-URI": url,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if len(cuts) == 1:
        return [record(fields, block)]
    out = [record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])]
    for n, at in enumerate(cuts[1:], 2):
        out.append(record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{PAGE}{page}:{n}>", "WARC-Date": DATE,
            "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": n,
            "WARC-Segment-Total-Length": len(block) if n == len(cuts) else None}, block[at:at + segment_bytes]))
    return out


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 16_384, chunk_bytes: int = 4096) -> None:
    """Write ``pages`` (page_id, url, payload) as gzipped archives to a new
    folder ``path``.

    Of pages with equal payloads the one with the largest ``page_id`` becomes
    the response and the others revisit it.  A null payload is an empty one.
    Pages without ``page_id`` can't be named and are left out.
    """
    @F.pandas_udf("string")
    def digests(payloads: pd.Series) -> pd.Series:
        return payloads.map(lambda p: digest(bytes(p)))

    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), "url",
                                                      payload.alias("payload"))
    known = staged(pages.select("page_id", digests("payload").alias("digest")), "archives")
    shared = known.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
    revisits = staged(known.join(shared.where("least < original").select("digest", "original"), "digest")
                      .where("page_id < original").distinct(), "archives")
    rows = with_lookup(pages.withColumn("digest", digests("payload")), revisits, ["page_id", "digest"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[bytes] = []
            for row in batch.to_pylist():
                if row["original"] is None:
                    out += _response_records(row["page_id"], row["url"], row["payload"], segment_bytes, chunk_bytes)
                else:
                    out.append(record({
                        "WARC-Type": "revisit", "WARC-Record-ID": f"<{PAGE}{row['page_id']}>", "WARC-Date": DATE,
                        "WARC-Target-URI": row["url"], "WARC-Refers-To": f"<{PAGE}{row['original']}>",
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                        "WARC-Payload-Digest": f"sha1:{row['digest']}"}, b""))
            yield pa.record_batch({"record": pa.array(out, pa.binary())})

    (rows.select("page_id", "url", "original", F.when(F.col("original").isNull(), F.col("payload")).alias("payload"),
                 "digest").mapInArrow(records, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", END.decode()).option("compression", "gzip")
     .text(path))


def _number(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"[0-9]{1,18}", text) else None


def _header(data: bytes) -> tuple[dict[str, str], int, int | None] | None:
    """Fields of a record, where its block starts and, if that is known, ends.
    None if ``data`` has no whole header."""
    head, found, _ = data.partition(END)
    if not found or not re.match(rb"\d+\r\n", data):
        return None
    unfolded = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace"))
    fields = {k.strip().lower(): v.strip() for k, c, v in (line.partition(":") for line in unfolded.split("\r\n")) if c}
    start, size = len(head) + len(END), _number(fields.get("content-length"))
    return fields, start, None if size is None or size > MOST_BLOCK else start + size


def records_in(pieces: Iterator[tuple[int, bytes]]) -> Iterator[dict]:
    """Records from ``pieces`` (file, bytes after a boundary) in file order.

    A piece that ends before its record does is joined with those after it.  If
    they don't end where the record should, it was cut short: it keeps its first
    piece and is marked, and the others are looked at anew.  A record without a
    readable length or segment number is marked too."""
    ahead: deque[tuple[int, bytes]] = deque()
    while ahead or (fresh := next(pieces, None)):
        file, first = ahead.popleft() if ahead else fresh
        if not re.match(rb"\d+\r\n", first):
            continue
        parts, length, header = [first], len(first), _header(first)
        while length < (MOST_HEADER if header is None else header[2] or 0):
            if len(ahead) < len(parts):
                if not (fresh := next(pieces, None)):
                    break
                ahead.append(fresh)
            if ahead[len(parts) - 1][0] != file:
                break
            parts.append(BOUNDARY + ahead[len(parts) - 1][1])
            length += len(parts[-1])
            header = header or _header(b"".join(parts))
        if header is None:
            continue
        fields, start, end = header
        data = b"".join(parts)
        intact = end is not None and length >= end and (len(parts) == 1 or not data[end:].strip())
        if intact:
            for _ in parts[1:]:
                ahead.popleft()
        elif start <= len(first):
            data = first
        number = fields.get("warc-segment-number")
        yield {"fields": fields, "block": data[start:end if intact else None], "number": _number(number),
               "whole": intact and (number is None or _number(number) is not None)}


def _finished(kind: str, name: str, url: str | None, block: bytes, whole: bool) -> tuple:
    payload, framed = http_payload(block) if block.startswith(b"HTTP/") else (block, True)
    return kind, name, url, None, payload, digest(payload), whole and framed


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    types = [kinds[c.split()[1]] for c in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _batches(rows: Iterator[tuple[int, tuple]], schema: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """(size, row) gathered to batches of about ``most_bytes``."""
    held, size = [], 0
    for n, row in rows:
        held.append(row)
        size += n + 100
        if size >= most_bytes:
            yield _batch(held, schema)
            held, size = [], 0
    yield _batch(held, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under ``path``, gzipped or not, of version
    1.0 or 1.1: (record_type, record_id, target_uri, refers_to, payload,
    payload_digest, complete).

    Segments become one record.  The payload is the body of an HTTP response,
    and the whole block of any other record.  ``complete`` is false if a header
    has no readable length, a record or the chunked framing breaks off, a
    segment is missing or the total length differs; such records never stop the
    job.  A revisit has no payload, but its digest and the record it refers to.
    Spark may read a large archive that isn't gzipped in parts; a record is then
    incomplete if it holds a version line and lies where two parts meet.
    """
    lines = (spark.read.option("lineSep", BOUNDARY.decode()).text(path)
             .select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("data")))

    def name(value: str | None) -> str | None:
        return value.strip("<>") if value else None

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return records_in((file, data) for batch in batches
                          for file, data in zip(batch["file"].to_pylist(), batch["data"].to_pylist()))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, tuple]]:
            for r in records(batches):
                f = r["fields"]
                about = f.get("warc-type"), name(f.get("warc-record-id")), f.get("warc-target-uri")
                if about[0] == "revisit":
                    yield 0, (*about, name(f.get("warc-refers-to")), None,
                              f.get("warc-payload-digest", "").removeprefix("sha1:") or None, r["whole"])
                elif r["number"] is None:
                    yield len(r["block"]), _finished(*about, r["block"], r["whole"])

        yield from _batches(rows(), RECORDS)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, tuple]]:
            for r in records(batches):
                f = r["fields"]
                if r["number"] is not None and f.get("warc-type") != "revisit":
                    yield len(r["block"]), (
                        name(f.get("warc-segment-origin-id") or f.get("warc-record-id")), r["whole"], r["number"],
                        _number(f.get("warc-segment-total-length")), f.get("warc-type"), f.get("warc-target-uri"), r["block"])

        yield from _batches(rows(), PARTS)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, ("key",)):
            bounds = run_bounds(table.column("key").to_numpy())
            for a, b in zip(bounds, bounds[1:]):
                by_name: dict[str | None, list[dict]] = {}
                for part in table.slice(a, b - a).to_pylist():
                    by_name.setdefault(part["record_id"], []).append(part)
                yield _batch([r for parts in by_name.values() for r in reassembled(parts)], RECORDS)

    return lines.mapInArrow(whole, RECORDS).unionByName(
        lines.mapInArrow(segments, PARTS).withColumn("key", F.xxhash64("record_id"))
        .repartition("key").sortWithinPartitions("key", "number").mapInArrow(joined, RECORDS))


def reassembled(parts: list[dict]) -> list[tuple]:
    """One record from its segments, sorted by number.  A record archived
    several times gives as many rows."""
    first = [p for p in parts if p["number"] == 1]
    once = {p["number"]: p["block"] for p in parts}
    block = b"".join(once.values())
    total = max((p["total"] for p in parts if p["total"] is not None), default=None)
    whole = bool(first) and all(p["intact"] for p in parts) and list(once) == list(range(1, len(once) + 1)) and total == len(block)
    head = first[0] if first else parts[0]
    return [_finished(head["record_type"] if first else "response", head["record_id"], head["target_uri"], block, whole)] * max(len(first), 1)
