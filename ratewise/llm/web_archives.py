"""Web archives in WARC format, compressed with Zstandard: one frame per record, with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary of all its records, which shrinks
short pages that look alike.  Each record is a frame of its own, so a reader decodes one at a time and a
damaged record does not spoil the next.  A payload that occurs again is stored once; its other records
are revisits that refer to it.

:func:`write_archives` lets Spark's text writer put the frames into files, one archive per partition, on
any storage Spark can write.  An empty skippable frame serves it as line end; readers pass over it.
:func:`read_archives` reads archives of any origin and checks every record's headers and lengths.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = "P*M\x18\0\0\0\0"

#: The dictionary of an archive learns from at most this many bytes of its first pages, up to this size.
SAMPLE_BYTES, DICTIONARY_BYTES = 1 << 20, 1 << 15
BATCH_BYTES = 8 << 20

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = {
    "archive": "string", "position": "long", "record_id": "string", "record_type": "string", "target_uri": "string",
    "refers_to": "string", "payload_bytes": "long", "payload_digest": "string", "payload": "binary", "error": "string",
}
NEEDED = ("warc-record-id", "warc-type", "warc-date", "content-length")


def digest_of(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# Writing


def _record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: an HTTP response, or a revisit that has only the response's headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", uri or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        headers |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<{refers_to}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3) if len(samples) >= 16 else None
    except zstandard.ZstdError:  # too little in common
        return None


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, payload) plus ``refers_to``: the page that holds the same payload, or null.

    Of equal payloads of ``least_bytes`` or more the page with the largest id holds the payload, as do
    repeated rows of that page; all others refer to it.  Only payloads that repeat are joined back.
    """
    key = F.struct(F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"))
    repeated = (
        pages.where(F.octet_length("payload") >= least_bytes)
        .groupBy(key.alias("same"))
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return pages.join(repeated, key == F.col("same"), "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, path: str, date: str | None = None, least_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to new archives under ``path``.

    ``date`` is the time of capture, such as ``2026-01-31T00:00:00Z``, by default now.  The payload is the html in UTF-8, a
    null counting as empty; record ids are ``urn:page:<page_id>``.  Repeated rows give a record each, an
    empty table gives no record, and other columns are ignored.
    """

    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = lambda frames: pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
        compressor = None
        for batch in batches:
            if compressor is None:
                samples, size = [], 0
                for payload in batch.column(2):
                    if size >= SAMPLE_BYTES:
                        break
                    samples.append(payload.as_py()[: SAMPLE_BYTES // 16])
                    size += len(samples[-1])
                shared = _dictionary(samples)
                compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
                if shared:
                    body = zstandard.compress(shared.as_bytes())
                    yield packed([DICTIONARY_FRAME + len(body).to_bytes(4, "little") + body])
            frames, size = [], 0
            for page_id, url, payload, refers_to in zip(*batch.columns, strict=True):
                other = refers_to.as_py()
                record = _record(
                    f"urn:page:{page_id.as_py()}", url.as_py(), payload.as_py(), None if other is None else f"urn:page:{other}", date
                )
                frames.append(compressor.compress(record))
                size += len(frames[-1])
                if size >= BATCH_BYTES:
                    yield packed(frames)
                    frames, size = [], 0
            if frames:
                yield packed(frames)

    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = with_revisits(pages.select("page_id", "url", payload.alias("payload")), least_bytes)
    frames = rows.mapInArrow(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


# Reading


def _frame_end(data: memoryview, start: int) -> int:
    """Where the Zstandard frame at ``start`` ends, found by stepping over its blocks."""
    at = start + zstandard.frame_header_size(data[start : start + 18])
    last = False
    while not last:
        head = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = head & 1, head >> 1 & 3, head >> 3
        at += 3 + (1 if kind == 1 else size)  # a run is stored as one byte
        if at > len(data):
            raise ValueError("frame is cut off")
    return at + 4 * zstandard.get_frame_parameters(data[start : start + 18]).has_checksum


def frames(data: memoryview) -> Iterator[tuple[int, bytes]]:
    """Position and decoded content of each record frame of an archive."""
    at, decoder = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic = bytes(data[at : at + 4])
        if magic == FRAME:
            end = _frame_end(data, at)
            yield at, decoder.decompressobj().decompress(data[at:end])
        elif magic[1:] == DICTIONARY_FRAME[1:] and magic[0] >> 4 == 5:
            end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
            if magic == DICTIONARY_FRAME and at == 0:
                shared = bytes(data[8:end])
                shared = zstandard.ZstdDecompressor().decompressobj().decompress(shared) if shared[:4] == FRAME else shared
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared))
        else:
            raise ValueError("no Zstandard frame")
        at = end


def _headers(lines: bytes) -> dict[str, str]:
    unfolded = re.sub(rb"\r\n[ \t]+", b" ", lines).decode(errors="replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in unfolded[1:])}


def parse_record(record: bytes) -> dict:
    """Fields of one WARC record; ``error`` says what is wrong with it, if anything."""
    head, split, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    named = lambda name: fields[name].strip("<>") if name in fields else None
    out = {"record_id": named("warc-record-id"), "record_type": named("warc-type"), "target_uri": named("warc-target-uri"),
           "refers_to": named("warc-refers-to")}
    if not split or not re.match(rb"WARC/\d+\.\d+(\r\n|$)", head):
        return out | {"error": "no WARC header"}
    if missing := [name for name in NEEDED if not fields.get(name)]:
        return out | {"error": f"missing {', '.join(missing)}"}
    length = fields["content-length"]
    if not length.isdecimal() or int(length) != len(rest) - 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"error": "wrong length"}
    payload, digest = rest[:-4], fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, split, payload = payload.partition(b"\r\n\r\n")
        stated = _headers(http).get("content-length", "")
        size = int(stated) if stated.isdecimal() else len(payload)
        if not split or (out["record_type"] == "response" and size != len(payload)):
            return out | {"error": "wrong HTTP length"}
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": size, "payload_digest": digest}
    found = digest_of(payload)
    if digest and fields["warc-payload-digest"].lower().startswith("sha1:") and digest.upper() != found:
        return out | {"error": "wrong payload digest"}
    return out | {"payload_bytes": size, "payload_digest": found, "payload": payload}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``, as in ``RECORD_FIELDS``.

    A revisit has the size and digest of the full payload but no ``payload``.  A record that breaks the
    format has an ``error`` and nulls for what could not be read; where no next frame can be found, the row
    with the error is the archive's last.  Without ``payloads`` that column is left out.  A task holds one
    archive and one decoded record at a time, so archives should stay well below an executor's memory.
    """
    kinds = {n: t for n, t in RECORD_FIELDS.items() if payloads or n != "payload"}
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, types[t]) for n, t in kinds.items()])

    def records(name: str, data: memoryview) -> Iterator[dict]:
        position = 0
        try:
            for position, record in frames(data):
                yield {"archive": name, "position": position} | parse_record(record)
        except (ValueError, zstandard.ZstdError) as error:
            yield {"archive": name, "position": position, "error": f"damaged archive: {error}"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in (row for b in batches for row in zip(*b.columns, strict=True)):
            rows, size = [], 0
            for row in records(name.as_py(), memoryview(content.as_buffer())):
                rows.append(row)
                size += 500 + (len(row.get("payload") or b"") if payloads else 0)
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, ", ".join(f"{n} {t}" for n, t in kinds.items()))
