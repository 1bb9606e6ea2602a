"""Writing web pages to WARC archives, and putting segmented records together again.

A record longer than a segment continues in records of type ``continuation``.
They may lie in any archive and any order: the reader groups them by the
identifier of the record they began with and orders them by segment number.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.members import with_found
from playlens.llm.runs import whole_runs
from playlens.llm.token_files import open_store

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK = 8192


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """A payload in HTTP's chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(part := payload[k : k + size]), part) for k in range(0, len(payload), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; ValueError if the framing is broken. Extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2 + size
        if not size:
            return b"".join(parts)
        if body[at : at + 2] != b"\r\n":
            raise ValueError(f"a chunk of {size} bytes doesn't end where it should")
        parts.append(body[line + 2 : at])
        at += 2


def _record(kind: str, record_id: str, block: bytes, **fields: object) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "2026-01-01T00:00:00Z", "Content-Type": "application/http; msgtype=response"}
    head |= {k.replace("_", "-"): v for k, v in fields.items() if v is not None} | {"Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, segment_bytes: int) -> Iterator[bytes]:
    """The compressed records of one page: a revisit, or a response with its continuations."""
    own = uuid.uuid4().urn
    fields = {
        "WARC_Target_URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC_Payload_Digest": f"sha1:{payload_digest(payload)}", "Page_ID": page_id,
    }
    if refers_to is not None:
        yield _record("revisit", own, HTTP_HEAD, WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", Refers_To_Page_ID=refers_to, **fields)
        return
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record("response", own, block, **fields)
        return
    yield _record("response", own, block[:segment_bytes], WARC_Segment_Number=1, **fields)
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        total = len(block) if start + segment_bytes >= len(block) else None
        yield _record("continuation", uuid.uuid4().urn, block[start : start + segment_bytes], WARC_Segment_Origin_ID=f"<{own}>", WARC_Segment_Number=number, WARC_Segment_Total_Length=total)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of every record of an uncompressed archive stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:20]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _write(folder: str, segment_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        for batch in batches:
            if not batch.num_rows:
                continue
            name = f"{uuid.uuid4().hex}.warc.gz"
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                    page, url, html, refers_to = (x.as_py() for x in row)
                    for record in page_records(page, url, html or b"", refers_to, segment_bytes):
                        out.write(record)
            yield pa.RecordBatch.from_pydict({"name": [name]})

    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, segment_bytes: int = 32_768) -> None:
    """Writes a record for each row (page_id, url, html) to compressed archives in ``folder``.

    Of equal payloads with at least ``least_bytes`` bytes, that with the
    smallest page_id is stored and the others refer to it. A null html is an
    empty payload; a row without page_id is always stored. ``archives`` in the folder
    lists the files of tasks that succeeded.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    sums = rows.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha1("html").alias("sum")).where("page_id is not null").distinct()
    least = sums.groupBy("sum").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = sums.join(least, "sum").where("page_id <> refers_to")
    known = with_found(rows.withColumn("sum", F.sha1("html")).withColumnRenamed("page_id", "doc_id"), revisits.withColumnRenamed("page_id", "doc_id"), ["doc_id", "sum"])
    known = known.withColumnRenamed("doc_id", "page_id")
    known.mapInArrow(_write(folder, segment_bytes), "name string").write.parquet(f"{folder}/archives")


RECORD = "page_id bigint, record_type string, refers_to bigint, digest string, origin string, segment int, total bigint, block binary"
_SCHEMA = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()), ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])


def _whole(value: str | None) -> int | None:
    return None if value is None else int(value)


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for name in (x.as_py() for batch in batches for x in batch.column(0)):
            held, size = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as file, gzip.open(file) as stream:
                for f, block in read_records(io.BufferedReader(stream)):
                    kind = f["warc-type"]
                    held.append({
                        "page_id": _whole(f.get("page-id")), "record_type": kind, "refers_to": _whole(f.get("refers-to-page-id")),
                        "digest": f.get("warc-payload-digest", "").removeprefix("sha1:"), "origin": f.get("warc-segment-origin-id", f["warc-record-id"]),
                        "segment": int(f.get("warc-segment-number", 0)), "total": _whole(f.get("warc-segment-total-length")), "block": b"" if kind == "revisit" else block,
                    })
                    size += len(block)
                    if size > 2**24:
                        yield pa.RecordBatch.from_pylist(held, _SCHEMA)
                        held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, _SCHEMA)

    return run


def reassemble(segments: list[dict]) -> bytes:
    """The payload of a response from its record and continuations; ValueError if any is missing."""
    segments = sorted(segments, key=lambda s: s["segment"])
    block = b"".join(s["block"] for s in segments)
    if len(segments) > 1 or segments[0]["segment"]:
        total = segments[-1]["total"]
        if [s["segment"] for s in segments] != list(range(1, len(segments) + 1)) or total != len(block):
            raise ValueError(f"record {segments[0]['origin']}: {len(block)} of {total} bytes in {len(segments)} segments")
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked\s*$", head) else body


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_runs(batches, "origin", 500):
        records: dict[str, list[dict]] = {}
        for row in table.to_pylist():
            records.setdefault(row["origin"], []).append(row)
        out = []
        for parts in records.values():
            first = min(parts, key=lambda s: s["segment"])
            row = {k: first[k] for k in ("page_id", "record_type", "refers_to", "digest")} | {"payload_bytes": None, "payload": None}
            if first["record_type"] != "revisit":
                payload = reassemble(parts)
                if payload_digest(payload) != first["digest"]:
                    raise ValueError(f"record {first['origin']}: its payload doesn't have the digest {first['digest']}")
                row |= {"payload_bytes": len(payload), "payload": payload}
            out.append(row)
        yield pa.RecordBatch.from_pylist(out, pa.schema([*list(_SCHEMA)[:4], ("payload_bytes", pa.int64()), ("payload", pa.binary())]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record_type, refers_to, digest, payload_bytes, payload) of every page in the archives.

    A revisit has no payload of its own. A record with a missing segment, a
    wrong total length, broken framing or a wrong digest fails the read.
    """
    names = spark.read.schema("name string").parquet(f"{folder}/archives")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = names.repartition(tasks).mapInArrow(_read(folder), RECORD)
    parts = records.repartition("origin").sortWithinPartitions("origin", "segment")
    return parts.mapInArrow(_reassemble, "page_id bigint, record_type string, refers_to bigint, digest string, payload_bytes bigint, payload binary")


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row (page_id, payload_bytes, payload_digest, record_type, refers_to) for each page in the archives.

    A revisit's bytes are those of the payload that it refers to.
    """
    rows = read_archives(spark, folder).drop("payload").checkpoint()
    stored = rows.where("record_type = 'response'").groupBy("digest").agg(F.max("payload_bytes").alias("stored_bytes"))
    return rows.join(stored, "digest").select("page_id", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
