"""Web pages as WARC archives with an index, and indexed reads by coalesced byte ranges.

Each record is a gzip member of its own, so any record can be read alone. The
index holds archive, offset, length, URL and payload digest per record. Reading
sorts the wanted records by place and joins neighbours into few large reads.
Pages whose payload another page already holds become ``revisit`` records
without a payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvolt.llm.storage import stored
from solvolt.session import new_work_dir

#: A task begins a new archive beyond this size.
ARCHIVE_BYTES = 1 << 28
#: Neighbouring records are read together up to this gap and this total size.
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 23
#: Bytes of compressed records that a reading task is meant for, and that are worth a task of their own.
TASK_BYTES = 1 << 27
LEAST_TASK_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:x-page:"

INDEX = pa.schema([("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string())])
RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, captured_at: str) -> bytes:
    """One record: WARC header, HTTP header and, unless it revisits another record, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_ID}{page_id}>", f"WARC-Date: {captured_at}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, rest = record.split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[: int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def _digest() -> Column:
    return F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest")


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) for pages whose payload a page of a larger id has too. Only digests are shuffled."""
    digests = pages.select("page_id", _digest(), F.octet_length(F.coalesce("html", F.lit(""))).alias("bytes")).where(F.col("bytes") >= least_bytes)
    held = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return digests.join(held, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, least_revisit_bytes: int = 0, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of (page_id, url, html) and return the stored index.

    Among equal payloads of at least ``least_revisit_bytes``, the largest
    page_id is the response and the others revisit it. NULL html is an empty
    payload; a NULL url leaves the field out. Rows repeated under the largest
    page_id are all responses. An archive belongs to one attempt of one task,
    and only the index rows of finished tasks name it, so a lost executor never
    leaves a half-written record in the index.
    """
    spark = pages.sparkSession
    folder = new_work_dir(spark, "archives")
    revisits = stored(_revisits(pages, least_revisit_bytes), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None or offset > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = (html or "").encode()
                member = gzip.compress(warc_record(page_id, url, payload, refers_to, captured_at), 6, mtime=0)
                out.write(member)
                rows.append((page_id, f"{folder}/{name}", offset, len(member), url, payload_digest(payload)))
                offset += len(member)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), INDEX.types, strict=True)] if rows else [pa.array([], kind) for kind in INDEX.types], schema=INDEX)
        if out is not None:
            out.close()

    marked = pages.select(F.col("page_id").cast("long"), "url", "html", _digest()).join(revisits, ["page_id", "digest"], "left")
    index = marked.select("page_id", "url", "html", "refers_to").mapInArrow(write, "page_id long, archive string, offset long, length long, url string, payload_digest string")
    return stored(index, "archive-index")


def _runs(places: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Join sorted (offset, length) places into runs that are worth one read."""
    run: list[tuple[int, int]] = []
    for offset, length in places:
        if run and (offset > run[-1][0] + run[-1][1] + GAP_BYTES or offset + length > run[0][0] + READ_BYTES):
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run


def _read_tasks(index: DataFrame) -> int:
    """Tasks for reading the listed records: every core gets some, unless that is too little, and none gets too much."""
    listed = index.agg(F.sum("length")).first()[0] or 0
    return max(1, listed // TASK_BYTES, min(listed // LEAST_TASK_BYTES, index.sparkSession.sparkContext.defaultParallelism))


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` lists: ids, URL, payload size and digest, type, and the text if wanted.

    The index may be any selection of rows. Size and digest of a response come
    from the payload as read; those of a revisit from its header, its text is NULL.
    """
    ordered = index.select("archive", "offset", "length").repartitionByRange(_read_tasks(index), F.col("archive"), F.col("offset")).sortWithinPartitions("archive", "offset")
    schema = RECORD.append(pa.field("payload", pa.string())) if payloads else RECORD

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_archive: dict[str, list[tuple[int, int]]] = {}
            for archive, offset, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                by_archive.setdefault(archive, []).append((offset, length))
            for archive, places in by_archive.items():
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_file(path) as source:
                    for run in _runs(places):
                        data = source.read_at(run[-1][0] + run[-1][1] - run[0][0], run[0][0])
                        rows = []
                        for offset, length in run:
                            warc, http, payload = parse_record(gzip.decompress(data[offset - run[0][0] : offset - run[0][0] + length]))
                            own = warc["WARC-Type"] == "response"
                            row = (
                                int(warc["WARC-Record-ID"][len(RECORD_ID) + 1 : -1]),
                                warc.get("WARC-Target-URI"),
                                len(payload) if own else int(http["Content-Length"]),
                                payload_digest(payload) if own else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                                warc["WARC-Type"],
                                None if own else int(warc["WARC-Refers-To"][len(RECORD_ID) + 1 : -1]),
                            )
                            rows.append(row + ((payload.decode() if own else None),) * payloads)
                        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    kinds = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return ordered.mapInArrow(read, kinds + ", payload string" * payloads)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read every record back through the index."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_records(write_archives(pages), payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
