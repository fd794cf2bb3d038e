"""Web archives (WARC) written from and read back into tables of payload chunks.

A payload travels as rows of at most ``CHUNK_BYTES`` bytes, numbered within its
record, so neither writer nor reader ever holds a whole record.  While reading,
each chunk carries the running SHA-1 and length of its payload; the last chunk
of a record therefore has the digest of the whole.

Large payloads that several pages share are stored once, as the response of the
page with the largest id; the other pages become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import settle
from tideline.session import ensure_checkpoint_dir
from tideline.sources.tables import read_table

CHUNK_BYTES = 1 << 18
REVISIT_BYTES = 1000  # smaller payloads are always stored
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PAGE_URN = "urn:page:"
CHUNKS = ("page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "chunk long, last boolean, data binary")


def plan_records(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with payload size and digest, record type and the page a revisit refers to.

    A null html is an empty payload.  Rows without a page id are never referred
    to; repeated rows of a page that others refer to are all responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    rows = rows.withColumn("bytes", F.octet_length("payload").cast("long"))
    large = rows.where(F.col("bytes") >= REVISIT_BYTES).select("digest", "page_id")
    shared = large.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    return rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", "bytes", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("stored")).alias("refers_to"))


def payload_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Records as rows of at most ``chunk_bytes`` payload bytes, in order; revisits have one empty chunk."""
    stored = F.when(F.col("record_type") == "response", F.col("bytes")).otherwise(0)
    chunks = F.greatest(F.ceil(stored / chunk_bytes), F.lit(1)).cast("int")
    cut = F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.when(F.col("record_type") == "response", chunk_bytes).otherwise(0))
    return records.withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1))).select(
        "page_id", "url", "digest", "bytes", "record_type", "refers_to", "chunk", cut.alias("data"))


def _record_head(row: dict, date: str) -> bytes:
    """WARC header of a record, up to the start of its payload."""
    response = row["record_type"] == "response"
    length = len(HTTP_HEAD) + row["bytes"] if response else 0
    page = "" if row["page_id"] is None else row["page_id"]
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{PAGE_URN}{page}>", "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or f"{PAGE_URN}{page}", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Payload-Length": row["bytes"], "Content-Type": "application/http; msgtype=response", "Content-Length": length,
    }
    if not response:
        fields |= {"WARC-Refers-To": f"<{PAGE_URN}{row['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + (HTTP_HEAD if response else b"")


def write_archives(chunks: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write payload chunks as gzipped archives below ``folder``, one per partition; returns their (path, records).

    ``folder`` is a path or URI that every executor reaches.  An attempt of a
    task writes a file of its own, and only the files of successful attempts
    are returned, so a repeated task leaves no record twice.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        task = TaskContext.get()
        name = f"{base}/pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        records, member = 0, None
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    if not row["chunk"]:
                        if member:
                            member.write(b"\r\n\r\n")
                            member.close()
                        member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0)
                        member.write(_record_head(row, date))
                        records += 1
                    member.write(row["data"])
            if member:
                member.write(b"\r\n\r\n")
                member.close()
        yield pa.RecordBatch.from_pydict({"path": [name], "records": [records]})

    return settle(chunks.mapInArrow(write, "path string, records long"))


def _header(stream: io.BufferedReader) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(PAGE_URN)
    return int(number) if number else None


def read_chunks(stream: io.BufferedReader, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Payload chunks of every record of an uncompressed archive stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _header(stream)
        left = int(head["content-length"])
        if head["warc-type"] == "response":
            while len(line := stream.readline()) > 2:
                left -= len(line)
            left -= len(line)
        row = {"page_id": _page(head["warc-record-id"]), "record_type": head["warc-type"], "refers_to": _page(head.get("warc-refers-to"))}
        running, length, chunk = hashlib.sha1(), 0, 0
        while left or not chunk:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError("archive ends within a record")
            left -= len(data)
            running.update(data)
            length += len(data)
            digest = running.hexdigest()
            if head["warc-type"] == "revisit":
                digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
                length = int(head["warc-payload-length"])
            yield row | {"payload_bytes": length, "payload_digest": digest, "chunk": chunk, "last": not left, "data": data}
            chunk += 1


def read_archives(archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Payload chunks of ``archives`` (path), each with the digest and length of its payload so far.

    Revisit records have no payload; their chunk carries the digest and length
    of the payload they refer to.
    """
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("chunk", pa.int64()), ("last", pa.bool_()), ("data", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    for row in read_chunks(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row["data"]) + 200
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(read, CHUNKS)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder`` and return their payload chunks, read back."""
    archives = write_archives(payload_chunks(plan_records(pages)), folder)
    return read_archives(archives, folder)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record as read back from archives in the session's shared folder."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    chunks = archive_pages(read_table(spark, root, "pages", ["page_id", "url", "html"]), folder)
    return chunks.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
