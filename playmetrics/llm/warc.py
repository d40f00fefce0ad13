"""WARC archives of web pages, written and read as bounded chunks.

A payload longer than one chunk is archived as segments (``continuation``
records), so neither the writer nor the reader ever holds more than a chunk of
it.  Reading gives a table with a row per record and chunk; each row carries the
number of bytes and the digest of the payload up to there, so a record's last
row vouches for the whole.  A payload that was archived before is written as a
``revisit`` that refers to the first record with it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.common import staged
from playmetrics.sources.workspace import job_folder

CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_COLUMNS = ("record_id string, chunk long, content binary, bytes_so_far long, digest_so_far string, "
                 "last boolean, record_type string, refers_to string, uri string")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def urn(record_id: str | None) -> str:
    return f"<urn:x-record:{quote(record_id or '', safe='')}>"


def from_urn(value: str | None) -> str | None:
    return unquote(value[len("<urn:x-record:"):-1]) or None if value else None


def header(fields: dict[str, object]) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode()


def write_record(out, record_id: str | None, uri: str | None, payload: memoryview, digest: str,
                 refers_to: str | None, is_revisit: bool, date: str, chunk: int) -> None:
    """Append one page: a response in segments of at most ``chunk`` payload bytes, or a revisit."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    held = 0 if is_revisit else len(payload)
    segments = max(1, -(-held // chunk))
    for i in range(segments):
        body = payload[i * chunk:min((i + 1) * chunk, held)]
        lead = http if i == 0 else b""
        fields = {"WARC-Type": "continuation" if i else "revisit" if is_revisit else "response",
                  "WARC-Record-ID": urn(record_id) if i == 0 else urn(f"{record_id or ''}#{i + 1}"),
                  "WARC-Date": date, "WARC-Target-URI": quote(uri, safe="!#$%&'()*+,/:;=?@[]~") if uri else None,
                  "Content-Type": "application/http;msgtype=response" if i == 0 else None}
        if i == 0:
            fields["WARC-Payload-Digest"] = f"sha256:{digest}"
        if is_revisit:
            fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": urn(refers_to)}
        if segments > 1:
            fields["WARC-Segment-Number"] = i + 1
            if i:
                fields["WARC-Segment-Origin-ID"] = urn(record_id)
            if i == segments - 1:
                fields["WARC-Segment-Total-Length"] = len(http) + held
        fields["Content-Length"] = len(lead) + len(body)
        member = zlib.compressobj(3, zlib.DEFLATED, 31)  # each record is a gzip member of its own
        for piece in (header(fields), lead, body, b"\r\n\r\n"):
            out.write(member.compress(piece))
        out.write(member.flush())


def read_records(stream: io.BufferedIOBase, content: bool = True, chunk: int = CHUNK) -> Iterator[tuple]:
    """Rows of ``CHUNK_COLUMNS`` from an archive, in order.  A revisit is one row without content;
    its length and digest are those it was written with."""
    number, size, digest, lead, kept = 0, 0, hashlib.sha256(), None, {}
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        left = int(fields["content-length"])
        if fields["warc-type"] != "continuation":
            number, size, digest, kept = 0, 0, hashlib.sha256(), fields
            lead = {}
            while (line := stream.readline()) != b"\r\n":
                left -= len(line)
                name, _, value = line.decode().partition(":")
                lead[name.lower()] = value.strip()
            left -= 2
        common = (kept["warc-type"], from_urn(kept.get("warc-refers-to")),
                  kept.get("warc-target-uri") and unquote(kept["warc-target-uri"]))
        record_id = from_urn(kept["warc-record-id"])
        total = int(lead["content-length"])
        if kept["warc-type"] == "revisit":
            yield (record_id, 0, None, total, kept["warc-payload-digest"].removeprefix("sha256:"), True, *common)
        while left or (not total and kept["warc-type"] != "revisit" and not number):
            part = stream.read(min(left, chunk))
            if left and not part:
                raise ValueError("the archive ends inside a record")
            left -= len(part)
            size += len(part)
            digest.update(part)
            yield (record_id, number, part if content else None, size, digest.hexdigest(), size == total, *common)
            number += 1
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record does not end where its length says")


def write_archives(pages: DataFrame, *, id_col: str = "page_id", uri_col: str | None = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 100, chunk: int = CHUNK,
                   folder: str | None = None) -> DataFrame:
    """Archive every row of ``pages`` and return the archives' ``path`` and number of ``records``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest id
    is a response and the others revisit it; rows that repeat its id are responses too.  A NULL
    payload counts as empty.  Archives go to ``folder``, by default a new one in the cluster's
    shared folder.  A task that is run again replaces its own archive.
    """
    folder = folder or job_folder(pages.sparkSession, "warc")
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), payload.alias("payload"),
                        (F.col(uri_col) if uri_col else F.lit(None)).cast("string").alias("uri")) \
        .withColumn("digest", F.sha2("payload", 256))
    first = (rows.filter(F.octet_length("payload") >= min_revisit_bytes)
             .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
             .filter("copies > 1").select("digest", "first"))
    planned = rows.join(first, "digest", "left").select(
        F.col("id").cast("string").alias("id"), "uri", "payload", "digest",
        F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).cast("string").alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        system, at = file_system(folder)
        system.create_dir(at, recursive=True)
        name = f"{at}/pages-{context.partitionId():06d}.warc.gz"
        partial = f"{name}.{context.taskAttemptId()}"
        n = 0
        with system.open_output_stream(partial, compression=None) as out:
            for batch in batches:
                ids, uris, digests, refers = (batch.column(c).to_pylist()
                                              for c in ("id", "uri", "digest", "refers_to"))
                for i, body in enumerate(batch.column("payload")):
                    write_record(out, ids[i], uris[i], memoryview(body.as_buffer()), digests[i], refers[i],
                                 refers[i] is not None, date, chunk)
                    n += 1
        system.move(partial, name)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name.rpartition('/')[2]}"], "records": [n]})

    return staged(planned.mapInArrow(write, "path string, records long"), "warc-list")


def read_archives(archives: DataFrame, *, content: bool = True, chunk: int = CHUNK) -> DataFrame:
    """The chunks (``CHUNK_COLUMNS``) of all archives in column ``path``; each is read by one task.

    ``content=False`` leaves the payload bytes out, for those who need lengths and digests only.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for path in batch.column("path").to_pylist():
                    system, at = file_system(path)
                    with system.open_input_stream(at, compression=None) as raw:
                        yield from read_records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 17), content, chunk)

        held, size = [], 0
        for row in rows():
            held.append(row)
            size += len(row[2] or b"")
            if len(held) >= 5000 or size >= 8 * CHUNK:
                yield pack(held)
                held, size = [], 0
        if held:
            yield pack(held)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [c.split() for c in CHUNK_COLUMNS.split(", ")]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)],
            names=[name for name, _ in fields])

    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, CHUNK_COLUMNS)


def last_chunks(chunks: DataFrame) -> DataFrame:
    """One row per record: its last chunk, which has the length and digest of the whole payload."""
    return chunks.filter("last")
