"""WARC archives of web pages: a writer and a splittable reader.

The writer makes one gzip member per record. Of records with equal payloads,
one carries the payload (``response``) and the others refer to it
(``revisit``). Every task writes files of its own and reports them only when
it is done, so files of lost or repeated tasks are never read.

The reader splits archives into byte ranges that are read in parallel. A task
searches its range for the first bytes of a gzip member, accepts a place only
if it decodes to the head of a WARC record, and from there goes from member to
member. It owns the records that start inside its range, and reads the last
one to its end, wherever that is.

Archives lie in any file system that pyarrow reaches by its address.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinika.session import ensure_checkpoint_dir

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
STEP = 1 << 16
SPLIT = 16 << 20
# Smaller payloads are always stored: a reference would take as much room.
LEAST_SHARED = 100
# Bytes of payload handed to Spark at a time.
BATCH = 8 << 20


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit of ``first`` if that is given."""
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else urllib.parse.quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
    }
    if first is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _name(first)}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if first is None:
        block += payload
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write one record per row and return the archives as ``(path, size)``.

    ``payload`` is a text, stored in UTF-8, null as empty. Among equal payloads
    of at least 100 bytes, rows with the smallest id are responses and the
    others revisit it; null ids come last. An empty table writes no archive.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    shared = F.when(F.octet_length("payload") >= LEAST_SHARED, F.sha2(F.col("payload").cast("binary"), 256))
    rows = rows.withColumn("digest", shared)
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND digest IS NOT NULL")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    marked = rows.join(firsts.select("digest", "first"), "digest", "left").select("page_id", "url", "payload", refers.alias("first"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        out, name, size = None, f"pages-{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            for page, address, text, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                data = record(page, address, text.encode(), first, date)
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return marked.mapInArrow(written, "path string, size bigint").checkpoint()


def inflate(source: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The gzip member that starts at a place, and where it ends; None if there is no whole one."""
    source.seek(at)
    unpacker, parts = zlib.decompressobj(31), []
    while not unpacker.eof:
        data = source.read(STEP)
        if not data:
            return None
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
    return b"".join(parts), source.tell() - len(unpacker.unused_data)


def _starts_record(source: pa.NativeFile, at: int) -> bool:
    source.seek(at)
    try:
        return zlib.decompressobj(31).decompress(source.read(4096), len(VERSION)) == VERSION
    except zlib.error:
        return False


def next_record(source: pa.NativeFile, at: int, end: int) -> int | None:
    """The first place from ``at`` to before ``end`` where a record starts."""
    while at < end:
        source.seek(at)
        data = source.read(min(STEP, end - at) + len(MAGIC) - 1)
        k = data.find(MAGIC)
        while k >= 0:
            if _starts_record(source, at + k):
                return at + k
            k = data.find(MAGIC, k + 1)
        at += STEP
    return None


def records(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Records that start in a byte range. Damaged stretches are passed over."""
    at = next_record(source, start, end)
    while at is not None and at < end:
        if found := inflate(source, at):
            data, at = found
            if data.startswith(VERSION):
                yield data
        else:
            at = next_record(source, at + 1, end)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse(data: bytes) -> dict:
    """What a record says of its page. Size and digest are those of the full payload, also for a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    stored = fields["warc-type"] != "revisit"
    return {
        "page_id": _page(fields.get("warc-record-id")),
        "url": urllib.parse.unquote(fields["warc-target-uri"]) if "warc-target-uri" in fields else None,
        "record_type": fields["warc-type"],
        "refers_to": _page(fields.get("warc-refers-to")),
        "payload_bytes": len(payload) if stored else int(_fields(http)["content-length"]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if stored else fields["warc-payload-digest"].removeprefix("sha256:"),
        "payload": payload if stored else None,
    }


def read_warc(archives: DataFrame, payloads: bool = True, split: int = SPLIT) -> DataFrame:
    """Read archives, given as ``(path, size)``, in byte ranges of ``split``.

    One row per record: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (SHA-256, lower-case hex) and, if
    wanted, ``payload`` (null for a revisit). No archives give an empty result.
    """
    ranges = archives.where("size > 0").select("path", F.explode(F.expr(f"sequence(0L, size - 1, {split}L)")).alias("start"))
    fields = {
        "page_id": ("bigint", pa.int64()),
        "url": ("string", pa.string()),
        "record_type": ("string", pa.string()),
        "refers_to": ("bigint", pa.int64()),
        "payload_bytes": ("bigint", pa.int64()),
        "payload_digest": ("string", pa.string()),
    } | ({"payload": ("binary", pa.binary())} if payloads else {})
    schema = pa.schema([(k, t) for k, (_, t) in fields.items()])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                files, name = pyarrow.fs.FileSystem.from_uri(path)
                with files.open_input_file(name) as source:
                    rows, held = [], 0
                    for data in records(source, start, start + split):
                        rows.append(parse(data))
                        held += len(data) if payloads else 500
                        if held > BATCH:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # An explicit number of partitions keeps the short list of ranges from being merged into one task.
    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInArrow(read, ", ".join(f"{k} {t}" for k, (t, _) in fields.items()))
