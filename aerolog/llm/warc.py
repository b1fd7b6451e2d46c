"""Web pages to WARC archives and back.

Pages are range-sorted by id, so each task writes the records of one id range in
order, rolls to a new file at a compressed size and makes headers and digests
anew.  A file is written under a temporary name and renamed when complete; the
manifest, a Spark table with one row per complete file, says which files count,
so what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.storage import stored

#: A file is closed once it has this many compressed bytes.
ROLL_BYTES = 256_000_000
#: Payloads below this size are written in full each time.
LEAST_SHARED_BYTES = 1000

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: str, fields: dict[str, object], block: bytes, date: str) -> bytes:
    """One gzip member holding one record."""
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    head = {"WARC-Type": kind, "WARC-Date": date, **fields, "WARC-Block-Digest": f"sha1:{digest}", "Content-Length": len(block)}
    # A line break inside a value would end the header.
    lines = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _record_id(page_id: object, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


class _Roller:
    """Writes records to numbered files of one task and tells of each complete file."""

    def __init__(self, folder: str, task: int, roll_bytes: int, date: str):
        self.files, self.folder = pyarrow.fs.FileSystem.from_uri(folder)
        self.files.create_dir(self.folder, recursive=True)
        self.task, self.roll_bytes, self.date = task, roll_bytes, date
        self.number, self.out, self.done = 0, None, []

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.task:06d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.bytes, self.records, self.crc = self.files.open_output_stream(self.temporary, compression=None), 0, 0, 0
            self._put(_record("warcinfo", {"WARC-Record-ID": _record_id(self.name, ""), "WARC-Filename": self.name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n", self.date))
        self._put(record)
        self.records += 1
        if self.bytes >= self.roll_bytes:
            self.close()

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.bytes += len(data)
        self.crc = zlib.crc32(data, self.crc)

    def close(self) -> None:
        if self.out is None:
            return
        self.out.close()
        final = f"{self.folder}/{self.name}"
        try:
            self.files.move(self.temporary, final)
        except OSError:
            # An earlier attempt of this task has put the same file there.
            if self.files.get_file_info(final).size != self.bytes:
                raise
            self.files.delete_file(self.temporary)
        self.done.append((self.name, self.records, self.bytes, self.crc))
        self.out, self.number = None, self.number + 1


def write_archives(pages: DataFrame, folder: str, date: str = "2009-01-01T00:00:00Z", roll_bytes: int = ROLL_BYTES, least_shared: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html); return the manifest.

    ``folder`` is a new one that all executors reach.  The payload is the html in
    UTF-8, empty where null.  Of rows with equal payloads of at least
    ``least_shared`` bytes the one with the largest id is a response and the
    others are revisits that refer to it; of repeated rows with one id, one is.
    The same pages always give the same records.  Manifest: folder, file,
    records, bytes, crc32.  Other columns are ignored.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    narrow = pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size")).where(F.col("size") >= least_shared)
    copied = narrow.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Notes travel to the writers through the same sort as the pages, so the html is shuffled once.
    notes = narrow.join(copied, "digest").where("page_id < original").distinct()
    nothing = F.lit(None).cast("string")
    rows = pages.select("page_id", F.lit(1).alias("kind"), "url", html.alias("html"), nothing.alias("digest"), F.lit(None).cast("long").alias("original"))
    rows = rows.unionByName(notes.select("page_id", F.lit(0).alias("kind"), nothing.alias("url"), nothing.alias("html"), "digest", F.col("original").cast("long").alias("original")))
    rows = rows.repartitionByRange("page_id").sortWithinPartitions("page_id", "kind", "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = _Roller(folder, TaskContext.get().partitionId(), roll_bytes, date)
        current, originals = object(), {}
        for batch in batches:
            for page, kind, url, text, digest, original in zip(*[c.to_pylist() if c.type != pa.string() else c for c in batch.columns]):
                if page != current:
                    current, originals = page, {}
                if kind == 0:
                    originals[digest.as_py()] = original
                    continue
                payload = text.as_py().encode()
                sha = hashlib.sha1(payload)
                key = sha.hexdigest()
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                fields = {
                    "WARC-Target-URI": url.as_py(),
                    "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha.digest()).decode()}",
                    "Content-Type": "application/http; msgtype=response",
                    "Page-ID": page,
                }
                if key in originals:
                    source = originals[key]
                    fields |= {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'revisit:{page}:{url}')}>", "WARC-Refers-To": _record_id(source, key), "WARC-Profile": _REVISIT, "Refers-To-Page-ID": source}
                    roller.write(_record("revisit", fields, head, date))
                else:
                    if len(payload) >= least_shared:
                        originals[key] = page
                    roller.write(_record("response", fields | {"WARC-Record-ID": _record_id(page, key)}, head + payload, date))
            yield from _manifest(roller)
        roller.close()
        yield from _manifest(roller)

    def _manifest(roller: _Roller) -> Iterator[pa.RecordBatch]:
        if roller.done:
            names, records, size, crc = zip(*roller.done)
            roller.done = []
            yield pa.RecordBatch.from_arrays([pa.array([folder] * len(names)), pa.array(names), pa.array(records, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())], names=["folder", "file", "records", "bytes", "crc32"])

    return stored(rows.mapInArrow(write, "folder string, file string, records long, bytes long, crc32 long"), "archive-manifest")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        yield head, stream.read(int(head["content-length"]))


def read_archives(manifest: DataFrame, payloads: bool = False) -> DataFrame:
    """The page records of the files in ``manifest``, each file read as a stream.

    Columns: page_id, url, payload_bytes, payload_digest (hex SHA-1),
    record_type, refers_to (a page id) and, with ``payloads``, payload (null for
    revisits).  Digests and record numbers are checked; a damaged file fails.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" + (", payload binary" if payloads else "")
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), *([pa.binary()] if payloads else [])]
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", *(["payload"] if payloads else [])]
    number = lambda x: int(x) if x not in (None, "None") else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder, file, expected in ((r["folder"], r["file"], r["records"]) for b in batches for r in b.to_pylist()):
            files, path = pyarrow.fs.FileSystem.from_uri(folder)
            rows, held, found = [], 0, 0
            with files.open_input_stream(f"{path}/{file}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for head, block in _records(stream):
                    if head["warc-type"] == "warcinfo":
                        continue
                    found += 1
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
                    full = head["warc-type"] == "response"
                    if full and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"{file}: the payload of page {head['page-id']} does not match its digest")
                    rows.append((number(head.get("page-id")), head.get("warc-target-uri"), size, digest, head["warc-type"], number(head.get("refers-to-page-id")), *([payload if full else None] if payloads else [])))
                    held += len(payload) if payloads else 200
                    if held >= 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, held = [], 0
            if found != expected:
                raise ValueError(f"{file} has {found} records, not {expected}")
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    # One file is one unit of work; without a number, the few short rows would end up in one task.
    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(read, schema)
