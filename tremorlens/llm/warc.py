"""Web pages as sharded WARC archives, and back.

Records are sorted by page id and cut into shards of equal payload size, at
the same places on every run. One task writes a shard: every record is a gzip
member of its own, and a file is closed when it reaches the wanted compressed
size. Files are written under temporary names and renamed when complete. The
manifest, written last, lists the files that belong to the archive, so what a
lost or repeated task left behind is never read. The same pages always give
the same bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens.llm.scratch import stored
from tremorlens.llm.shards import key_ranges, range_number

SHARD_BYTES = 32 << 20  # of payload, per task; raise it for large archives
FILE_BYTES = 1 << 30  # compressed
REVISIT_BYTES = 0  # smaller payloads are stored again
DATE = "1970-01-01T00:00:00Z"  # pages carry no fetch time
LEVEL = 6
MANIFEST = "manifest"

FILE_SCHEMA = "file string, shard int, records long, bytes long, sha256 string"
RECORD_SCHEMA = ("page_id long, url string, record_type string, payload binary, "
                 "payload_bytes long, payload_digest string, refers_to long")
_ARROW_RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("refers_to", pa.int64())])
_UNSAFE = re.compile(r"[\x00-\x20%\x7f]")
_ESCAPED = re.compile(r"%([0-9A-F]{2})")


def _base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """One WARC record as a gzip member (without a time stamp)."""
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    gz = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return gz.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + gz.flush()


def _record(page: int | None, url: str | None, payload: bytes, refers_to: tuple | None,
            date: str, place: str) -> bytes:
    """A page as a response or, given ``(page,)`` to refer to, as a revisit."""
    digest = _base32(payload)
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    name = f"urn:page:{page}:{digest}"
    fields = [("WARC-Type", "revisit" if refers_to else "response"),
              ("WARC-Record-ID", f"<{name}:{place}>" if refers_to else f"<{name}>"),
              ("WARC-Date", date), ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:
        fields.append(("WARC-Target-URI", _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<urn:page:{refers_to[0]}:{digest}>")]
    block = http if refers_to else http + payload
    fields.append(("WARC-Block-Digest", f"sha1:{_base32(block)}"))
    return _member(fields, block)


class _Files:
    """The files of one shard, closed as they fill up."""

    def __init__(self, folder: str, file_bytes: int, date: str):
        self.fs, self.folder = FileSystem.from_uri(folder)
        self.file_bytes, self.date = file_bytes, date
        self.shard = self.out = None
        self.part = 0

    def add(self, shard: int, member: bytes) -> Iterator[tuple]:
        if self.out and (shard != self.shard or self.size + len(member) > self.file_bytes):
            yield self.close()
        if shard != self.shard:
            self.shard, self.part = shard, 0
        if not self.out:
            self.name = f"pages-{shard:06d}-{self.part:04d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.sum = self.fs.open_output_stream(self.temporary, compression=None), hashlib.sha256()
            self.size = self.records = 0
            self._write(_member([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:file:{self.name}>"),
                                 ("WARC-Date", self.date), ("WARC-Filename", self.name),
                                 ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))
        self._write(member)
        self.records += 1

    def _write(self, member: bytes) -> None:
        self.out.write(member)
        self.sum.update(member)
        self.size += len(member)

    def close(self) -> tuple:
        self.out.close()
        self.out = None
        self.part += 1
        self.fs.move(self.temporary, f"{self.folder}/{self.name}")
        return self.name, self.shard, self.records, self.size, self.sum.hexdigest()


def _writer(folder: str, file_bytes: int, date: str):
    """Writes sorted rows. A row without a page announces that the next pages revisit another."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, done, seen, refers_to, n = _Files(folder, file_bytes, date), [], None, None, 0
        for batch in batches:
            for shard, page, url, sha, mark, first, html in zip(*(c for c in batch.columns)):
                key = (page.as_py(), url.as_py(), sha.as_py())
                if mark.as_py():
                    seen, refers_to = key, (first.as_py(),)
                    continue
                if key != seen:
                    refers_to = None
                n += 1
                done += files.add(shard.as_py(), _record(
                    *key[:2], (html.as_py() or "").encode(), refers_to, date, f"{shard}-{n}"))
                # A page stored twice revisits itself.
                seen, refers_to = key, refers_to or (key[0],)
        if files.out:
            done.append(files.close())
        columns = zip(*done) if done else [[]] * 5
        types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string())
        yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)],
                              names=["file", "shard", "records", "bytes", "sha256"])
    return write


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES,
                  file_bytes: int = FILE_BYTES, revisit_bytes: int = REVISIT_BYTES,
                  date: str = DATE) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files below ``folder``; returns the manifest.

    ``folder`` must be new and one that every executor can write to (a shared
    path, or a store that pyarrow reaches). Of equal payloads of at least
    ``revisit_bytes`` the page with the smallest id (null last, then by url) is
    a response and the others are revisits without content. Null html is an
    empty payload; an empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", F.sha1(html.cast("binary")).alias("sha"), html.alias("html"))
    narrow = stored(keyed.select("page_id", "url", "sha", F.octet_length("html").alias("size")), "pages")
    ranges = key_ranges(narrow.select(F.col("page_id").alias("key"), (F.col("size") + 512).alias("size")),
                        shard_bytes)
    order = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url")
    first = (narrow.where(F.col("size") >= revisit_bytes).groupBy("sha")
             .agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1"))
    marks = (narrow.distinct().join(first, "sha").where(~order.eqNullSafe(F.col("first")))
             .select("page_id", "url", "sha", F.lit(True).alias("mark"), "first.page_id",
                     F.lit(None).cast("string")).toDF("page_id", "url", "sha", "mark", "first", "html"))
    rows = keyed.select("page_id", "url", "sha", F.lit(False).alias("mark"),
                        F.lit(None).cast("long").alias("first"), "html").union(marks)
    sorted_rows = (rows.select(range_number(F.col("page_id"), ranges).alias("shard"), "*")
                   .repartitionById(max(1, len(ranges)), F.col("shard"))
                   .sortWithinPartitions("shard", "page_id", "url", "sha", F.desc("mark")))
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)
    written = sorted_rows.mapInArrow(_writer(folder, file_bytes, date), FILE_SCHEMA)
    written.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(FILE_SCHEMA).parquet(f"{folder}/{MANIFEST}")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The decompressed gzip members of a file, one at a time."""
    gz, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(gz.decompress(data))
            data = gz.unused_data
            if gz.eof:
                yield b"".join(parts)
                gz, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("a WARC file ends within a record")


def _page(name: str) -> int | None:
    page = name.split(":")[2]
    return None if page == "None" else int(page)


def parse_record(record: bytes) -> tuple | None:
    """The columns of ``RECORD_SCHEMA``; None for records that describe the file."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if fields["WARC-Type"] == "warcinfo":
        return None
    block = rest[:int(fields["Content-Length"])]
    if f"sha1:{_base32(block)}" != fields["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    url = fields.get("WARC-Target-URI")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else _base32(payload)
    return (_page(fields["WARC-Record-ID"]),
            url and _ESCAPED.sub(lambda m: chr(int(m[1], 16)), url), fields["WARC-Type"],
            None if revisit else payload, int(http.rpartition(b"Content-Length: ")[2]), digest,
            _page(fields["WARC-Refers-To"]) if revisit else None)


def _reader(folder: str, payloads: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with fs.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for record in filter(None, map(parse_record, _members(stream))):
                        rows.append(record if payloads else (*record[:3], None, *record[4:]))
                        size += record[4] if payloads else 100
                        if size > 8 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)
    return read


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW_RECORD)],
                           schema=_ARROW_RECORD)


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The page records of an archive, each file read by one task.

    Digests are computed anew from what the files hold and compared with the
    headers; a damaged record raises an error. Revisits have no payload.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(f"{folder}/{MANIFEST}").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(_reader(folder, payloads), RECORD_SCHEMA)
