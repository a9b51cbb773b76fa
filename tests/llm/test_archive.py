"""WARC archives give back every page, and the same bytes on every run."""

from __future__ import annotations

import base64
import hashlib
import zlib

import pytest

from tremorlens.llm import warc

# Invented pages: equal payloads, a repeated row and id, nulls, odd urls, a long page.
PAGES = [(1, "http://a.example/ü?q=1 2%20", "<p>same</p>"), (2, "http://b.example", "<p>same</p>"),
         (2, "http://b.example", "<p>same</p>"), (3, None, None), (4, "line\r\nbreak", ""),
         (5, "u", "\r\n\r\n<b>\0é</b>"), (5, "v", "other"), (None, "no id", "<p>same</p>"),
         (6, "long", "<i>x</i>" * 50_000)] + [(i, f"http://p{i}", f"page {i % 30} " * i) for i in range(10, 90)]
SCHEMA = "page_id long, url string, html string"


def plain(pages):
    first = {}
    for page, url, html in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0, p[1] or "")):
        first.setdefault(html or "", page)
    seen, out = set(), []
    for page, url, html in pages:
        body = (html or "").encode()
        response = first[html or ""] == page and html not in seen
        if response:
            seen.add(html)
            seen.add(html or "" if html is not None else "")
        out.append((page, url, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                    "response" if response else "revisit", None if response else first[html or ""]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard, file", [(32 << 20, 1 << 30), (4000, 1500)])
def test_round_trip(spark, tmp_path, shard, file):
    pages = [p for p in PAGES if p[0] != 4] + [(4, "line\r\nbreak", "")]
    df = spark.createDataFrame(pages, SCHEMA)
    files = warc.write_archive(df, f"{tmp_path}/a", shard, file).collect()
    rows = warc.read_archive(spark, f"{tmp_path}/a").collect()
    got = sorted(((r.page_id, r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                  for r in rows), key=repr)
    assert got == plain(pages)
    assert {r.payload.decode() for r in rows if r.payload is not None} == {p[2] or "" for p in pages}
    assert sum(f.records for f in files) == len(pages)
    for f in files:
        data = (tmp_path / "a" / f.file).read_bytes()
        assert len(data) == f.bytes and hashlib.sha256(data).hexdigest() == f.sha256
        assert zlib.decompressobj(31).decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
    again = warc.write_archive(df.repartition(7), f"{tmp_path}/b", shard, file).collect()
    assert sorted(again) == sorted(files)


def test_stray_and_damaged_files(spark, tmp_path):
    df = spark.createDataFrame(PAGES, SCHEMA)
    f = warc.write_archive(df, f"{tmp_path}/a").first()
    (tmp_path / "a" / "pages-999999-0000.warc.gz").write_bytes(b"left by a lost task")
    assert warc.read_archive(spark, f"{tmp_path}/a", payloads=False).count() == len(PAGES)
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1:X>\r\n"
                          b"WARC-Block-Digest: sha1:X\r\nContent-Length: 1\r\n\r\na\r\n\r\n")
    assert f.records == len(PAGES)


def test_empty_table(spark, tmp_path):
    assert warc.write_archive(spark.createDataFrame([], SCHEMA), f"{tmp_path}/a").count() == 0
    assert warc.read_archive(spark, f"{tmp_path}/a").count() == 0
