"""Exact round trips through the archives, and the package reader on its own."""

import base64
import gzip
import hashlib
import io
import json
import os
import zipfile
from collections import defaultdict

import pyarrow as pa

from propwise.llm import warc
from propwise.session import run_folder

SCHEMA = "page_id long, url string, html string, size int"


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["html"] or "").encode()].append(r["page_id"])
    out = {}
    for r in rows:
        body = (r["html"] or "").encode()
        newest = max((x for x in groups[body] if x is not None), default=None)
        old = len(body) >= 1000 and r["page_id"] is not None and r["page_id"] < newest
        out[r["page_id"]] = (len(body), hashlib.sha1(body).hexdigest(), "revisit" if old else "response", newest if old else None)
    return out


def result(df):
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect()}


def test_odd_pages(spark):
    big = "é\r\n\r\n" * 300
    rows = [(1, "http://a b", big, 0), (2, None, big, 0), (3, "u", None, 0), (4, "u", "", 0), (5, "u", "x" * 999, 0), (6, "u", "x" * 999, 0), (None, "u", big, 0), (1, "http://a b", big, 0), (7, "u", "y" * 200_000, 0)]
    pages = spark.createDataFrame(rows, SCHEMA)
    assert result(warc.archive_pages(pages)) == expected([r.asDict() for r in pages.collect()])
    folder = run_folder(spark, "test-archives")
    full = warc.read_archives(warc.write_archives(pages, folder), folder, with_payload=True)
    assert {r.page_id: bytes(r.payload).decode() for r in full.collect() if r.record_type == "response"} == {2: big, 3: "", 4: "", 5: "x" * 999, 6: "x" * 999, None: big, 7: "y" * 200_000}


def test_no_pages(spark):
    assert warc.archive_pages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pages(spark, sf0001):
    pages = spark.read.parquet(os.path.join(sf0001, "pages.parquet"))
    assert result(warc.archive_pages(pages)) == expected([r.asDict() for r in pages.collect()])


def test_directory_of_many_members():
    """More members than a plain directory can count, so the ZIP64 record is read."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for i in range(66_000):
            z.writestr(str(i), b"%d" % i)
    raw = data.getvalue()
    members = warc.stored_members(pa.PythonFile(io.BytesIO(raw), "r"))
    assert len(members) == 66_000
    start, length = members["65999"]
    assert raw[start:start + length] == b"65999"


def test_package_made_elsewhere(spark):
    """Two archives, one of them uncompressed, a compressed index and other ids; all made up for the test."""
    folder = run_folder(spark, "test-foreign-archives")
    system, root = warc.open_folder(folder)
    system.create_dir(root, recursive=True)
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()

    def record(kind, block, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", "warc-record-id:<urn:uuid:1>", *more, f"Content-Length: {len(block)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    web = "Content-Type: application/http; msgtype=response"
    first = gzip.compress(record("response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello", web))
    second = record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", web, f"WARC-Payload-Digest: sha1:{digest}")
    third = record("resource", b"plain", "Content-Type: text/plain")
    line = lambda url, name, at, n: f"com,example)/ 20200101000000 {json.dumps({'url': url, 'filename': name, 'offset': at, 'length': n})}"
    with system.open_output_stream(f"{root}/other.wacz") as out, zipfile.ZipFile(out, "w") as z:
        z.writestr("datapackage.json", "{}")
        z.writestr("archive/a.warc.gz", first)
        z.writestr("archive/b.warc", second + third)
        z.writestr("indexes/a.cdx.gz", gzip.compress(f"!meta {{}}\n{line('u1', 'a.warc.gz', 0, len(first))}\n".encode()))
        z.writestr("indexes/b.cdxj", line("u3", "b.warc", len(second), len(third)) + "\n" + line("u2", "b.warc", "0", str(len(second))))
    rows = warc.read_archives(spark.createDataFrame([("other.wacz",)], "package string"), folder).collect()
    sha = lambda b: hashlib.sha1(b).hexdigest()
    assert [(r.page_id, r.url, r.payload_bytes, r.payload_digest, r.record_type) for r in rows] == [
        (None, "u1", 5, sha(b"hello"), "response"), (None, "u2", None, sha(b"hello"), "revisit"), (None, "u3", 5, sha(b"plain"), "resource")]


def test_index_keys():
    assert warc.url_key("https://www.Example.com/A b?q=1#top") == "com,example,www)/ab?q=1"
    assert warc.url_key(None) == "-"
