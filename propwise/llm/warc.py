"""Web archives packaged as ZIP: writing them, and range-reading their records.

Each partition of pages becomes one ZIP package with two stored (uncompressed)
members: ``archive/data.warc.gz``, in which every record is a gzip member of
its own, and ``indexes/index.cdxj``, a sorted line per record with its reversed
host, time and place.  A reader finds the members through the package's central
directory (ZIP64 included) and then reads single records by byte range; nothing
is extracted.  It also reads packages made elsewhere: with several archives or
indexes, compressed indexes, plain records and digests in base 32.

Pages whose payload another page already carries are written as ``revisit``
records that name it, without the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.llm.store import open_folder, stored
from propwise.session import run_folder

LEAST_BYTES = 1000
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PAGE_ID = "<urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 4 << 20


# --- writing --------------------------------------------------------------

def warc_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def url_key(url: str | None) -> str:
    """A URL as an index sorts it: its host reversed, then path and query, in lower case."""
    if not url:
        return "-"
    rest = url.split("://", 1)[-1].split("#")[0]
    host, slash, path = rest.partition("/")
    return "".join((",".join(reversed(host.split("."))) + ")/" + path).lower().split())


def write_package(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write one partition of pages into one package, record after record.

    A repeated attempt writes a package of its own; only the counted one reports its name.
    """
    system, root = open_folder(folder)
    system.create_dir(root, recursive=True)
    name, lines, at = f"pages-{uuid.uuid4().hex}.wacz", [], 0
    stamp = "".join(c for c in date if c.isdigit())
    with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "size", "digest", "refers_to"))):
                    page_id, url, html, size, digest, refers_to = (x.as_py() for x in row)
                    record = gzip.compress(warc_record(page_id, url, html.encode(), size, digest, refers_to, date), 1, mtime=0)
                    data.write(record)
                    place = {"url": url, "filename": DATA.split("/")[1], "offset": str(at), "length": str(len(record))}
                    lines.append(f"{url_key(url)} {stamp} {json.dumps(place)}")
                    at += len(record)
        with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as index:
            index.write("\n".join(sorted(lines)).encode())
    if lines:
        yield pa.RecordBatch.from_pydict({"package": [name], "n_records": [len(lines)]})


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Archive every page (``page_id``, ``url``, ``html``); returns the packages' names.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest ``page_id`` is a response and the others revisit it.  A null
    ``html`` is an empty payload; pages without ``page_id`` are responses.  A
    repeated row has a record of its own, of the same kind; an empty table gives
    no package.  All records carry the time of this call.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("size", F.octet_length("html").cast("long")).withColumn("digest", F.sha1("html"))
    # The copies are a written table, so the join's own shuffle can be split where one payload fills many pages.
    copies = stored(rows.where(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("of"))
                    .agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n"), "payload-copies")
    typed = (rows.join(copies, F.col("digest") == F.col("of"), "left")
             .withColumn("refers_to", F.when(F.col("page_id") < F.col("newest"), F.col("newest"))).drop("of", "newest"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(typed.mapInArrow(lambda batches: write_package(batches, folder, date), "package string, n_records long"), "packages")


# --- reading --------------------------------------------------------------

def _extra(field: bytes, sizes: list[int]) -> list[int]:
    """Fill values of 0xFFFFFFFF from a directory entry's ZIP64 field."""
    while len(field) >= 4:
        kind, length = struct.unpack("<HH", field[:4])
        if kind == 1:
            wide = iter(struct.unpack(f"<{length // 8}Q", field[4:4 + length // 8 * 8]))
            return [next(wide) if x == 0xFFFFFFFF else x for x in sizes]
        field = field[4 + length:]
    return sizes


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Name, first byte and length of every stored member, from the central directory."""
    end = file.size()
    tail_at = max(0, end - 65_557)
    tail = file.read_at(end - tail_at, tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no ZIP directory")
    entries, length, start = struct.unpack("<HII", tail[at + 10:at + 20])
    if 0xFFFF == entries or 0xFFFFFFFF in (length, start):
        wide_at, = struct.unpack("<Q", file.read_at(20, tail_at + at - 20)[8:16])
        entries, length, start = struct.unpack("<QQQ", file.read_at(56, wide_at)[32:56])
    directory, members, at = file.read_at(length, start), {}, 0
    for _ in range(entries):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, names, extras, comments = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        offset, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + names].decode()
        full, packed, offset = _extra(directory[at + 46 + names:at + 46 + names + extras], [full, packed, offset])
        if method == 0:
            local = file.read_at(30, offset)
            members[name] = (offset + 30 + sum(struct.unpack("<HH", local[26:30])), packed)
        at += 46 + names + extras + comments
    return members


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; the first line is the version or status."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record, compressed or not."""
    head, _, block = (zlib.decompress(record, 31) if record[:2] == b"\x1f\x8b" else record).partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[:int(fields["content-length"])]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, {}, block
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def sha1_hex(digest: str | None) -> str | None:
    """A ``sha1:`` label in hexadecimal digits; archives also write it in base 32."""
    if not digest or not digest.lower().startswith("sha1:"):
        return None
    value = digest[5:]
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def record_places(file: pa.NativeFile, members: dict[str, tuple[int, int]]) -> list[tuple[str | None, int, int]]:
    """URL, first byte and length of every record the package's indexes list, in file order."""
    archives = {name.split("/", 1)[1]: at for name, (at, _) in members.items() if name.startswith("archive/")}
    places = []
    for name, (at, length) in members.items():
        if name.startswith("indexes/") and ".cdx" in name:
            index = file.read_at(length, at)
            for line in (gzip.decompress(index) if index[:2] == b"\x1f\x8b" else index).decode().split("\n"):
                if "{" in line and not line.startswith("!"):
                    place = json.loads(line[line.index("{"):])
                    places.append((place.get("url"), archives[place["filename"]] + int(place["offset"]), int(place["length"])))
    return sorted(places, key=lambda p: p[1])


def read_packages(batches: Iterator[pa.RecordBatch], folder: str, with_payload: bool) -> Iterator[pa.RecordBatch]:
    system, root = open_folder(folder)
    number = lambda urn: int(urn[len(PAGE_ID):-1]) if urn and urn.startswith(PAGE_ID) and urn != f"{PAGE_ID}>" else None
    for batch in batches:
        for name in batch.column(0).to_pylist():
            with system.open_input_file(f"{root}/{name}") as file:
                places, rows, read = record_places(file, stored_members(file)), [], 0
                for i, (url, at, length) in enumerate(places):
                    fields, http, payload = read_record(file.read_at(length, at))
                    revisit, size = fields["warc-type"] == "revisit", http.get("content-length")
                    rows.append({"page_id": number(fields.get("warc-record-id")), "url": url,
                                 "payload_bytes": (int(size) if size else None) if revisit else len(payload),
                                 "payload_digest": sha1_hex(fields.get("warc-payload-digest")) if revisit else hashlib.sha1(payload).hexdigest(),
                                 "record_type": fields["warc-type"], "refers_to": number(fields.get("warc-refers-to")),
                                 **({"payload": payload} if with_payload else {})})
                    read += len(payload)
                    if read > READ_BYTES or i == len(places) - 1 or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=_schema(with_payload))
                        rows, read = [], 0


def _schema(with_payload: bool) -> pa.Schema:
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    return pa.schema(fields + [("payload", pa.binary())] * with_payload)


def read_archives(packages: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """Every record of the packages: digests and sizes of responses are taken from
    the payload that is read, those of revisits from the record's headers.

    Records whose ids are not page numbers have a null ``page_id``.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    parts = max(1, packages.sparkSession.sparkContext.defaultParallelism)
    return (packages.select("package").repartition(parts)
            .mapInArrow(lambda batches: read_packages(batches, folder, with_payload), schema + ", payload binary" * with_payload))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive pages in a new shared folder and read every record back."""
    folder = run_folder(pages.sparkSession, "web-archives")
    return read_archives(write_archives(pages, folder), folder)


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived records of all pages: payload size and digest, and which page a copy refers to."""
    return archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet")).drop("url")
