"""Web archives packed in ZIP files: writing them, and reading single records without extraction.

Each package stores (never compresses) its members: the archive, whose records are compressed one
by one, and an index with every record's place. A reader takes the ZIP directory from the file's end,
looks up where the members lie, and then reads any record by its byte range.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.sources.tables import new_run_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# A package is closed once its archive holds so many bytes.
PACKAGE_BYTES = 256 << 20
# Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that Spark names; Arrow knows its S3 schemes as s3."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def _record(page: dict, captured: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit that names the response."""
    body = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['payload_bytes']}\r\n\r\n").encode()
    head = [("WARC-Type", "revisit" if page["revisit"] else "response"),
            ("WARC-Record-ID", f"<urn:page:{page['page_id']}>"), ("WARC-Date", captured),
            ("WARC-Target-URI", quote(page["url"] or "", safe=":/?#[]@!$&'()*+,;=%~")),
            ("WARC-Payload-Digest", f"sha1:{page['payload_digest']}"),
            ("Content-Type", "application/http; msgtype=response")]
    if page["revisit"]:
        head.append(("WARC-Refers-To", f"<urn:page:{page['refers_to']}>"))
        head.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    else:
        body += (page["html"] or "").encode()
    head.append(("Content-Length", str(len(body))))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 1, mtime=0)


def write_packages(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive `pages` (page_id, url, html; other columns are ignored) in packages under `folder`.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest page_id is kept as
    a response and the others revisit it; rows that repeat this page_id are responses too. Null html is
    an empty payload. `folder` is a path or URI that all executors reach. Returns the packages
    (path, records). Every attempt of a task writes files of its own, and only those of the
    attempt that succeeded are returned.
    """
    whole = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns({
        "payload_bytes": F.octet_length("html").cast("long"), "payload_digest": F.sha1("html")})
    same = (whole.filter(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest")
            .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).filter("pages > 1"))
    planned = whole.join(same.drop("pages"), "payload_digest", "left").withColumn(
        "revisit", F.coalesce(~F.col("page_id").eqNullSafe(F.col("refers_to")) & F.col("refers_to").isNotNull(),
                              F.lit(False)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        store.create_dir(root, recursive=True)
        pages_ = (page for batch in batches for k in range(0, batch.num_rows, 100)
                  for page in batch.slice(k, 100).to_pylist())
        page = next(pages_, None)
        while page:
            path, lines, at = f"{root}/{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while page and at < PACKAGE_BYTES:
                        record = _record(page, captured)
                        archive.write(record)
                        lines.append(json.dumps({"offset": at, "length": len(record)}))
                        at += len(record)
                        page = next(pages_, None)
                package.writestr(INDEX, "\n".join(lines))
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(lines)])], ["path", "records"])

    return planned.mapInArrow(write, "path string, records long").checkpoint()


def zip_members(read: callable, size: int) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file lie: name to (offset, length).

    `read(offset, length)` gives bytes of the file, which is `size` bytes long. The directory is
    found from the file's end, also where it takes the 64-bit form. Compressed members are left out.
    """
    tail_at = max(0, size - 65_557 - 20)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        record = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, members, at = read(start, length), {}, 0
    while directory[at:at + 4] == b"PK\1\2":
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full = struct.unpack_from("<II", directory, at + 20)
        name_size, extra_size, comment_size = struct.unpack_from("<HHH", directory, at + 28)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, count = struct.unpack_from("<HH", extra)
            if kind == 1:  # the 64-bit values stand in for those that are all ones
                wide = iter(struct.unpack_from(f"<{count // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + count:]
        if method == zipfile.ZIP_STORED:
            local = struct.unpack("<HH", read(offset + 26, 4))
            members[name] = (offset + 30 + sum(local), packed)
        at += 46 + name_size + extra_size + comment_size
    return members


def _parse(record: bytes) -> dict:
    """Headers (lower-case names) and payload of one compressed record."""
    stream = io.BytesIO(gzip.decompress(record))
    stream.readline()

    def headers() -> dict[str, str]:
        return {name.lower(): value.strip() for name, _, value in (
            line.decode().partition(":") for line in iter(stream.readline, b"\r\n"))}

    found = headers()
    body_end = stream.tell() + int(found["content-length"])
    stream.readline()
    found["http"] = headers()
    found["payload"] = stream.read(body_end - stream.tell())
    return found


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """Read the records of packages (path) back, each by its byte range.

    Returns page_id, url, record_type (response or revisit), refers_to, payload_bytes and
    payload_digest (of the full payload) and payload (null for revisits). A response whose payload does not
    match its digest raises an error.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _file_system(folder)[0]
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            with store.open_input_file(path) as file:
                members = zip_members(lambda at, count: file.read_at(count, at), file.size())
                start, length = members[INDEX]
                lines = [json.loads(x) for x in file.read_at(length, start).splitlines()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(lines)), pa.array([members[ARCHIVE][0] + x["offset"] for x in lines], pa.int64()),
                 pa.array([x["length"] for x in lines], pa.int64())], ["path", "offset", "length"])

    page = lambda uri: int(uri[10:-1]) if uri and uri[10:-1] != "None" else None

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path, file = _file_system(folder)[0], None, None
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                out = []
                for at in batch.slice(k, 200).to_pylist():
                    if at["path"] != path:
                        path, file = at["path"], store.open_input_file(at["path"])
                    found = _parse(file.read_at(at["length"], at["offset"]))
                    digest, payload = found["warc-payload-digest"].removeprefix("sha1:"), found["payload"]
                    response = found["warc-type"] == "response"
                    if response and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{path}: the record at {at['offset']} does not match its digest")
                    out.append((page(found["warc-record-id"]), found["warc-target-uri"], found["warc-type"],
                                page(found.get("warc-refers-to")), int(found["http"]["content-length"]), digest,
                                payload if response else None))
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), types)],
                    ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    parts = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = packages.select("path").repartition(parts).mapInArrow(places, "path string, offset long, length long")
    return listed.repartition(parts).sortWithinPartitions("path", "offset").mapInArrow(
        records, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive pages in a new folder of the shared scratch space and read all records back."""
    folder = new_run_dir(pages.sparkSession, "web-archive")
    return read_packages(write_packages(pages, folder), folder)
