"""Web archives in ZIP packages: write them, and read records by byte range.

A package holds WARC records, each compressed for itself, in a stored (not
compressed) member, and an index of where they are in another. A reader needs
the package's directory at its end, the index, and then only the bytes of the
records it wants. Packages are read and written through Arrow's file systems,
so they can lie in any store that executors share.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.tables import corpus_table, stored
from moodline.session import new_run_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads below this many bytes are written again rather than referred to.
MIN_REVISIT = 100
#: Bytes of records after which a task begins a new package.
PACKAGE_BYTES = 128 << 20
#: Neighbouring records are fetched together up to this many bytes.
READ_BYTES = 4 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record: a response, or a revisit if it refers to another page."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        block = _HTTP + payload
    else:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "X-Payload-Length": str(len(payload)),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        block = _HTTP
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


class _Package:
    """A package being written."""

    def __init__(self, path: str):
        store, inner = _store(path)
        self.path, self.size, self.index = path, 0, []
        self.file = store.open_output_stream(inner)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(DATA, "w", force_zip64=True)

    def add(self, page_id: int | None, record: bytes) -> None:
        self.data.write(record)
        self.index.append(json.dumps({"page": page_id, "offset": self.size, "length": len(record)}))
        self.size += len(record)

    def close(self) -> tuple[str, int]:
        self.data.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.file.close()
        return self.path, len(self.index)


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to packages under ``folder``; returns ``path, records``.

    Pages with equal payloads of at least MIN_REVISIT bytes are written once,
    for the smallest page_id; the others become revisits. A null html is an
    empty payload. Each attempt of a task writes files of its own and only those
    of finished tasks are listed, so lost executors leave no page out or twice.
    """
    html = F.coalesce("html", F.lit(""))
    ready = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = ready.where(F.octet_length("html") >= MIN_REVISIT).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    again = large.join(first, "digest").where("page_id <> refers_to").select(
        F.col("page_id").alias("id"), F.col("digest").alias("same"), "refers_to").distinct()
    marked = ready.join(again, (F.col("page_id") == F.col("id")) & (F.col("digest") == F.col("same")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, package, done = TaskContext.get().taskAttemptId(), None, []
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, text, digest, refers_to = (c[row].as_py() for c in batch.columns)
                package = package or _Package(f"{folder}/{task:08d}-{len(done):04d}.wacz")
                package.add(page_id, record_bytes(page_id, url, text.encode(), digest, refers_to))
                if package.size >= PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()),
                                          pa.array([n for _, n in done], pa.int64())], names=["path", "records"])

    return stored(marked.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(
        write, "path string, records long"), "packages")


def read_directory(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP file begins, and its size.

    Reads the end of the file, the central directory (in ZIP64 form where sizes
    or places need it) and each member's own header; never the data.
    """
    size = file.size()
    file.seek(max(0, size - 65_557))
    tail = file.read()
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    length, start = struct.unpack("<II", tail[at + 12:at + 20])
    locator = tail[at - 20:at] if at >= 20 else b""
    if locator[:4] == b"PK\6\7":
        file.seek(struct.unpack("<Q", locator[8:16])[0])
        length, start = struct.unpack("<QQ", file.read(56)[40:56])
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    while directory[at:at + 4] == b"PK\1\2":
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, whole, name, extra, comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        place, = struct.unpack("<I", directory[at + 42:at + 46])
        more = directory[at + 46 + name:at + 46 + name + extra]
        while len(more) >= 4:
            kind, n = struct.unpack("<HH", more[:4])
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                values = list(struct.unpack(f"<{n // 8}Q", more[4:4 + n // 8 * 8]))
                whole = values.pop(0) if whole == 0xFFFFFFFF else whole
                packed = values.pop(0) if packed == 0xFFFFFFFF else packed
                place = values.pop(0) if place == 0xFFFFFFFF else place
            more = more[4 + n:]
        if method == 0:
            file.seek(place)
            own_name, own_extra = struct.unpack("<HH", file.read(30)[26:30])
            members[directory[at + 46:at + 46 + name].decode()] = (place + 30 + own_name + own_extra, packed)
        at += 46 + name + extra + comment
    return members


def read_package(path: str, pages: set[int] | None = None) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of a package, or only of those of some ``pages``."""
    store, inner = _store(path)
    with store.open_input_file(inner) as file:
        members = read_directory(file)
        start, size = members[INDEX]
        file.seek(start)
        entries = [json.loads(line) for line in file.read(size).splitlines()]
        start, held, data = members[DATA][0], 0, b""
        for n, entry in enumerate(entries):
            if pages is not None and entry["page"] not in pages:
                continue
            offset, length = entry["offset"], entry["length"]
            if not held <= offset <= offset + length <= held + len(data):
                file.seek(start + offset)
                held, data = offset, file.read(length if pages is not None else max(length, READ_BYTES))
            yield parse_record(data[offset - held:offset - held + length])


def read_records(packages: DataFrame) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest`` of all records.

    ``packages`` has path. A revisit has no payload of its own; its size and
    digest are those of the page it refers to.
    """
    def number(text: str) -> int | None:
        return int(text[10:-1]) if len(text) > 11 else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for headers, payload in read_package(path):
                    response = headers["WARC-Type"] == "response"
                    digest = hashlib.sha256(payload).hexdigest() if response else headers["WARC-Payload-Digest"][7:]
                    rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
                                 number(headers.get("WARC-Refers-To", "")), payload if response else None,
                                 len(payload) if response else int(headers["X-Payload-Length"]), digest))
                    size += len(payload)
                    if size >= READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
    # A number of its own for each package: small rows would else end in one task.
    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(read, (
        "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
        "payload_digest string"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web-archive packages and read back from them."""
    packages = write_packages(corpus_table(spark, sf_dir, "pages"), new_run_dir(spark, "web-archive"))
    return read_records(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
