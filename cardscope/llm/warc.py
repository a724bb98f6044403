"""WARC records in ZIP-packaged archives: writing, and range reads without extraction.

An archive is a ZIP file whose members are stored uncompressed: the records in
``archive/data.warc`` and one line per record (offset and length) in
``indexes/index.jsonl``. A reader takes the end of the file, follows the central
directory (ZIP64 included) to the members, reads the index and then only the byte
ranges of the records. Files are reached through ``pyarrow.fs``, so they can be in
any shared store that it knows.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope.llm.store import Workspace, join_checked

#: Bytes of records after which a task starts its next archive, and bytes of adjacent records that are read at once.
ARCHIVE_BYTES = 64 << 20
RANGE_BYTES = 4 << 20
DATA, INDEX = "archive/data.warc", "indexes/index.jsonl"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as in ``WARC-Payload-Digest``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record that names the response with the same payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    lines += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    return dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:]), rest


def read_record(data: bytes) -> dict:
    """Fields of one record; the payload of a response is checked against its length and digest."""
    warc, rest = _headers(data)
    http, payload = _headers(rest[: int(warc["Content-Length"])])
    size, digest, refers_to = int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc.get("WARC-Refers-To")
    if warc["WARC-Type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {warc['WARC-Record-ID']} is damaged")
    return {
        "page_id": int(warc["WARC-Record-ID"].strip("<>").rpartition(":")[2]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": warc["WARC-Type"],
        "refers_to": int(refers_to.strip("<>").rpartition(":")[2]) if refers_to else None,
        "html": payload.decode() if warc["WARC-Type"] == "response" else None,
    }


class _Archive:
    """An archive being written; it counts only once its row in the list of archives is committed."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, path = _store(self.path)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = store.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(zipfile.ZipInfo(DATA), "w", force_zip64=True)
        self.index, self.size = io.StringIO(), 0

    def add(self, record: bytes) -> None:
        self.data.write(record)
        self.index.write(json.dumps({"offset": self.size, "length": len(record)}) + "\n")
        self.size += len(record)

    def close(self) -> str:
        self.data.close()
        self.zip.writestr(zipfile.ZipInfo(INDEX), self.index.getvalue())
        self.zip.close()
        self.file.close()
        return self.path


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``, ``refers_to``) below ``folder``; returns the ``path`` of each archive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, paths = None, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(x) for x in ("page_id", "url", "html", "refers_to")), strict=True):
                archive = archive or _Archive(folder)
                archive.add(make_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date))
                if archive.size >= ARCHIVE_BYTES:
                    paths.append(archive.close())
                    archive = None
        paths += [archive.close()] if archive else []
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "path string")


@dataclass
class Member:
    """A stored member: where its bytes start in the archive, and how many they are."""

    start: int
    size: int


def stored_members(file: pa.NativeFile) -> dict[str, Member]:
    """Stored members of a ZIP archive by name, from its central directory; ZIP64 records are followed."""
    total = file.size()
    tail_size = min(total, 22 + 65535 + 20)
    tail = file.read_at(tail_size, total - tail_size)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no end record: not a ZIP archive, or a truncated one")
    count, size, offset = struct.unpack("<HII", tail[at + 10 : at + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (size, offset):
        if tail[at - 20 : at - 16] != b"PK\x06\x07":
            raise ValueError("the ZIP64 locator is missing")
        end64 = file.read_at(56, struct.unpack("<Q", tail[at - 12 : at - 4])[0])
        count, size, offset = struct.unpack("<QQQ", end64[32:56])
    directory, at, members = file.read_at(size, offset), 0, {}
    for _ in range(count):
        method, packed, plain = (*struct.unpack("<H", directory[at + 10 : at + 12]), *struct.unpack("<II", directory[at + 20 : at + 28]))
        name_size, extra_size, comment_size = struct.unpack("<HHH", directory[at + 28 : at + 34])
        (header,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: only the values that did not fit above, in this order
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4 : 4 + length // 8 * 8]))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + length :]
        if method == zipfile.ZIP_STORED:
            local = file.read_at(30, header)
            members[name] = Member(header + 30 + sum(struct.unpack("<HH", local[26:30])), plain)
        at += 46 + name_size + extra_size + comment_size
    return members


def locate_records(archives: DataFrame) -> DataFrame:
    """``path``, ``offset`` and ``length`` of every record, from the indexes inside the archives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = _store(path)
                with store.open_input_file(name) as file:
                    members = stored_members(file)
                    index, data = members[INDEX], members[DATA]
                    rows = [json.loads(x) for x in file.read_at(index.size, index.start).splitlines()]
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(rows), pa.string()), pa.array([data.start + x["offset"] for x in rows], pa.int64()), pa.array([x["length"] for x in rows], pa.int64())], ["path", "offset", "length"])

    return archives.select("path").mapInArrow(run, "path string, offset long, length long")


_FIELDS = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])


def read_records(located: DataFrame) -> DataFrame:
    """Read located records by byte ranges; adjacent records are read together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted(zip(*(batch.column(x).to_pylist() for x in ("path", "offset", "length")), strict=True))
            at = 0
            while at < len(rows):
                path, start, length = rows[at]
                to, end = at + 1, start + length
                while to < len(rows) and rows[to][:2] == (path, end) and end - start < RANGE_BYTES:
                    end, to = end + rows[to][2], to + 1
                store, name = _store(path)
                with store.open_input_file(name) as file:
                    data = file.read_at(end - start, start)
                yield pa.RecordBatch.from_pylist([read_record(data[x - start : x - start + n]) for _, x, n in rows[at:to]], _FIELDS)
                at = to

    return located.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")


def with_revisits(pages: DataFrame, work: Workspace, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` with an equal payload of at least ``least_bytes``, NULL for that page itself."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", "html", F.when(F.octet_length(payload) >= least_bytes, F.sha1(payload)).alias("digest"))
    first = work.keep(keyed.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("size")).filter("size > 1").drop("size"), "repeated")
    return join_checked(keyed, first, "digest", "left").withColumn("refers_to", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")))


def archive_and_read(pages: DataFrame, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page to archives in the shared folder and read all of them back.

    NULL html is an empty payload. Rows that repeat a ``page_id`` are written each
    and are all responses where they hold the first payload. Other columns are ignored.
    """
    work = Workspace(pages.sparkSession, "warc")
    archives = work.keep(write_archives(with_revisits(pages, work, least_bytes), f"{work.path}/archives", date), "written")
    return read_records(locate_records(archives))
