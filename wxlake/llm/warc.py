"""Web archives: WARC files with an index, packed in ZIP archives.

Each task writes an archive with two stored members, the WARC file and an
index of its records.  Every record is a gzip member of its own.  Readers find
the archive's members through its central directory, ZIP64 included, and read
single records by their byte range; nothing else is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.config import fresh_dir
from wxlake.llm.files import new_file, store
from wxlake.llm.store import keep
from wxlake.llm.words import pieces

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: An archive is closed when its records have so many bytes.
ARCHIVE_BYTES = 1 << 29


# Writing


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, date: str, payload: bytes, original: int | None, revisit: bool) -> bytes:
    """One record: a whole HTTP response, or its headers and the record that has the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{original}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for piece in pieces(batch, "html") for row in piece.to_pylist())
        row = next(rows, None)
        while row is not None:
            with new_file(folder, "pages") as (name, out), zipfile.ZipFile(out, "w") as archive:
                index, at = [], 0
                with archive.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as records:
                    while row is not None and at < ARCHIVE_BYTES:
                        payload, original = (row["html"] or "").encode(), row["original"]
                        revisit = original is not None and original != row["page_id"]
                        record = gzip.compress(_record(row["page_id"], row["url"], date, payload, original, revisit), 6, mtime=0)
                        records.write(record)
                        index.append(json.dumps({"page": row["page_id"], "offset": at, "length": len(record)}))
                        at += len(record)
                        row = next(rows, None)
                archive.writestr(zipfile.ZipInfo(INDEX), "".join(f"{line}\n" for line in index))
            yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([len(index)], pa.int64())})

    return run


def write_archives(pages: DataFrame, folder: str, *, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write one record per page to ZIP archives in ``folder``; returns ``file`` and ``records``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null html is an
    empty payload.  Of the pages with one payload of at least ``least_bytes``
    bytes, the one with the greatest ``page_id`` is stored as a response and
    the others as revisits that refer to it.  Repeated rows of that page are
    responses too, and so are pages whose payload only stands in pages
    without an id.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string"), "html")
    rows = rows.withColumn("digest", F.sha1(F.coalesce(F.col("html").cast("binary"), F.lit(b""))))
    originals = (
        rows.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "original")
    )
    joined = rows.join(originals, "digest", "left").select("page_id", "url", "html", "original")
    return keep(joined.mapInArrow(_write(folder, date), "file string, records long"), "archives")


# Reading


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """The offset and length of each stored member's data, from the central directory."""
    size = file.size()

    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    tail_at = max(0, size - 22 - 0xFFFF)  # an archive comment may follow the end record
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive")
    count, length, start = struct.unpack("<10xHII2x", tail[end : end + 22])
    locator = read(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        large = read(struct.unpack("<Q", locator[8:16])[0], 56)
        count, length, start = struct.unpack("<32xQQQ", large)
    directory, at, found = read(start, length), 0, {}
    for _ in range(count):
        method, packed, full, name, extra, comment, offset = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        title = directory[at + 46 : at + 46 + name].decode()
        field, stop = at + 46 + name, at + 46 + name + extra
        while field + 4 <= stop:
            kind, width = struct.unpack("<HH", directory[field : field + 4])
            if kind == 1:  # ZIP64: the values that don't fit above, in this order
                values = iter(struct.unpack(f"<{width // 8}Q", directory[field + 4 : field + 4 + width // 8 * 8]))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                offset = next(values) if offset == 0xFFFFFFFF else offset
            field += 4 + width
        if method == 0:
            name_length, extra_length = struct.unpack("<26xHH", read(offset, 30))
            found[title] = offset + 30 + name_length + extra_length, packed
        at = stop + comment
    return found


def _headers(lines: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(record: bytes) -> dict:
    """A record's page, type, payload digest and size, and the payload itself or the page that has it."""
    head, _, block = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = block[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    revisit = warc["warc-type"] == "revisit"
    if not revisit and _digest(payload) != digest:
        raise ValueError(f"the payload of {warc['warc-record-id']} doesn't match its digest")
    return {
        "page_id": _page(warc["warc-record-id"]),
        "payload_bytes": int(_headers(http)["content-length"]),
        "payload_digest": digest,
        "record_type": warc["warc-type"],
        "refers_to": _page(warc["warc-refers-to"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def _lines(file: pa.NativeFile, at: int, length: int) -> Iterator[bytes]:
    rest, stop = b"", at + length
    while at < stop:
        file.seek(at)
        data = file.read(min(1 << 20, stop - at))
        at += len(data)
        *lines, rest = (rest + data).split(b"\n")
        yield from lines


_FIELDS = [
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
]


def _read(folder: str, payloads: bool):
    schema = pa.schema(_FIELDS[: len(_FIELDS) - (not payloads)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = store(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with files.open_input_file(f"{path}/{name}") as file:
                    members, rows, size = zip_members(file), [], 0
                    first, _ = members[RECORDS]
                    for line in _lines(file, *members[INDEX]):
                        entry = json.loads(line)
                        record = gzip.decompress(file.read_at(entry["length"], first + entry["offset"]))
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(archives: DataFrame, folder: str, *, payloads: bool = False) -> DataFrame:
    """Every record of the archives that ``write_archives`` returned; with ``payloads``, a response's bytes too."""
    parts = archives.sparkSession.sparkContext.defaultParallelism
    return archives.repartition(max(1, parts), "file").mapInArrow(
        _read(folder, payloads),
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
        + ", payload binary" * payloads,
    )


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the cluster's shared folder."""
    return fresh_dir(pages.sparkSession, "warc")
