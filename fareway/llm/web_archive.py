"""Web pages in ZIP-packaged WARC archives, read back record by record.

Each archive is a ZIP file with two stored (uncompressed) members: ``archive/data.warc.gz``
holds WARC records, each gzipped alone, and ``indexes/index.cdxj`` lists where each record
begins and how long it is. The reader finds the members through the ZIP central directory
and fetches any record by one range read; nothing is extracted. Archives over 4 GB, or with
over 65,535 members, use the ZIP64 directory, which the reader follows too.

A page whose payload equals that of a page with a larger id is stored as a revisit: it has
no payload of its own and refers to the other record.
"""

from __future__ import annotations

import gzip
import json
import struct
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.storage import attempt_name, open_to_read, open_to_write, shared_folder, stored

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Smaller payloads are always stored, since a revisit would save nothing.
SMALLEST_REVISIT = 1_000
#: An archive is closed when its records reach this size.
ARCHIVE_BYTES = 256 << 20


class Member(NamedTuple):
    header: int  # where the member's local header begins
    size: int


def members(file) -> dict[str, Member]:
    """The stored members of a ZIP file, from its central directory."""
    file.seek(0, 2)
    size = file.tell()
    tail_at = max(0, size - 22 - 65_535)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or length == 0xFFFFFFFF or at == 0xFFFFFFFF:
        locator = tail_at + end - 20
        file.seek(locator)
        mark, _, record, _ = struct.unpack("<4sIQI", file.read(20))
        if mark != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        file.seek(record)
        count, length, at = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(at)
    directory, found, place = file.read(length), {}, 0
    for _ in range(count):
        mark, _, _, _, method, _, _, _, packed, plain, name, extra, comment, _, _, _, header = struct.unpack_from("<4sHHHHHHIIIHHHHHII", directory, place)
        if mark != b"PK\x01\x02":
            raise ValueError("the ZIP central directory is damaged")
        place += 46
        title = directory[place : place + name].decode()
        if 0xFFFFFFFF in (plain, packed, header):
            plain, packed, header = _wide(directory[place + name : place + name + extra], plain, packed, header)
        place += name + extra + comment
        if method == 0:
            found[title] = Member(header, plain)
    return found


def _wide(extra: bytes, *values: int) -> list[int]:
    """Sizes and offset from the ZIP64 extra field, which holds those that need 64 bits."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(wide) if value == 0xFFFFFFFF else value for value in values]
        at += 4 + length
    raise ValueError("the ZIP64 extra field is missing")


def data_start(file, member: Member) -> int:
    """Where a member's bytes begin, behind its local header."""
    file.seek(member.header)
    name, extra = struct.unpack_from("<HH", file.read(30), 26)
    return member.header + 30 + name + extra


def read_range(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


class ArchiveReader:
    """Reads single WARC records of a ZIP-packaged archive."""

    def __init__(self, file):
        self.file, found = file, members(file)
        self.start = data_start(file, found[RECORDS])
        lines = read_range(file, data_start(file, found[INDEX]), found[INDEX].size).decode().splitlines()
        self.index = [json.loads(line.split(" ", 2)[2]) for line in lines]

    def record(self, entry: dict) -> tuple[dict[str, str], dict[str, str], bytes]:
        """WARC headers, HTTP headers and payload of an index entry."""
        raw = gzip.decompress(read_range(self.file, self.start + entry["offset"], entry["length"]))
        head, _, block = raw.partition(b"\r\n\r\n")
        warc = _headers(head)
        http, _, payload = block[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
        return warc, _headers(http), payload


def _headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _one_line(text: str | None) -> str:
    return " ".join((text or "").split())


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzipped WARC record: the whole response, or a revisit without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {_one_line(url)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[3:3] = [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


class _Archive:
    """An archive being written."""

    def __init__(self, folder: str):
        self.address = f"{folder}/{attempt_name('pages', '.wacz')}"
        self.out = open_to_write(self.address)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED, allowZip64=True)
        self.records, self.at, self.index = self.zip.open(RECORDS, "w", force_zip64=True), 0, []

    def add(self, url: str | None, record: bytes) -> None:
        self.records.write(record)
        entry = json.dumps({"url": _one_line(url), "offset": self.at, "length": len(record)})
        self.index.append(f"{(_one_line(url) or '-').replace(' ', '%20')} 19700101000000 {entry}\n")
        self.at += len(record)

    def close(self) -> pa.RecordBatch:
        self.records.close()
        self.zip.writestr(INDEX, "".join(self.index))
        self.zip.close()
        self.out.close()
        return pa.RecordBatch.from_pylist([{"address": self.address, "records": len(self.index)}])


def write_archives(pages: DataFrame) -> DataFrame:
    """Store every row of ``pages`` (``page_id``, ``url``, ``html``) as a WARC record.

    A null html is an empty payload, a null url an empty address. Of pages with equal
    payloads of ``SMALLEST_REVISIT`` bytes or more, that with the largest id is a response
    and the others revisit it; rows that repeat the largest id, and rows without an id, are
    responses too. Other columns are ignored. Returns ``address`` and ``records`` of each
    archive.
    """
    folder = shared_folder(pages.sparkSession, "web-archives")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= SMALLEST_REVISIT).groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    # Stored first, so that the join below shuffles both sides and can split a digest that very many pages share.
    repeated = stored(shared.where("n > 1").select("digest", "last"), "web-archives")
    marked = rows.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") < F.col("last"), F.col("last")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            for values in zip(*(batch[name] for name in ("page_id", "url", "payload", "digest", "refers_to"))):
                archive = archive or _Archive(folder)
                row = [value.as_py() for value in values]
                archive.add(row[1], record_bytes(*row))
                if archive.at >= ARCHIVE_BYTES:
                    yield archive.close()
                    archive = None
        if archive:
            yield archive.close()

    written = marked.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "address string, records long")
    return stored(written, "web-archives")


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Every record of the archives: ``page_id``, ``payload_bytes`` and ``payload_digest`` (of
    the full payload, revisits included), ``record_type``, ``refers_to`` and ``url``."""

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch["address"].to_pylist():
                with open_to_read(address) as file:
                    archive = ArchiveReader(file)
                    for i in range(0, len(archive.index), 5_000):
                        rows = []
                        for entry in archive.index[i : i + 5_000]:
                            warc, http, _ = archive.record(entry)
                            rows.append((number(warc["WARC-Record-ID"]), int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"], number(warc.get("WARC-Refers-To")), warc["WARC-Target-URI"]))
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return archives.select("address").repartition(max(1, archives.count())).mapInArrow(read, schema)
