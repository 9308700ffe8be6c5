"""Web archives: WARC records in ZIP packages, written in parallel and read by range.

A package stores its members uncompressed: one archive, whose records are
compressed one by one, and an index of them. A reader finds both through the
package's directory at its end and fetches single records, without unpacking.
Of pages with equal payloads one is kept whole; the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.files import file_folder, new_file, read_in_turn, read_range
from profitlens.llm.tables import read_table, spread, stored
from profitlens.llm.words import slices

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: A package is closed once its archive holds this many bytes.
PACKAGE_BYTES = 256 << 20
#: Records that one task reads in a row.
READ_RECORDS = 1_000
_NO_DATE = "1970-01-01T00:00:00Z"
# Signatures and fields as the ZIP format lays them down.
_LOCAL, _CENTRAL = struct.Struct("<4s5H3L2H"), struct.Struct("<4s6H3L5H2L")
_END, _END64, _LOCATOR64 = struct.Struct("<4s4H2LH"), struct.Struct("<4sQ2H2L4Q"), struct.Struct("<4sLQL")
_FULL = 0xFFFFFFFF


class Member(NamedTuple):
    """A member of a package: where its header begins, its stored size and checksum."""

    name: str
    header: int
    size: int
    crc: int


def member_header(name: str) -> bytes:
    """What stands before a stored member of unknown size; the directory tells its size."""
    return _LOCAL.pack(b"PK\x03\x04", 45, 8, 0, 0, 33, 0, 0, 0, len(name), 0) + name.encode()


def directory(members: list[Member], begin: int) -> bytes:
    """The directory of a package, which starts at ``begin``, in the form for large files."""
    entries = b""
    for m in members:
        extra = struct.pack("<2H3Q", 1, 24, m.size, m.size, m.header)
        entries += _CENTRAL.pack(
            b"PK\x01\x02", 45, 45, 8, 0, 0, 33, m.crc, _FULL, _FULL, len(m.name), len(extra), 0, 0, 0, 0, _FULL
        )
        entries += m.name.encode() + extra
    end64 = _END64.pack(b"PK\x06\x06", 44, 45, 45, 0, 0, len(members), len(members), len(entries), begin)
    locator = _LOCATOR64.pack(b"PK\x06\x07", 0, begin + len(entries), 1)
    return entries + end64 + locator + _END.pack(b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, _FULL, _FULL, 0)


def read_members(path: str, size: int) -> dict[str, tuple[int, int]]:
    """Begin and size of the content of every member of the package of ``size`` bytes, from ranges of it alone.

    Reads the plain directory and the one for large files. A compressed member raises ``ValueError``.
    """
    tail_begin = max(0, size - _END.size - 0xFFFF)
    tail = read_range(path, tail_begin, size - tail_begin)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError(f"{path} is no ZIP package")
    *_, count, length, begin, _ = _END.unpack_from(tail, at)
    if at >= _LOCATOR64.size and tail[at - _LOCATOR64.size :].startswith(b"PK\x06\x07"):
        end64 = _LOCATOR64.unpack_from(tail, at - _LOCATOR64.size)[2]
        *_, count, length, begin = _END64.unpack(read_range(path, end64, _END64.size))
    entries, at, found = read_range(path, begin, length), 0, {}
    for _ in range(count):
        fields = _CENTRAL.unpack_from(entries, at)
        method, packed, plain, name_size, extra_size, comment_size, header = (fields[i] for i in (4, 8, 9, 10, 11, 12, 16))
        name = entries[at + _CENTRAL.size :][:name_size].decode()
        extra, at = entries[at + _CENTRAL.size + name_size :][:extra_size], at + _CENTRAL.size + name_size + extra_size + comment_size
        while extra:
            kind, held = struct.unpack_from("<2H", extra)
            if kind == 1:  # holds, in this order, those fields that are too large for their place
                wide = iter(struct.unpack_from(f"<{held // 8}Q", extra, 4))
                plain = next(wide) if plain == _FULL else plain
                packed = next(wide) if packed == _FULL else packed
                header = next(wide) if header == _FULL else header
            extra = extra[4 + held :]
        if method:
            raise ValueError(f"{name} in {path} is compressed")
        local = _LOCAL.unpack(read_range(path, header, _LOCAL.size))
        found[name] = header + _LOCAL.size + local[9] + local[10], packed
    return found


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record. With ``refers_to`` it has the response's header but leaves its payload to that page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {_NO_DATE}",
        f"WARC-Target-URI: {' '.join((url or 'about:blank').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[5:5] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Record fields, HTTP fields and payload of one record."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = content.partition(b"\r\n\r\n")
    record = fields(head)
    http, _, payload = rest[: int(record["Content-Length"])].partition(b"\r\n\r\n")
    return record, fields(http), payload


def with_references(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, refers_to``: pages of equal payloads refer to the one with the largest ``page_id``.

    That page, and every page with under ``least_bytes`` bytes, refers to nothing.
    Only ids and digests are grouped; each page's text moves once, by its own id.
    """
    digest = F.unhex(F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    pages = pages.select("page_id", "url", "html")
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    digests = pages.where(size >= least_bytes).select("page_id", digest.alias("digest"))
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    references = digests.join(kept, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    return pages.withColumn("digest", digest).join(references, ["page_id", "digest"], "left").drop("digest")


def write_packages(pages: DataFrame) -> DataFrame:
    """Write a record for each row ``(page_id, url, html, refers_to)``; return ``path, size`` of each package.

    A null ``html`` is an empty payload. Repeated rows give repeated records.
    """
    folder = file_folder(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream, crc, index = None, None, 0, []
        written: list[tuple[str, int]] = []
        begin = len(member_header(ARCHIVE))

        def close() -> None:
            archive = Member(ARCHIVE, 0, stream.tell() - begin, crc)
            lines = "".join(index).encode()
            listing = Member(INDEX, stream.tell(), len(lines), zlib.crc32(lines))
            stream.write(member_header(INDEX) + lines)
            stream.write(directory([archive, listing], stream.tell()))
            written.append((path, stream.tell()))
            stream.close()

        for batch in slices(batches, "html"):
            for row in batch.to_pylist():
                if stream is None:
                    path, stream = new_file(folder, "package")
                    stream.write(member_header(ARCHIVE))
                    crc, index = 0, []
                payload = (row["html"] or "").encode()
                record = warc_record(row["page_id"], row["url"], payload, payload_digest(payload), row["refers_to"])
                packed = zlib.compress(record, 1, wbits=31)
                index.append(f"{row['page_id']} {stream.tell() - begin} {len(packed)}\n")
                stream.write(packed)
                crc = zlib.crc32(packed, crc)
                if stream.tell() >= PACKAGE_BYTES:
                    close()
                    stream = None
        if stream is not None:
            close()
        paths, sizes = zip(*written, strict=True) if written else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(sizes, pa.int64())], ["path", "size"])

    return stored(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, size long"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages ``(path, size)``: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, html``.

    ``html`` is null where the record leaves its payload to the page it refers to.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                members = read_members(row["path"], row["size"])
                archive = members[ARCHIVE][0]
                places = [line.split() for line in read_range(row["path"], *members[INDEX]).decode().splitlines()]
                for i in range(0, len(places), READ_RECORDS):
                    run = places[i : i + READ_RECORDS]
                    begin, sizes = archive + int(run[0][1]), [int(size) for _, _, size in run]
                    columns = [[row["path"]], [begin], [sizes]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.list_(pa.int64())), strict=True)],
                        ["path", "begin", "sizes"],
                    )

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "html"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def page(reference: str) -> int:
        return int(reference.removeprefix("<urn:page:").removesuffix(">"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = []
                for packed in read_in_turn(row["path"], row["begin"], row["sizes"]):
                    record, http, payload = parse_record(zlib.decompress(packed, wbits=31))
                    refers = record.get("WARC-Refers-To")
                    rows.append(
                        (
                            page(record["WARC-Record-ID"]),
                            record["WARC-Target-URI"],
                            record["WARC-Type"],
                            page(refers) if refers else None,
                            int(http["Content-Length"]),
                            record["WARC-Payload-Digest"].removeprefix("sha1:"),
                            None if refers else payload.decode(),
                        )
                    )
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    runs = stored(spread(packages, "path").mapInArrow(locate, "path string, begin long, sizes array<long>"), "record-runs")
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"
    return spread(runs, "path", "begin").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How each page stands in the archives written from the pages table, as read back from them."""
    packages = write_packages(with_references(read_table(spark, folder, "pages")))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
