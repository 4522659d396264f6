"""Write web pages as WARC records packaged in ZIP archives, and read records from inside them.

An archive holds two stored members: ``archive/data.warc.gz``, one gzip member
per record, and ``indexes/index.cdxj``, one line per record: the address as a
sortable key, the time, and the record's place as JSON.  Archives of other tools
may hold several of either, under other names, and gzipped indexes.  A reader parses the ZIP directory at the end of the file (ZIP64 too), finds
where the members start, and fetches single records by range; it never unpacks
or reads the archive as a whole.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.shared_files import open_folder
from reelstat.session import materialize, run_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Shorter payloads are always stored in full.
REVISIT_BYTES = 1000
#: An archive is closed after this many stored bytes; records are fetched in ranges of about the second number.
ARCHIVE_BYTES = 256 << 20
RANGE_BYTES = 1 << 20
_DATE = "2024-01-01T00:00:00Z"


def address_key(url: str) -> str:
    """An address with its host names reversed, as indexes sort them: ``org,example)/page?x=1``.

    An address without a host stays as it is; an empty one becomes ``-``.
    """
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url or "-"
    place = f":{port}" if port and (parts.scheme, port) not in (("http", 80), ("https", 443)) else ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))}{place}){parts.path or '/'}{query}".lower()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> tuple[dict[str, str], bytes]:
    """Index fields and bytes of one gzipped WARC record; a revisit names the record that holds its payload."""
    digest = hashlib.sha1(payload).hexdigest()
    url = quote(url or "", safe=":/?#[]@!$&()*+,;=%~")
    fields = {"url": url, "mime": "text/html" if refers_to is None else "warc/revisit", "digest": f"sha1:{digest}"}
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    text = "\r\n".join([*head, "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}", "", ""])
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return fields, packer.compress(text.encode() + payload + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one gzipped WARC record."""
    plain = zlib.decompress(data, 31)
    head, _, rest = plain.partition(b"\r\n\r\n")
    fields = {name: value.strip() for name, value in (line.split(":", 1) for line in head.decode().split("\r\n")[1:])}
    return fields, rest[:int(fields["Content-Length"])]


@dataclass(frozen=True)
class Member:
    """A member of a ZIP archive: its method, stored size and the offset of its local header."""

    method: int
    size: int
    header: int


def read_directory(source: pa.NativeFile) -> dict[str, Member]:
    """The central directory of a ZIP archive, with ZIP64 sizes and offsets where present."""
    total = source.size()
    tail_at = max(0, total - 65_557)
    tail = source.read_at(total - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, size, offset = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        at = struct.unpack_from("<Q", tail, end - 12)[0]
        count, size, offset = struct.unpack_from("<QQQ", source.read_at(56, at), 32)
    directory, at, members = source.read_at(size, offset), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        method = struct.unpack_from("<H", directory, at + 10)[0]
        stored, plain, n_name, n_extra, n_note = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name_end = at + 46 + n_name
        extra = directory[name_end:name_end + n_extra]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:
                # The 64-bit values stand in this order, each only if its 32-bit field is full.
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                stored = next(wide) if stored == 0xFFFFFFFF else stored
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + length:]
        members[directory[at + 46:name_end].decode()] = Member(method, stored, header)
        at = name_end + n_extra + n_note
    return members


def member_start(source: pa.NativeFile, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError("only stored members can be read by range")
    n_name, n_extra = struct.unpack_from("<HH", source.read_at(30, member.header), 26)
    return member.header + 30 + n_name + n_extra


def read_places(source: pa.NativeFile, members: dict[str, Member]) -> dict[str, list[tuple[int, int]]]:
    """Offset and length of every indexed record, in order, by the member that holds it."""
    places: dict[str, set[tuple[int, int]]] = {}
    for name, member in members.items():
        if not name.startswith("indexes/") or not name.endswith((".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")):
            continue
        index = source.read_at(member.size, member_start(source, member))
        for line in (gzip.decompress(index) if name.endswith(".gz") else index).decode().splitlines():
            if "{" in line and not line.startswith("!"):
                place = json.loads(line[line.index(" {"):])
                holder = f"archive/{place['filename'].removeprefix('archive/')}"
                places.setdefault(holder, set()).add((int(place["offset"]), int(place["length"])))
    return {name: sorted(found) for name, found in sorted(places.items())}


def read_records(source: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """All records that an archive's indexes list, fetched in ranges of neighbouring records."""
    members = read_directory(source)
    for name, places in read_places(source, members).items():
        start, first = member_start(source, members[name]), 0
        while first < len(places):
            last, base = first + 1, places[first][0]
            while last < len(places) and sum(places[last]) - base <= RANGE_BYTES:
                last += 1
            data = source.read_at(sum(places[last - 1]) - base, start + base)
            for offset, length in places[first:last]:
                yield parse_record(data[offset - base:offset - base + length])
            first = last


def _write_archive(target, records: Iterator[tuple[dict[str, str], bytes]]) -> int:
    """Pack records until the archive is full; returns how many there are."""
    lines, offset, time = [], 0, re.sub(r"\D", "", _DATE)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as member:
            for fields, data in records:
                member.write(data)
                place = {"filename": DATA.removeprefix("archive/"), "offset": str(offset), "length": str(len(data))}
                lines.append(f"{address_key(fields['url'])} {time} {json.dumps(fields | place)}\n")
                offset += len(data)
                if offset >= ARCHIVE_BYTES:
                    break
        with archive.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as member:
            member.write("".join(sorted(lines)).encode())
    return len(lines)


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, refers_to``: of equal long payloads, all but that of the largest id refer to it."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                        F.sha2(html.cast("binary"), 256).alias("payload"))
    shared = (
        rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("payload")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    )
    shared = materialize(shared, "shared_payloads")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return rows.join(shared, "payload", "left").select("page_id", "url", "html", other.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page; returns ``path, records`` for each archive.

    A task that is run again writes new archives; only those of the run that
    succeeded are listed.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        records = (record(page_id, url, html.encode(), refers_to) for page_id, url, html, refers_to in rows)
        for first in records:
            path = f"{base}/{uuid.uuid4().hex}.wacz"
            with system.open_output_stream(path) as target:
                count = _write_archive(target, _before(first, records))
            yield pa.record_batch([pa.array([path]), pa.array([count])], names=["path", "records"])

    return materialize(with_revisits(pages).mapInArrow(write, "path string, records long"), "archive_list")


def _before(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record in the archives.

    The digest of a payload that is present is computed anew and must match.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def number(field: str | None) -> int | None:
        digits = (field or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows = []
            with system.open_input_file(path) as source:
                for fields, block in read_records(source):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = fields["WARC-Type"]
                    if kind == "response" and hashlib.sha1(block).hexdigest() != digest:
                        raise ValueError(f"{path}: payload of {fields['WARC-Record-ID']} does not match its digest")
                    rows.append((number(fields["WARC-Record-ID"]), int(fields["WARC-Payload-Length"]), digest, kind,
                                 number(fields.get("WARC-Refers-To"))))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return archives.repartition(max(1, archives.count()), "path").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all ``pages`` in the shared folder and describe the records read back.

    Null html is an empty payload.  Repeated rows give repeated records of one
    type; a page without an id is archived like any other.  An empty table
    gives no archive.
    """
    folder = run_dir(pages.sparkSession, "web_archives")
    return read_archives(write_archives(pages, folder), folder)
