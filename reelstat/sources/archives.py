"""Landed archives: digests, member checks, member lines and gzip extracts.

Digests run on the JVM (``md5``, ``sha2``).  Reading ZIP members and gzip
streams has no Spark built-in, so those steps run in ``mapInPandas``; every
archive is independent and member lines are yielded in bounded batches, so
a large member never has to fit in one pandas frame.
"""

from __future__ import annotations

import gzip
import io
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from reelstat.functions import checksum
from reelstat.sources.executors import ship_package

REQUIRED_MEMBERS = ("ratings.csv", "movies.csv", "links.csv", "tags.csv")
GZIP_MAGIC = b"\x1f\x8b"
LINE_BATCH = 10000


def required_members(archive_name: str) -> list[str]:
    base = archive_name[:-4] if archive_name.endswith(".zip") else archive_name
    return sorted(f"{base}/{m}" for m in REQUIRED_MEMBERS)


def archive_rows(files: DataFrame) -> DataFrame:
    return files.where(F.col("file_name").endswith(".zip"))


def verify_checksums(files: DataFrame) -> DataFrame:
    """Each archive's MD5 against the first token of its '.md5' sidecar (case-insensitive).

    The digest is plain ASCII; the file name after it may hold any bytes, so
    the sidecar is decoded byte by byte.
    """
    archives = archive_rows(files).select(F.col("file_name").alias("archive"), checksum("content", "md5").alias("actual"))
    sidecars = files.where(F.col("file_name").endswith(".zip.md5")).select(
        F.expr("substring(file_name, 1, length(file_name) - 4)").alias("archive"),
        F.lower(F.nullif(F.regexp_extract(F.decode("content", "ISO-8859-1"), r"^\s*(\S+)", 1), F.lit(""))).alias("expected"))
    joined = archives.join(sidecars, "archive", "left")
    return joined.select("archive", "expected", "actual",
                         F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)).alias("passed"))


AUDIT_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member_count", T.IntegerType()),
    T.StructField("damaged_members", T.IntegerType()),
    T.StructField("missing_required", T.ArrayType(T.StringType())),
    T.StructField("passed", T.BooleanType()),
])


def _member_is_damaged(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    try:
        with zf.open(info) as stream:
            crc = 0
            while True:
                chunk = stream.read(1 << 20)
                if not chunk:
                    break
                crc = zlib.crc32(chunk, crc)
        return crc != info.CRC
    except Exception:
        return True


def audit_archive(name: str, content: bytes) -> tuple:
    required = required_members(name)
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        infos = zf.infolist()
    except Exception:
        return (name, 0, 0, required, False)
    with zf:
        names = {i.filename for i in infos}
        damaged = sum(1 for i in infos if _member_is_damaged(zf, i))
    missing = [m for m in required if m not in names]
    return (name, len(infos), damaged, missing, damaged == 0 and not missing)


def _audit(batches):
    for pdf in batches:
        rows = [audit_archive(n, bytes(c)) for n, c in zip(pdf["file_name"], pdf["content"])]
        yield pd.DataFrame(rows, columns=AUDIT_SCHEMA.fieldNames()).astype(
            {"member_count": "int32", "damaged_members": "int32"})


def audit_archives(files: DataFrame) -> DataFrame:
    """Per archive: members listed, members failing their CRC, required members missing."""
    ship_package()
    return archive_rows(files).select("file_name", "content").mapInPandas(_audit, AUDIT_SCHEMA)


LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def split_lines(stream, chunk_size: int = 1 << 20):
    """Lines of a byte stream split at every b'\\n' (a preceding b'\\r' is dropped)."""
    rest = b""
    while True:
        chunk = stream.read(chunk_size)
        if not chunk:
            break
        parts = (rest + chunk).split(b"\n")
        rest = parts.pop()
        for part in parts:
            yield part[:-1] if part.endswith(b"\r") else part
    if rest:
        yield rest[:-1] if rest.endswith(b"\r") else rest


def _extract(batches):
    cols = LINES_SCHEMA.fieldNames()
    for pdf in batches:
        rows = []
        for name, content in zip(pdf["file_name"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                for member in required_members(name):
                    with zf.open(member) as stream:
                        for no, raw in enumerate(split_lines(stream), start=1):
                            rows.append((name, member, no, raw.decode("utf-8", errors="replace")))
                            if len(rows) >= LINE_BATCH:
                                yield pd.DataFrame(rows, columns=cols)
                                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=cols)


def extract_member_lines(archives: DataFrame) -> DataFrame:
    """One row per line of each required member of the given (accepted) archives."""
    ship_package()
    return archives.select("file_name", "content").mapInPandas(_extract, LINES_SCHEMA)


HEADER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("passed", T.BooleanType()),
])


def gzip_header_ok(content: bytes, prefix: bytes = b"tconst\t") -> bool:
    if not content.startswith(GZIP_MAGIC):
        return False
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
            return stream.read(len(prefix)) == prefix
    except Exception:
        return False


def _check_gzip(batches):
    for pdf in batches:
        rows = [(n, gzip_header_ok(bytes(c))) for n, c in zip(pdf["file_name"], pdf["content"])]
        yield pd.DataFrame(rows, columns=HEADER_SCHEMA.fieldNames())


def check_gzip_headers(files: DataFrame) -> DataFrame:
    """Per '.tsv.gz' file: gzip data whose text starts with 'tconst' and a tab."""
    ship_package()
    return (files.where(F.col("file_name").endswith(".tsv.gz")).select("file_name", "content")
            .mapInPandas(_check_gzip, HEADER_SCHEMA))


GZIP_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def _gzip_lines(batches):
    cols = GZIP_LINES_SCHEMA.fieldNames()
    for pdf in batches:
        rows = []
        for name, content in zip(pdf["file_name"], pdf["content"]):
            with gzip.GzipFile(fileobj=io.BytesIO(bytes(content))) as stream:
                rest = b""
                no = 0
                while True:
                    chunk = stream.read(1 << 20)
                    if not chunk:
                        break
                    parts = (rest + chunk).split(b"\n")
                    rest = parts.pop()
                    for part in parts:
                        no += 1
                        rows.append((name, no, part.decode("utf-8", errors="replace")))
                        if len(rows) >= LINE_BATCH:
                            yield pd.DataFrame(rows, columns=cols)
                            rows = []
                if rest:
                    rows.append((name, no + 1, rest.decode("utf-8", errors="replace")))
        if rows:
            yield pd.DataFrame(rows, columns=cols)


def gzip_text_lines(files: DataFrame) -> DataFrame:
    """Lines (split at '\\n') of gunzipped, UTF-8 decoded files."""
    ship_package()
    return files.select("file_name", "content").mapInPandas(_gzip_lines, GZIP_LINES_SCHEMA)
