"""Decoding landed award files that mix UTF-8 and Windows-1252 bytes.

Spark's ``decode`` rejects Windows-1252 and fails on invalid UTF-8, so each
file's bytes are decoded and split into CSV records inside ``mapInPandas``.
Files are independent; the resulting records are typed with built-in
expressions afterwards.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import sys

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from reelstat.sources.executors import ship_package

HEADER = ["id", "year", "category", "film", "nominee", "won"]
BOM = b"\xef\xbb\xbf"
_HANDLER = "reelstat-cp1252-fallback"


def _cp1252_fallback(error: UnicodeDecodeError):
    """Decode the first offending byte alone as Windows-1252 (undefined bytes give U+FFFD)."""
    byte = error.object[error.start:error.start + 1]
    return byte.decode("cp1252", errors="replace"), error.start + 1


def decode_mixed(data: bytes) -> str:
    """UTF-8 where valid; every other byte as its Windows-1252 character. A leading BOM is dropped."""
    try:
        codecs.lookup_error(_HANDLER)
    except LookupError:
        codecs.register_error(_HANDLER, _cp1252_fallback)
    if data.startswith(BOM):
        data = data[len(BOM):]
    return data.decode("utf-8", errors=_HANDLER)


def csv_records(text: str):
    """CSV records: comma separator, double-quote quoting, line breaks allowed inside quotes.

    The field size limit is lifted: in a damaged file an unbalanced quote can
    make one very long field, which should surface in the file's checks
    rather than stop the task.
    """
    csv.field_size_limit(sys.maxsize)
    # The reader would end a record at a lone carriage return; only line feeds end one here.
    lone = re.compile("\r(?!\n)")
    if not lone.search(text):
        yield from csv.reader(io.StringIO(text, newline=""))
        return
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    for record in csv.reader(io.StringIO(lone.sub(stand_in, text), newline="")):
        yield [field.replace(stand_in, "\r") for field in record]


RECORDS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("header_ok", T.BooleanType()),
    T.StructField("record_no", T.IntegerType()),
    *[T.StructField(name, T.StringType()) for name in HEADER],
])


def _decode_files(batches):
    for pdf in batches:
        rows = []
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            records = csv_records(decode_mixed(bytes(content) if content is not None else b""))
            header = next(records, None)
            ok = header == HEADER
            rows.append((file_id, ok, None) + (None,) * len(HEADER))
            if not ok:
                continue
            n = 0
            for record in records:
                if not record:
                    continue
                n += 1
                fields = (list(record) + [None] * len(HEADER))[:len(HEADER)]
                rows.append((file_id, True, n, *fields))
                if len(rows) >= 10000:
                    yield pd.DataFrame(rows, columns=RECORDS_SCHEMA.fieldNames()).astype({"record_no": "Int32"})
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=RECORDS_SCHEMA.fieldNames()).astype({"record_no": "Int32"})


def decode_award_files(files: DataFrame) -> DataFrame:
    """Per file one marker row (record_no NULL, header_ok) and one row per later record."""
    ship_package()
    return files.select("file_id", "content").mapInPandas(_decode_files, RECORDS_SCHEMA)


def award_file_records(decoded: DataFrame) -> DataFrame:
    """The raw CSV records: file_id, record_no and the six fields as strings."""
    return decoded.where(F.col("record_no").isNotNull()).select("file_id", "record_no", *HEADER)


def award_file_headers(decoded: DataFrame) -> DataFrame:
    """file_id and whether the first record is exactly the expected header."""
    return decoded.where(F.col("record_no").isNull()).select("file_id", "header_ok")
