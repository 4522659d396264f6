"""Archive-derived rows against an independent Python reading of the same landed bytes."""

import csv
import gzip
import hashlib
import io
import zipfile

import pytest

from reelstat.plans import jobs
from tests.compare import data_root, spark_rows

REQUIRED = ("ratings.csv", "movies.csv", "links.csv", "tags.csv")


def accepted_archives(rows):
    files = {r.file_name: bytes(r.content) for r in rows}
    accepted = {}
    for name, data in files.items():
        if not name.endswith(".zip"):
            continue
        sidecar = files.get(name + ".md5")
        if sidecar is None or sidecar.decode("ascii", "replace").split()[0].lower() != hashlib.md5(data).hexdigest():
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(data)) as zf:
                if zf.testzip() is not None:
                    continue
                base = name[:-4]
                if not all(f"{base}/{m}" in zf.namelist() for m in REQUIRED):
                    continue
                accepted[name] = {m: zf.read(f"{base}/{m}") for m in REQUIRED}
        except zipfile.BadZipFile:
            continue
    return accepted


def as_int(text):
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def as_float(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ratings_and_movies_records(spark, scale):
    root = data_root(scale)
    accepted = accepted_archives(spark.read.parquet(f"{root}/archive_files.parquet").collect())
    ratings, movies = [], []
    for name, members in accepted.items():
        for rec in list(csv.reader(io.StringIO(members["ratings.csv"].decode("utf-8"), newline="")))[1:]:
            rec = [None if f == "\\N" else f for f in rec] + [None] * 4
            ratings.append((name, as_int(rec[0]), as_int(rec[1]), as_float(rec[2]), as_int(rec[3])))
        for rec in list(csv.reader(io.StringIO(members["movies.csv"].decode("utf-8"), newline="")))[1:]:
            rec = [None if f == "\\N" else f for f in rec] + [None] * 3
            movies.append((name, as_int(rec[0]), rec[1], rec[2]))
    assert accepted
    assert spark_rows(jobs.archive_ratings_rows(spark, root)) == spark_rows(
        spark.createDataFrame(ratings, "a string, b long, c long, d double, e long"))
    assert spark_rows(jobs.archive_movie_rows(spark, root)) == spark_rows(
        spark.createDataFrame(movies, "a string, b long, c string, d string"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_tsv_rows(spark, scale):
    root = data_root(scale)
    expected = []
    for r in spark.read.parquet(f"{root}/archive_files.parquet").collect():
        if not (r.file_name.startswith("title.basics-") and r.file_name.endswith(".tsv.gz")):
            continue
        data = bytes(r.content)
        try:
            text = gzip.decompress(data)
        except (OSError, EOFError):
            continue
        if not text.startswith(b"tconst\t"):
            continue
        lines = text.decode("utf-8").split("\n")
        if lines and lines[-1] == "":
            lines.pop()
        for line in lines[1:]:
            fields = [None if f == "\\N" else f for f in line.split("\t")] + [None] * 9
            expected.append((r.file_name, *fields[:9]))
    got = jobs.catalog_tsv_rows(spark, root)
    assert spark_rows(got) == spark_rows(spark.createDataFrame(expected, got.schema))


def test_movie_records_keep_empty_text(spark, tmp_path):
    # A made-up archive with an empty title, a NULL marker, a quoted empty title and a short row.
    import datetime as dt
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        zf.writestr("m/ratings.csv", "userId,movieId,rating,timestamp\n1,2,four,5\n3,4\n")
        zf.writestr("m/movies.csv", 'movieId,title,genres\n1,,\\N\n2,"",Drama\n3, Padded ,x\n4\n')
        zf.writestr("m/links.csv", "movieId,imdbId,tmdbId\n")
        zf.writestr("m/tags.csv", "")
    data = buffer.getvalue()
    when = dt.datetime(2025, 1, 1)
    rows = [("m.zip", when, bytearray(data)), ("m.zip.md5", when, bytearray(hashlib.md5(data).hexdigest().encode()))]
    root = str(tmp_path)
    spark.createDataFrame(rows, "file_name string, fetched_at timestamp, content binary").write.parquet(
        f"{root}/archive_files.parquet")
    movies = sorted(tuple(r)[1:] for r in jobs.archive_movie_rows(spark, root).collect())
    assert movies == [(1, "", None), (2, "", "Drama"), (3, " Padded ", "x"), (4, None, None)]
    ratings = sorted(tuple(r)[1:] for r in jobs.archive_ratings_rows(spark, root).collect())
    assert ratings == [(1, 2, None, 5), (3, 4, None, None)]
