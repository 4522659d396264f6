"""Landed-file readers tested on small inputs built here, including damaged ones."""

import gzip
import io
import zipfile

import pytest

from reelstat.sources import archives, award_files, html_tables

# Made-up page for the test: prose, a decoy table, then the target table with
# a header row, a 4-cell row, marks after titles, a note before a gross, and a note row.
PAGE = """<html><body><p>Some prose &amp; more</p>
<table class="wikitable"><caption>Highest-grossing franchises</caption>
<tr><td>1</td><td>x</td><td>Decoy</td><td>$1</td><td>2000</td></tr></table>
<table class="wikitable sortable"><caption>Highest-grossing films <sup>[1]</sup></caption>
<tr><th>Rank</th><th>Peak</th><th>Title</th><th>Worldwide gross</th><th>Year</th></tr>
<tr><td>1</td><td>1</td><th><i><a href="#">Silent Theory</a></i> &#8225;</th><td>$2,345,678,901</td><td>2019<sup>[2]</sup></td></tr>
<tr><td>2</td><td>1</td><th><i>Caf&eacute; Night</i>*</th><td><span>est.</span> $ 1,000</td><td>1997</td></tr>
<tr><td>3</td><td>2</td><td>Short</td><td>$5</td></tr>
<tr><td colspan="5">Note row</td></tr>
</table></body></html>"""


def test_target_table_rows():
    found, rows = html_tables.target_rows(PAGE)
    assert found
    assert rows[0] == ["Rank", "Peak", "Title", "Worldwide gross", "Year"]
    assert rows[1] == ["1", "1", "Silent Theory ‡", "$2,345,678,901", "2019 [2]"]
    assert rows[2] == ["2", "1", "Café Night *", "est. $ 1,000", "1997"]
    assert rows[3] == ["3", "2", "Short", "$5"]
    assert rows[4] == ["Note row"]


def test_page_without_target():
    found, rows = html_tables.target_rows("<table class='wikitable'><caption>Other</caption></table>")
    assert not found and rows == []


def test_box_office_rows_from_cells(spark):
    from reelstat.operators.box_office import box_office_rows, check_rank_sequence
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>no table</p>")], "page_id long, html string")
    parsed = html_tables.parse_table_pages(pages)
    rows = box_office_rows(html_tables.html_table_cells(parsed)).orderBy("row_no").collect()
    assert [(r["rank"], r.title, r.worldwide_gross_usd, r.release_year) for r in rows] == [
        (1, "Silent Theory", 2345678901, 2019), (2, "Café Night", 1000, 1997)]
    checks = {r.page_id: r for r in check_rank_sequence(html_tables.pages_with_table(parsed),
                                                        box_office_rows(html_tables.html_table_cells(parsed))).collect()}
    assert checks[1].passed and checks[1].row_count == 2
    assert not checks[2].table_found and not checks[2].passed and checks[2].row_count == 0


def test_rank_gap_and_repeat_fail(spark):
    from reelstat.operators.box_office import check_rank_sequence
    rows = spark.createDataFrame([(1, 1, 1), (1, 2, 3), (2, 1, 1), (2, 2, 1)], "page_id long, row_no int, rank int")
    found = spark.createDataFrame([(1, True), (2, True)], "page_id long, table_found boolean")
    result = {r.page_id: r.passed for r in check_rank_sequence(found, rows).collect()}
    assert result == {1: False, 2: False}


def test_mixed_encoding_decode():
    data = b"\xef\xbb\xbfid,year\r\n1,Caf\xe9 \xe2\x80\x99 \x92 \x81\n"
    text = award_files.decode_mixed(data)
    assert text == "id,year\r\n1,Café ’ ’ �\n"


# Made-up award file for the test: BOM, CRLF endings, a quoted field with a line
# break and a comma, a Windows-1252 byte, a blank film, won = 2, year 1928 and a repeated id.
AWARDS = (b"\xef\xbb\xbfid,year,category,film,nominee,won\r\n"
          b"1,1997,ACTING,Red Harbor,\"Ann \"\"Q\"\" Lee\",1\r\n"
          b"2,1997,ACTING,\"Twin,\nPart Two\",Bo \xe9,0\r\n"
          b"3,1928,,  ,  ,2\r\n"
          b"3,1999,MUSIC,Song\r\n")


def test_award_records_and_checks(spark):
    from reelstat.operators import awards
    files = spark.createDataFrame([(7, bytearray(AWARDS))], "file_id long, content binary")
    decoded = award_files.decode_award_files(files)
    records = award_files.award_file_records(decoded).orderBy("record_no").collect()
    assert [r.id for r in records] == ["1", "2", "3", "3"]
    assert records[0].nominee == 'Ann "Q" Lee'
    assert records[1].film == "Twin,\nPart Two" and records[1].nominee == "Bo é"
    assert records[3].nominee is None and records[3].won is None
    typed = awards.award_rows(award_files.award_file_records(decoded)).orderBy("award_id").collect()
    assert typed[2].film_title is None and typed[2].nominee is None and typed[2].won is False
    check = awards.check_awards(award_files.award_file_headers(decoded), award_files.award_file_records(decoded),
                                min_rows=2).first()
    assert check.header_ok and check.records == 4
    assert (check.bad_id, check.bad_year, check.bad_won, check.blank_category, check.repeated_ids) == (0, 1, 2, 1, 1)
    assert not check.passed


def test_bad_header_yields_no_records(spark):
    files = spark.createDataFrame([(1, bytearray(b"id,year,film\n1,2000,X\n"))], "file_id long, content binary")
    decoded = award_files.decode_award_files(files)
    assert award_files.award_file_records(decoded).count() == 0
    assert award_files.award_file_headers(decoded).first().header_ok is False


def _zip(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buffer.getvalue()


def _corrupt_first_member(data: bytes) -> bytes:
    # Flip one byte of the first member's stored data so its CRC no longer matches.
    zf = zipfile.ZipFile(io.BytesIO(data))
    info = zf.infolist()[0]
    offset = info.header_offset + 30 + len(info.filename.encode()) + len(info.extra)
    raw = bytearray(data)
    raw[offset] ^= 0xFF
    return bytes(raw)


def test_archive_checks_and_lines(spark):
    import hashlib
    good = _zip({"d/ratings.csv": b"userId,movieId,rating,timestamp\r\n1,2,4.0,5\n",
                 "d/movies.csv": b'movieId,title,genres\n1,"A, The (1999)",Drama\n2,,\\N\n3,"",x',
                 "d/links.csv": b"movieId,imdbId,tmdbId\n", "d/tags.csv": b""})
    missing = _zip({"e/ratings.csv": b"x\n"})
    damaged = _corrupt_first_member(_zip({"f/ratings.csv": b"a" * 100, "f/movies.csv": b"m\n",
                                          "f/links.csv": b"l\n", "f/tags.csv": b"t\n"}))
    rows = [("d.zip", bytearray(good)), ("d.zip.md5", bytearray((hashlib.md5(good).hexdigest().upper() + "  d.zip").encode())),
            ("e.zip", bytearray(missing)), ("f.zip", bytearray(damaged)), ("g.zip", bytearray(b"not a zip"))]
    files = spark.createDataFrame(rows, "file_name string, content binary")
    digests = {r.archive: r.passed for r in archives.verify_checksums(files).collect()}
    assert digests == {"d.zip": True, "e.zip": False, "f.zip": False, "g.zip": False}
    audit = {r.archive: r for r in archives.audit_archives(files).collect()}
    assert audit["d.zip"].passed and audit["d.zip"].member_count == 4
    assert audit["e.zip"].missing_required == ["e/links.csv", "e/movies.csv", "e/tags.csv"]
    assert audit["f.zip"].damaged_members == 1 and not audit["f.zip"].passed
    assert audit["g.zip"].member_count == 0 and len(audit["g.zip"].missing_required) == 4
    lines = archives.extract_member_lines(files.where("file_name = 'd.zip'")).collect()
    by_member = {}
    for r in lines:
        by_member.setdefault(r.member, []).append((r.line_no, r.line))
    assert sorted(by_member["d/ratings.csv"]) == [(1, "userId,movieId,rating,timestamp"), (2, "1,2,4.0,5")]
    assert sorted(by_member["d/movies.csv"]) == [(1, "movieId,title,genres"), (2, '1,"A, The (1999)",Drama'),
                                                 (3, "2,,\\N"), (4, '3,"",x')]
    assert "d/tags.csv" not in by_member


def test_gzip_header_checks(spark):
    ok = gzip.compress(b"tconst\ttitleType\ntt1\tmovie\n")
    bom = gzip.compress(b"\xef\xbb\xbftconst\tx\n")
    files = spark.createDataFrame([("a.tsv.gz", bytearray(ok)), ("b.tsv.gz", bytearray(bom)),
                                   ("c.tsv.gz", bytearray(b"tconst\tplain"))], "file_name string, content binary")
    assert {r.file_name: r.passed for r in archives.check_gzip_headers(files).collect()} == {
        "a.tsv.gz": True, "b.tsv.gz": False, "c.tsv.gz": False}
    lines = archives.gzip_text_lines(files.where("file_name = 'a.tsv.gz'")).orderBy("line_no").collect()
    assert [r.line for r in lines] == ["tconst\ttitleType", "tt1\tmovie"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_pages_parse_like_a_plain_reading(spark, scale):
    """Every parsed page row equals a second, independent reading of the same HTML."""
    from tests.compare import data_root
    from reelstat.plans.enrichment import EnrichmentFrames
    f = EnrichmentFrames(spark, data_root(scale))
    pages = {r.page_id: r.html for r in f.inputs.gross_pages.collect()}
    got = {}
    for r in f.table_cells.collect():
        got.setdefault(r.page_id, []).append((r.row_no, list(r.cells)))
    for page_id, html in pages.items():
        found, rows = html_tables.target_rows(html)
        assert sorted(got.get(page_id, [])) == list(enumerate(rows, start=1))


def test_sidecar_token_after_leading_space(spark):
    import hashlib
    data = b"zip bytes"
    files = spark.createDataFrame([("a.zip", bytearray(data)),
                                   ("a.zip.md5", bytearray(b"\t " + hashlib.md5(data).hexdigest().encode() + b"\n")),
                                   ("b.zip", bytearray(b"x"))], "file_name string, content binary")
    rows = {r.archive: (r.expected, r.passed) for r in archives.verify_checksums(files).collect()}
    assert rows == {"a.zip": (hashlib.md5(data).hexdigest(), True), "b.zip": (None, False)}


def test_deeply_nested_junk_page_does_not_fail():
    # A made-up junk page: thousands of unclosed tags before the target table.
    page = "<div>" * 5000 + PAGE
    found, rows = html_tables.target_rows(page)
    assert found and rows[1][2] == "Silent Theory ‡"


def test_unbalanced_quote_makes_one_long_record(spark):
    # A made-up damaged award file: an opening quote that never closes, followed by a long tail.
    data = b"id,year,category,film,nominee,won\n1,1999,A,\"Open" + b"x" * 300000 + b"\n2,1999,B,F,N,0\n"
    files = spark.createDataFrame([(9, bytearray(data))], "file_id long, content binary")
    records = award_files.award_file_records(award_files.decode_award_files(files)).collect()
    assert len(records) == 1 and len(records[0].film) > 300000


def test_lone_carriage_return_stays_inside_a_record():
    # Award text made up for the test.
    from reelstat.sources.award_files import csv_records
    text = "id,film\r\n1,Red\rHarbor\n2,\"Twin\r\n, again\"\n"
    assert list(csv_records(text)) == [["id", "film"], ["1", "Red\rHarbor"], ["2", "Twin\r\n, again"]]


def test_sidecar_may_name_its_archive_in_any_bytes(spark):
    # An archive and its sidecar made up for the test; the name holds a byte beyond ASCII.
    import hashlib

    from reelstat.sources.archives import verify_checksums
    digest = hashlib.md5(b"content").hexdigest().upper()
    files = spark.createDataFrame([("a.zip", b"content"), ("a.zip.md5", digest.encode() + b"  caf\xc3\xa9.zip")],
                                  "file_name string, content binary")
    assert [r.passed for r in verify_checksums(files).collect()] == [True]
