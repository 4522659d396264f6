"""Archives as other tools write them: standard index lines, several members, 64-bit directories."""

import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest

from reelstat.llm import web_archives


def packed(name: str, text: str) -> bytes:
    head = f"WARC/1.0\r\nWARC-Type:resource\r\nWARC-Record-ID: <urn:{name}>\r\nContent-Length: {len(text)}\r\n\r\n"
    return gzip.compress(f"{head}{text}\r\n\r\n".encode())


@pytest.fixture
def archive():
    """Two data members and two indexes, one of them gzipped, with lines in the order of their keys."""
    one, two, three = packed("one", "first"), packed("two", "second"), packed("three", "third")
    def line(key: str, filename: str, offset: int | str, length: int | str) -> str:
        return f"{key} 20240101000000 {json.dumps({'filename': filename, 'offset': offset, 'length': length})}\n"

    plain = line("com,example)/a", "x.warc.gz", str(len(one)), str(len(two))) + line("com,example)/b", "x.warc.gz", 0, len(one))
    zipped = line("org,example)/", "y.warc.gz", "0", str(len(three)))
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w", zipfile.ZIP_STORED) as file:
        file.writestr("datapackage.json", "{}")
        file.writestr("archive/x.warc.gz", one + two)
        file.writestr("archive/y.warc.gz", three)
        file.writestr("indexes/index.cdxj", '!meta 0 {"format": "cdxj"}\n' + plain)
        file.writestr("indexes/more.cdx.gz", gzip.compress(zipped.encode()))
    return target


def blocks(target: io.BytesIO) -> list[tuple[str, bytes]]:
    source = pa.BufferReader(target.getvalue())
    return [(fields["WARC-Record-ID"], block) for fields, block in web_archives.read_records(source)]


def test_records_of_other_tools_are_read(archive):
    assert blocks(archive) == [("<urn:one>", b"first"), ("<urn:two>", b"second"), ("<urn:three>", b"third")]


def test_directories_with_64_bit_fields_are_read(monkeypatch, request):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    target = request.getfixturevalue("archive")
    assert b"PK\x06\x06" in target.getvalue() and b"PK\x06\x07" in target.getvalue()
    assert blocks(target) == [("<urn:one>", b"first"), ("<urn:two>", b"second"), ("<urn:three>", b"third")]


def test_index_lines_are_sorted_by_address():
    target = io.BytesIO()
    pages = [(1, "http://b.example.org/x y", b"one"), (2, "https://www.Example.com:443", b"two"), (3, None, b"")]
    assert web_archives._write_archive(target, (web_archives.record(*page, None) for page in pages)) == 3
    lines = zipfile.ZipFile(target).read(web_archives.INDEX).decode().splitlines()
    assert [line.split(" ", 2)[:2] for line in lines] == [
        ["-", "20240101000000"], ["com,example)/", "20240101000000"], ["org,example,b)/x%20y", "20240101000000"]]
    assert blocks(target) == [("<urn:page:1>", b"one"), ("<urn:page:2>", b"two"), ("<urn:page:3>", b"")]


def test_address_keys_of_odd_addresses():
    assert web_archives.address_key("http://[broken") == "http://[broken"
    assert web_archives.address_key("page.html") == "page.html"
    assert web_archives.address_key("http://example.org:8080/A?b=C") == "org,example:8080)/a?b=c"
