"""Archives read back against the pages that went in, and their bytes against the format. All pages are made up."""

import base64
import hashlib
import io
from collections import Counter

import pytest
import zstandard

from tessera.llm import warc

SCHEMA = "page_id long, url string, html string, size int, sha1 string"


def body(i):
    return f"<html><head><title>Page {i}</title></head><body><p>Some text {i * i} é</p>\r\n\r\n<p>end</p></body></html>"


@pytest.fixture(scope="module")
def rows():
    rows = [(i, f"http://example.org/{i}", body(i % 300), 1, "x") for i in range(1, 400)]
    rows += [(1000 + i, "http://example.org/same", "same", 1, "x") for i in range(500)]
    rows += [(-5, None, None, 1, None), (2000, "http://example.org/a b\r\nc", "", 1, None), (2001, "", "WARC/1.1\r\n\r\n", 1, None),
             (1 << 62, "u", "big" * 400_000, 1, None), (-(1 << 63), "u", "low", 1, None), (None, "u", "same", 1, None)]
    return rows + [rows[3], rows[340], (7, "http://example.org/other", "another text of page 7", 1, "x")]


def plain(rows):
    first = {}
    for page_id, _, html, *_ in rows:
        if page_id is not None:
            first[html or ""] = min(first.get(html or "", page_id), page_id)
    for page_id, _, html, *_ in rows:
        data = (html or "").encode()
        again = page_id is not None and page_id > first[html or ""]
        yield (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response",
               first[html or ""] if again else None, None if again else html or "")


def test_archives_hold_all_pages(spark, rows, tmp_path):
    index = warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path / "warc"))
    got = warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html").collect()
    assert Counter(map(tuple, got)) == Counter(plain(rows))
    for place in index.where("page_id in (5, 1400, 2001)").collect():
        fields, block = warc.read_record(place.path, place.offset, place.length)
        assert warc.page_id_of(fields["warc-record-id"]) == place.page_id and block.startswith(b"HTTP/1.1 200 OK\r\n")


def test_a_file_begins_with_its_dictionary(spark, rows, tmp_path):
    index = warc.write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "warc"))
    path = index.where("page_id = 5").first().path
    data = open(path, "rb").read()
    size = int.from_bytes(data[4:8], "little")
    assert data[:4] == bytes.fromhex("5d2a4d18") and size > 1000
    shared = zstandard.ZstdCompressionDict(data[8:8 + size])
    text = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and text.endswith(b"\r\n\r\n")
    damaged = bytearray(data)
    damaged[-20] ^= 0xFF
    open(path, "wb").write(damaged)
    with pytest.raises(Exception, match="[Cc]hecksum|[Cc]orrupt|decompress"):
        list(warc.read_archive(path))


def test_few_or_no_pages(spark, tmp_path):
    assert warc.archive_and_read(spark.createDataFrame([], SCHEMA)).count() == 0
    assert warc.archive_and_read(spark.createDataFrame([(None, None, None, None, None)], SCHEMA).repartition(2)).collect()[0].payload_bytes == 0


def test_record_ids_name_pages():
    for page_id in (0, 1, -1, 1 << 62, (1 << 63) - 1, -(1 << 63)):
        assert warc.page_id_of(warc.record_id(page_id)) == page_id
    assert warc.page_id_of(warc.record_id(None)) is None
