"""Web archives: round trips through written archives, revisits, and damaged members."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from quotebook.llm.web_archives import archived_pages, encode_record, read_archives, read_records, write_archives
from tests.conftest import tables_folder

DATE = "2024-05-06T07:08:09Z"
SCHEMA = "page_id long, url string, html string, sha256 string, refers_to string, member long"


def record(name: str, payload: bytes, refers_to: str | None = None) -> bytes:
    return encode_record(name, f"http://{name}.example/", payload, hashlib.sha256(payload).hexdigest(), refers_to, DATE)


def expected(pages: list[tuple[int, str | None]]) -> list[tuple]:
    """What each page's record says, by comparing every page with every other."""
    out = []
    for page, html in pages:
        data = (html or "").encode()
        first = min(other for other, text in pages if (text or "") == (html or ""))
        again = len(data) >= 100 and page != first
        out.append(
            (page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None)
        )
    return sorted(out, key=str)


def odd_pages() -> list[tuple[int, str | None]]:
    """Made-up pages: NULL, empty, short, equal, very long and nearly equal ones, and text like a record's end."""
    texts = [None, "", "x" * 99, "x" * 100, "é" * 50, "a\r\n\r\nWARC/1.1\r\n\r\n" * 9, "\0" * 300, "lang " * 900_000]
    pages = [(7 * i % 50, text) for i, text in enumerate(texts * 3)]
    return [*pages, *((100 + i, "copy " * 40) for i in range(60))]


def by_page(records) -> list[tuple]:
    number = lambda urn: int(urn.rpartition(":")[2]) if urn else None
    return sorted(
        (
            (number(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to))
            for r in records
        ),
        key=str,
    )


@pytest.mark.parametrize("many_copies, broadcast_bytes", [(1_000_000, 1 << 20), (10, 0), (1_000_000, 0)])
def test_archives_return_what_was_written(spark, scratch, many_copies, broadcast_bytes):
    pages = odd_pages()
    table = spark.createDataFrame([(i, f"http://e.example/{i}", t, "x", "y", 1) for i, t in pages], SCHEMA)
    write_archives(table, f"{scratch}/a", many_copies=many_copies, broadcast_bytes=broadcast_bytes)
    records = read_archives(spark, f"{scratch}/a").collect()
    assert by_page(records) == expected(pages)
    assert {r.problem for r in records} == {None}
    texts = dict(pages)
    for r in records:
        if r.record_type == "response":
            assert bytes(r.payload).decode() == (texts[int(r.record_id.rpartition(":")[2])] or "")


def test_archives_are_plain_gzip_files_even_with_records_above_16_mb(spark, scratch):
    pages = [(1, "word " * 4_000_000), (2, "small")]
    write_archives(spark.createDataFrame([(i, None, t, "", "", 0) for i, t in pages], SCHEMA), f"{scratch}/a")
    files = [os.path.join(scratch, "a", f) for f in os.listdir(f"{scratch}/a") if f.startswith("part")]
    text = b"".join(gzip.decompress(open(f, "rb").read()) for f in files)
    assert text.count(b"WARC/1.1\r\n") == 2 and pages[0][1].encode() in text
    assert by_page(read_archives(spark, f"{scratch}/a").collect()) == expected(pages)


def test_no_pages_and_missing_ids(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").collect() == []
    rows = [(None, None, "same " * 50, None, None, None), (3, "a\r\nb", "same " * 50, None, None, None)]
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch}/ids")
    got = {(r.record_id, r.target_uri, r.refers_to) for r in read_archives(spark, f"{scratch}/ids").collect()}
    assert got == {("urn:page:", "", "urn:page:3"), ("urn:page:3", "a%0D%0Ab", None)}


def test_reading_goes_on_behind_damage():
    good, other = record("one", b"first"), record("two", b"second" * 50)
    broken = bytearray(other)
    broken[len(broken) // 2] ^= 0xFF  # deliberately damaged for the test
    found = list(read_records(good + bytes(broken) + good + other[:-9]))
    assert [r.payload for r in found if not r.problem] == [b"first", b"first"]
    assert [bool(r.problem) for r in found] == [False, True, False, True]


def test_wrong_digests_are_named():
    made = encode_record("one", "", b"text", "0" * 64, None, DATE)
    assert [r.problem for r in read_records(made)] == ["wrong digest"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_pages_come_back(spark, folder):
    tables = tables_folder(folder)
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{tables}/pages.parquet").collect()]
    got = archived_pages(spark, tables)
    assert got.columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted((tuple(r)[:5] for r in got.collect()), key=str) == expected(pages)
