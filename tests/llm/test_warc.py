"""WARC archives: exact round trips, revisits and damaged files. All pages are made up for the tests."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest

from lexispark.llm import warc
from lexispark.session import fresh_dir

PAGES = "page_id long, url string, html string, payload string, first string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_come_back_whole_and_copies_as_revisits(spark, odd_texts):
    texts = [*odd_texts, "copy", "copy", "copy", "\r\n\r\n", "WARC/1.1\r\n\r\n"]
    rows = [(100 - i, None if i == 3 else f"https://example.org/{i} a\r\nb", t, "p", "f") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    archives = warc.write_archives(pages, fresh_dir(spark, "warc"), archive_bytes=500)
    assert archives.count() > 3  # archives are closed when they are full
    got = warc.read_archives(archives, keep_payload=True).where("record_type != 'warcinfo'").collect()
    assert len(got) == len(rows) and all(r.valid for r in got)
    smallest = {}
    for page_id, _, html, *_ in rows:
        smallest[html or ""] = min(page_id, smallest.get(html or "", page_id))
    want = {r[0]: r[2] or "" for r in rows}
    for r in got:
        page_id = int(r.record_id.removeprefix("urn:page:"))
        text = want[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(text.encode()), digest(text))
        if smallest[text] == page_id:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, text.encode())
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("revisit", f"urn:page:{smallest[text]}", b"")


@pytest.mark.parametrize("share", [0.0, 1.0])  # copies sent to every task, and copies joined by a shuffle
def test_first_of_equal_pages(spark, monkeypatch, share):
    monkeypatch.setattr(warc, "HOT_SHARE", share)
    rows = [(5, "u", b"aa"), (3, "u", b"aa"), (3, "u", b"aa"), (None, "u", b"aa"), (9, "u", b"b"), (8, "u", b"b"), (1, "u", b"ccc"),
            (None, "u", b"d"), (None, "u", b"d")]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary")
    got = sorted(((r.page_id or 0, bytes(r.payload), r.first) for r in warc.first_of_equal(pages, 2).collect()), key=str)
    assert got == sorted([(5, b"aa", 3), (3, b"aa", None), (3, b"aa", None), (0, b"aa", 3), (9, b"b", None), (8, b"b", None),
                          (1, b"ccc", None), (0, b"d", None), (0, b"d", None)], key=str)


def test_empty_table_makes_no_archive(spark):
    archives = warc.write_archives(spark.createDataFrame([], PAGES), fresh_dir(spark, "warc"))
    assert archives.count() == 0 and warc.read_archives(archives).count() == 0


def test_members_are_ordinary_gzip_and_long_payloads_stay_whole():
    payload = b"<p>line</p>\r\n" * 300_000
    data = warc.page_record(1, "u", payload, None, "2026-01-01T00:00:00Z")
    assert gzip.decompress(data).endswith(payload + b"\r\n\r\n")
    rows = list(warc.read_records(io.BytesIO(data * 3), keep_payload=True))
    assert [r["payload"] for r in rows] == [payload] * 3


def test_damage_is_found():
    record = gzip.decompress(warc.page_record(1, "u", b"payload", None, "2026-01-01T00:00:00Z"))
    changed = list(warc.read_records(io.BytesIO(gzip.compress(record.replace(b"payload\r", b"Payload\r")))))
    assert [r["valid"] for r in changed] == [False]
    whole = warc.page_record(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    for damaged in (whole[:-20], gzip.compress(record[:-6]), gzip.compress(record + b"x"), gzip.compress(b"WARC/1.1\r\n")):
        with pytest.raises((ValueError, zlib.error)):
            list(warc.read_records(io.BytesIO(damaged)))
