"""Web archives: exact round trips, and searches through a small index."""

from __future__ import annotations

import gzip
import hashlib
import os
import pathlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vigilo.llm import warc
from vigilo.llm.queries import archived_pages

LONG = "<p>" + "é long page. " * 100


def _expected(pages: list[tuple]) -> list[tuple]:
    last = {}
    for page_id, _, html in pages:
        if len((html or "").encode()) >= 1000:
            last[html] = max(page_id, last.get(html, page_id))
    rows = []
    for page_id, url, html in pages:
        data, target = (html or "").encode(), last.get(html)
        kind = ("response", None) if target in (None, page_id) else ("revisit", target)
        rows.append((page_id, len(data), hashlib.sha1(data).hexdigest(), *kind))
    return sorted(rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pages_survive_archiving(spark, name):
    import pyarrow.parquet as pq

    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    got = archived_pages(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_expected([(p["page_id"], p["url"], p["html"]) for p in pages]), key=str)


def test_odd_pages_and_searches_over_many_blocks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)
    pages = [(i, f"https://Shop.example.com/item/{i % 7}?q=a b#part", f"page {i}") for i in range(40)]
    pages += [(i, "http://one.example.org", LONG) for i in range(40, 60)] + [(60, None, LONG), (61, "no url", None), (62, "", ""), (63, "x://y/\r\nWARC-Type: z", "\r\n\r\n")]
    rows = spark.createDataFrame([(*page, "extra") for page in pages], "page_id long, url string, html string, key string").repartition(3)
    captures = warc.write_archives(rows, f"{scratch_dir}/archives", datetime(2025, 1, 2))
    index = warc.build_index(captures, f"{scratch_dir}/index")

    records = warc.read_records(warc.look_up(index, rows.select("url"))).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records) == _expected(pages)
    html = {page_id: text for page_id, _, text in pages}
    assert all(r.html == (html[r.page_id] or "") for r in records if r.record_type == "response")

    def found(url):
        return sorted(r.page_id for r in warc.look_up(index, spark.createDataFrame([(url,)], "url string")).collect())

    assert found("http://shop.example.com/item/3?q=a b") == [3, 10, 17, 24, 31, 38]
    assert found("http://one.example.org#top") == list(range(40, 60))
    assert found("http://example.com/") == found("zzz://zzz.zzz/") == []
    assert found(None) == [60]

    files = [f.read_bytes() for f in pathlib.Path(scratch_dir, "archives").iterdir()]
    assert len(files) > 3
    assert sum(gzip.decompress(f).count(b"WARC-Date: 2025-01-02T00:00:00Z\r\n") for f in files) == len(pages)


def test_damaged_payloads_are_an_error():
    page = {"page_id": 1, "url": "http://a.b/", "html": "text", "digest": hashlib.sha1(b"text").hexdigest(), "refers_to": None, "refers_to_url": None}
    record = warc._record(page, "2025-01-02T00:00:00Z")
    assert warc._parsed(record)[4:] == (4, page["digest"], "text")
    with pytest.raises(ValueError, match="damaged"):
        warc._parsed(record.replace(b"text\r\n\r\n", b"tent\r\n\r\n"))


def test_repeated_rows_null_ids_and_empty_tables(spark, scratch_dir):
    schema = "page_id long, url string, html string"
    pages = [(5, "http://a.b/", LONG), (5, "http://a.b/", LONG), (4, "http://a.b/", LONG), (None, "http://a.b/", LONG)]
    captures = warc.write_archives(spark.createDataFrame(pages, schema), scratch_dir)
    kinds = [(r.page_id, r.record_type, r.refers_to) for r in warc.read_records(captures).collect()]
    assert sorted(kinds, key=str) == [(4, "revisit", 5), (5, "response", None), (5, "response", None), (None, "revisit", 5)]
    none = warc.build_index(warc.write_archives(spark.createDataFrame([], schema), scratch_dir), scratch_dir)
    assert warc.read_records(warc.look_up(none, captures.select(F.lit("http://a.b/")))).count() == 0
