"""Round-trip tests for WARC archives, and capture index tests checked against an in-memory sort."""

import gzip
import hashlib
from base64 import b32encode
from collections import Counter
from datetime import datetime, timezone
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from probelake import partitioning
from probelake.llm.capture_index import (
    loser_tree_merge,
    merge_index,
    url_key,
    write_index,
)
from probelake.llm.tables import SCHEMAS
from probelake.llm.warc import NO_DATE, NO_URL, read_archives, write_archives
from tests.building import frame
from tests.comparing import collect_rows
from tests.llm.corpus import generate_prose, with_clashing_columns

PAGE_SCHEMA = SCHEMAS["pages"]
# Synthetic payload that mimics the boundary between two WARC records.
FAKE_WARC_RECORD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"


@pytest.mark.parametrize("broadcast_bytes", [-1, partitioning.BROADCAST_BYTES])
def test_pages_round_trip_with_deduplicated_payloads(
    strained_spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", broadcast_bytes)
    long_page = (6, generate_prose(0, 50_000), None)
    cases = [
        (5, FAKE_WARC_RECORD, 2),
        (2, FAKE_WARC_RECORD, None),
        (None, FAKE_WARC_RECORD, 2),
        (3, None, None),
        (4, "", 3),
        long_page,
        long_page,
    ]
    pages = frame(
        strained_spark,
        PAGE_SCHEMA,
        [(page_id, "http://a.example/", html) for page_id, html, _ in cases],
    )
    write_archives(
        with_clashing_columns(pages, "payload", "date").repartition(3),
        str(tmp_path / "web archive"),
    )
    expected = Counter()
    for page_id, html, original_id in cases:
        payload = (html or "").encode()
        stored_record = ("revisit", None) if original_id else ("response", payload)
        expected[
            page_id,
            original_id,
            len(payload),
            b32encode(hashlib.sha1(payload).digest()).decode(),
            *stored_record,
        ] += 1
    columns = [
        "page_id",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
    ]
    assert (
        collect_rows(
            read_archives(strained_spark, str(tmp_path / "web archive")), *columns
        )
        == expected
    )


def test_offsets_locate_records_and_revisit_references_original(spark, tmp_path):
    capture_time = datetime(2025, 6, 2, 12, tzinfo=timezone.utc)
    rows = [
        (1, "http://a.example/é b\r\n", "same", capture_time),
        (2, None, "same"),
        (3, "", "x"),
        (4, "u", "x"),
    ]
    pages = frame(spark, f"{PAGE_SCHEMA}, at timestamp", rows)
    write_archives(pages, str(tmp_path / "out"), min_revisit_bytes=2, time_col="at")
    records = {
        row.page_id: row
        for row in read_archives(spark, str(tmp_path / "out"), payloads=False).collect()
    }
    assert (records[1].url, records[1].date) == (
        "http://a.example/%C3%A9%20b%0D%0A",
        "2025-06-02T12:00:00Z",
    )
    assert (records[2].url, records[2].date, records[4].record_type) == (
        NO_URL,
        NO_DATE,
        "response",
    )
    response, revisit = (
        gzip.decompress(
            (tmp_path / "out" / row.archive).read_bytes()[
                row.offset : row.offset + row.length
            ]
        ).decode()
        for row in (records[1], records[2])
    )
    assert response.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\n"
    ) and response.endswith("\r\n\r\nsame\r\n\r\n")
    assert (
        response.splitlines()[2].replace("Record-ID", "Refers-To") in revisit
        and "same" not in revisit
    )


@pytest.mark.parametrize("complaint", ["cut short", "does not match its digest"])
def test_reading_corrupt_archive_raises(spark, tmp_path, complaint):
    write_archives(
        frame(spark, PAGE_SCHEMA, [(1, "u", "true words")]), str(tmp_path / "out")
    )
    (archive,) = (tmp_path / "out").iterdir()
    # Simulate corruption by truncating the file or altering the payload.
    corrupted = gzip.compress(
        gzip.decompress(archive.read_bytes()).replace(b"true", b"fake")
    )
    archive.write_bytes(
        archive.read_bytes()[:-5] if complaint == "cut short" else corrupted
    )
    with pytest.raises(PySparkException, match=complaint):
        read_archives(spark, str(tmp_path / "out")).collect()


@given(st.lists(st.lists(st.text("ab", max_size=3)).map(sorted), max_size=9))
@settings(deadline=None, database=None)
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(list(map(iter, runs)))) == sorted(sum(runs, []))


def test_url_key_canonicalization(spark):
    expected_keys = {
        "https://WWW.Example.org:443/A?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://guest@blog.example.org:8080": "org,example,blog:8080)/",
        "http://example.org?q=a b": "org,example)/?q=a%20b",
        "No URL": "no%20url",
        "": "-",
        None: "-",
    }
    urls = frame(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected_keys


def test_merged_index_is_globally_sorted_and_splits_skewed_url_across_partitions(
    spark, tmp_path
):
    rng = Random(0)
    urls = (
        ["http://hot.example/"] * 10
        + [f"http://site{i}.example/é" for i in range(10)]
        + [None]
    )
    dates = [
        None,
        *(
            f"2025-{month:02d}-{day:02d}T00:00:00Z"
            for month in range(1, 13)
            for day in range(1, 20)
        ),
    ]
    rows = [(rng.choice(urls), rng.choice(dates)) for _ in range(2000)]
    captures = with_clashing_columns(
        frame(spark, "url string, date string", rows), "line"
    ).repartition(7)
    index = merge_index(captures, parts=5, block_lines=3)
    merged = sorted(index.collect())
    assert Counter((row.url, row.date) for row in merged) == Counter(rows)
    assert [(row.url_key, row.timestamp) for row in merged] == sorted(
        (row.url_key, row.timestamp) for row in merged
    )
    assert [row.position for row in merged] == list(range(len(rows)))
    assert max(Counter(row.part for row in merged).values()) < 600
    write_index(index, str(tmp_path / "index"))
    written = "".join(
        path.read_text() for path in sorted((tmp_path / "index").glob("*/part-*"))
    )
    assert written.splitlines() == sorted(row.line for row in merged)
