"""Tests for writing, reading and indexing WARC files. All pages are synthetic."""

import gzip
import random
from datetime import UTC, datetime
from hashlib import sha1
from itertools import accumulate, chain
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from panelhouse.llm.capture_index import index_captures, merge_sorted_runs, url_key
from panelhouse.llm.warc import read_archives, write_archives
from panelhouse.llm.warc_format import format_record, gzip_member, parse_archive
from panelhouse.llm.warc_ranges import compute_file_splits
from tests.comparison import assert_rows_equal

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture
def archived(spark, tmp_path):
    def round_trip(pages, **options):
        write_archives(pages, str(tmp_path / "archives"), **options)
        return read_archives(spark, str(tmp_path / "archives"))

    return round_trip


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_sorted_runs(runs)) == sorted(chain(*runs))


def test_edge_case_payloads_round_trip_and_are_readable_by_offset(frame, archived):
    texts = [
        "",
        "é🌍\0",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        "x" * (2**24 + 5),
        "last",
    ]
    pages = [
        (page_id, "http://a.org/a b\r\nX: é", text)
        for page_id, text in enumerate(texts)
    ]
    rows = (
        archived(frame(PAGES_SCHEMA, pages), file_bytes=5000)
        .orderBy("page_id")
        .collect()
    )
    assert [row.payload.decode() for row in rows] == texts
    assert {row.url for row in rows} == {"http://a.org/a%20b%0D%0AX:%20%C3%A9"}
    assert len({row.file for row in rows if row.file.endswith(".warc.gz")}) == 3
    for row in rows:
        archive = Path(row.file.removeprefix("file:")).read_bytes()
        record = gzip.decompress(archive[row.offset : row.offset + row.length])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )


def test_files_roll_over_at_size_limit_and_only_single_record_files_exceed_it(
    frame, archived, tmp_path
):
    rng = random.Random(0)
    pages = [
        (n, None, rng.randbytes(9000 if n == 20 else rng.randrange(900)).hex())
        for n in range(40)
    ]
    rows = (
        archived(frame(PAGES_SCHEMA, pages).coalesce(1), file_bytes=6000)
        .orderBy("page_id")
        .collect()
    )
    assert [row.payload.decode() for row in rows] == [html for _, _, html in pages]
    file_sizes = {
        f"file:{path}": path.stat().st_size
        for path in (tmp_path / "archives").glob("*part-*")
    }
    assert set(file_sizes) == {row.file for row in rows}
    assert [row.page_id for row in rows if file_sizes[row.file] > 6000] == [20]
    assert all(
        file_sizes[prev_row.file] + row.length > 6000
        for prev_row, row in zip(rows, rows[1:])
        if row.offset == 0
    )


@pytest.mark.parametrize("range_bytes", [37, 1500])
def test_file_splits_yield_each_record_once_even_with_nested_archives(
    spark, tmp_path, range_bytes
):
    rng = random.Random(1)
    nested_record = format_record({"WARC-Type": "resource"}, b"inner")
    payloads = [
        b"",
        nested_record * 40,
        gzip_member(nested_record, 1) * 40,
        *(rng.randbytes(rng.randrange(600)) for _ in range(9)),
    ]
    records = [
        format_record({"WARC-Type": "resource"}, payload) for payload in payloads
    ]
    # Compression level 0 stores payloads verbatim, so nested gzip members look like top-level ones.
    archives = {
        "a b.warc": records,
        "c%.warc.gz": [gzip_member(record, 0) for record in records],
    }
    expected = []
    for name, encoded_records in archives.items():
        (tmp_path / name).write_bytes(b"".join(encoded_records))
        entries = zip(
            accumulate(map(len, encoded_records), initial=0),
            map(len, encoded_records),
            payloads,
        )
        expected += [(f"file:{tmp_path / name}", *entry) for entry in entries]
    for split_size in (range_bytes, 2**20):
        actual = (
            read_archives(spark, str(tmp_path), split_size)
            .select("file", "offset", "length", "payload")
            .collect()
        )
        assert sorted(map(tuple, actual)) == expected
    assert (
        compute_file_splits(
            spark.read.format("binaryFile").load(str(tmp_path)), range_bytes
        ).count()
        > 6
    )


def test_corruption_in_later_split_is_reported_with_file_name(spark, tmp_path):
    member = gzip_member(format_record({"WARC-Type": "resource"}, b"abc"), 1)
    # A deliberately corrupted archive.
    (tmp_path / "torn.warc.gz").write_bytes(member * 9 + member[5:] + member * 9)
    with pytest.raises(
        PythonException,
        match=f"torn.warc.gz: The gzip member at byte {9 * len(member)} is damaged",
    ):
        read_archives(spark, str(tmp_path), 3 * len(member)).collect()


def test_duplicate_payloads_of_at_least_1000_bytes_become_revisits_of_max_page_id(
    frame, archived, as_if_large
):
    large_html, small_html = "é" * 500, "x" * 999
    cases = [
        (1, large_html, 7),
        (7, large_html, None),
        (None, large_html, 7),
        (2, small_html, None),
        (3, small_html, None),
        (4, None, None),
    ]
    cases += cases[:2]
    index = index_captures(
        archived(
            frame(PAGES_SCHEMA, [(page_id, None, html) for page_id, html, _ in cases])
        )
    )
    expected = [
        (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, html, original_id in cases
        for payload in [(html or "").encode()]
    ]
    assert_rows_equal(
        index.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        expected,
    )


def test_captures_are_sorted_and_numbered_across_runs_and_ranges(
    frame, archived, as_if_large
):
    timestamps = [
        datetime(2023, 3, 12, n * 7 % 24, n // 24, tzinfo=UTC) for n in range(120)
    ]
    captures = [
        (n, "m" if n % 3 else "abcxyz"[n % 6], timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    rows = [
        (n, f"http://a.org/{path}", "", timestamp) for n, path, timestamp in captures
    ]
    pages = frame(f"{PAGES_SCHEMA}, captured_at timestamp", rows)
    index = index_captures(archived(pages.repartition(5))).toArrow()
    captures.sort(key=lambda capture: capture[1:])
    paths = [path for _, path, _ in captures]
    assert index["page_id"].to_pylist() == [page_id for page_id, _, _ in captures]
    assert index["captured_at"].to_pylist() == [
        timestamp for _, _, timestamp in captures
    ]
    assert index["position"].to_pylist() == list(range(120))
    assert index["capture_no"].to_pylist() == [
        paths[: position + 1].count(path) for position, path in enumerate(paths)
    ]


def test_url_key_canonicalises_urls(frame):
    cases = [
        ("https://me@WWW.a.org:443/X?q=2&b=1#top", "org,a)/X?b=1&q=2"),
        ("http://m.a.org#?", "org,a,m)/"),
        ("about:blank", "about:blank"),
        (None, ""),
    ]
    assert_rows_equal(
        frame("url string", [case[:1] for case in cases]).select(
            "url", url_key(F.col("url"))
        ),
        cases,
    )


def test_parses_uncompressed_archives_and_rejects_corrupt_archives():
    record = format_record({"WARC-Type": "resource"}, b"abc")
    actual = [(parsed.offset, parsed.payload()) for parsed in parse_archive(record * 2)]
    assert actual == [(0, b"abc"), (len(record), b"abc")]
    member = gzip_member(record, 1)
    # Deliberately corrupted archives.
    for corrupt_archive in (
        record[:-5],
        record + b"junk",
        record.replace(b": 3", b": x"),
        member[:-3],
        member + b"junk",
    ):
        with pytest.raises(ValueError):
            list(parse_archive(corrupt_archive))
