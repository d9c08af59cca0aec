"""Tests for WARC reading and writing, using synthetic and deliberately corrupted archives."""

import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillwatch.llm import plans, warc
from stillwatch.llm.__main__ import main
from stillwatch.llm.warc_format import (
    GZIP_MAGIC,
    Gap,
    Record,
    format_record,
    compress_gzip_member,
    recover_records,
)
from stillwatch.sources.store import load
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows, read_table_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def record(number, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": number,
        "WARC-Date": "2025-03-03",
    }
    return format_record(
        fields, generate_text(number, 30).encode() if block is None else block
    )


def member(number):
    return compress_gzip_member(record(number), 6)


def recover_entries(data):
    entries = list(recover_records(pa.BufferReader(data)))
    ranges = sorted({(entry.offset, entry.offset + entry.length) for entry in entries})
    assert [0, *(end for _, end in ranges)] == [
        *(start for start, _ in ranges),
        len(data),
    ]
    return entries


def summarize_entries(data):
    return [
        e.problem if isinstance(e, Gap) else int(e.fields["warc-record-id"])
        for e in recover_entries(data)
    ]


def compute_expected_report(pages, min_revisit_bytes=0):
    payloads = [(page["page_id"], (page["html"] or "").encode()) for page in pages]
    for page_id, payload in payloads:
        canonical_id = max(
            (n for n, other in payloads if other == payload and n is not None),
            default=0,
        )
        is_revisit = (
            page_id is not None
            and page_id < canonical_id
            and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        yield dict(zip(REPORT_COLUMNS, (page_id, len(payload), digest, *type_and_ref)))


@pytest.mark.parametrize(
    ("parts", "expected"),
    [
        ([], []),
        ([record(0), member(1), gzip.compress(record(2) + record(3))], [0, 1, 2, 3]),
        (
            [b"junk", member(0), GZIP_MAGIC * 9, b"WARC/1.0\r\n", member(1)],
            ["no_version_line", 0, "truncated", 1],
        ),
        (
            [member(0)[:-8], bytes(8), member(1), member(2)[:-1]],
            ["bad_gzip", 1, "truncated"],
        ),
        ([record(0).replace(b"Length: ", b"Length: 99"), record(1)], ["truncated", 1]),
        ([record(0)[:-20], record(1)], ["bad_length", 1]),
        ([record(0)[:40], record(1)], ["truncated", 1]),
        ([record(0).replace(b"Length: ", b"Length: -"), record(1)], ["bad_header", 1]),
        (
            [record(0, b"right").replace(b"right", b"wrong"), record(1)],
            ["bad_digest", 1],
        ),
        ([gzip.compress(b"no record"), member(1)], ["no_version_line", 1]),
        (
            [gzip.compress(b""), gzip.compress(member(0), 1)[:20], member(1)],
            ["no_version_line", 1],
        ),
        (
            [gzip.compress(record(0) + record(1)[:-20] + record(2))],
            [0, "bad_length", 2],
        ),
        ([gzip.compress(b"junk" + record(0)), member(1)], ["no_version_line", 0, 1]),
        ([record(0, record(7) + member(8)), record(1)], [0, 1]),
        (
            [bytes(2**20 - 4), record(0), bytes(2**21), member(1)],
            ["no_version_line", 0, "no_version_line", 1],
        ),
    ],
)
def test_classifies_corruption(parts, expected):
    assert summarize_entries(b"".join(parts)) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.sampled_from([record, member]),
    st.integers(0, 1500),
    st.integers(0, 400),
    st.binary(),
)
def test_recovers_all_intact_records(make_record, start, deleted_bytes, noise):
    parts = [make_record(number) for number in range(6)]
    data = b"".join(parts)
    entries = recover_entries(data[:start] + noise + data[start + deleted_bytes :])
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    offset = 0
    assert set(blocks) <= {generate_text(number, 30).encode() for number in range(6)}
    for number, part in enumerate(parts):
        if offset + len(part) <= start or offset >= start + deleted_bytes:
            assert generate_text(number, 30).encode() in blocks
        offset += len(part)


def test_corpus_round_trip_via_cli(spark, corpus, tmp_path):
    main([plans.archived_pages.__name__, "--data", corpus, "--output", str(tmp_path)])
    expected = list(compute_expected_report(read_table_rows(corpus, "pages")))
    assert_same_rows(load(spark, f"{tmp_path}/result"), expected)
    assert load(spark, f"{tmp_path}/quarantine").count() == 0


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_rows_round_trip(spark, tmp_path, no_broadcasts, min_revisit_bytes):
    htmls = [
        None,
        "",
        "é漢",
        "é漢",
        "é漢",
        record(9).decode(),
        "\r\n\r\n",
        generate_text(0, 400_000),
    ]
    urls = [None, "http://a.example/é b\r\nWARC-Type: x"]
    rows = [(n, urls[n % 2], html) for n, html in enumerate(htmls)]
    pages = with_conflicting_columns(
        create_df(spark, [*rows, rows[2], rows[4], (None, "", "é漢")], PAGES_SCHEMA)
    )
    files = warc.write_archives(pages, str(tmp_path), min_revisit_bytes)
    records = warc.resolve_revisits(warc.read_archives(files.union(files)))
    assert_same_rows(
        records.select(*REPORT_COLUMNS),
        list(compute_expected_report(collect_rows(pages), min_revisit_bytes)),
    )
    restored = {
        row["page_id"]: row["payload"].decode() for row in collect_rows(records)
    }
    assert restored == {
        page["page_id"]: page["html"] or "" for page in collect_rows(pages)
    }


def test_quarantines_corrupt_range_and_reads_remaining_records(spark, tmp_path):
    rows = [(n, "http://a.example", generate_text(min(n, 18), 200)) for n in range(20)]
    warc.write_archives(
        create_df(spark, rows, PAGES_SCHEMA).coalesce(1), str(tmp_path), file_bytes=4000
    )
    files = warc.list_archives(spark, str(tmp_path))
    assert files.count() > 2
    target = warc.read_archives(files).filter("page_id = 19").first()
    path = Path(target.path.removeprefix("file:"))
    assert gzip.decompress(data := path.read_bytes()).startswith(b"WARC/1.1\r\n")
    path.write_bytes(data[: target.offset + 50] + bytes(9) + data[target.offset + 59 :])

    entries = warc.read_archives(files)
    corrupt_range = {
        "path": target.path,
        "offset": target.offset,
        "length": target.length,
    }
    assert collect_rows(warc.quarantined(entries).drop("problem")) == [corrupt_range]
    sizes = {
        row["page_id"]: row["payload_bytes"]
        for row in collect_rows(warc.resolve_revisits(entries))
    }
    assert sizes == {n: len(html) for n, _, html in rows[:18]} | {18: None}


def test_empty_table(spark, tmp_path):
    files = warc.write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert collect_rows(warc.resolve_revisits(warc.read_archives(files))) == []
