"""Tests that WARC archives round-trip exactly and that only corrupt records are lost.

All pages are synthetic, and all corruption is deliberate.
"""

from __future__ import annotations

import gzip
import io
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm import warc_records
from tallybrook.llm.warc import read_warc, write_warc
from tallybrook.llm.warc_records import (
    Gap,
    Record,
    build_record,
    gzip_member,
    scan_records,
    sha1_base32,
)
from tallybrook.sources.tables import create_small_df
from tests.llm.corpora import random_text
from tests.support import to_multiset, collect_rows

PAYLOADS = [random_text(random.Random(n), 30 * n).encode() for n in range(6)]
PAYLOADS[2] += b" WARC/1.1\r\n and \x1f\x8b\x08 are no records"

parametrize_compression = pytest.mark.parametrize(
    "pack", [bytes, gzip_member], ids=["plain", "gzip"]
)


def make_record(record_id, payload):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2025-01-01",
    }
    return build_record(fields, payload)


def read_and_check_entries(data):
    """Return records and gaps, asserting that they cover the file and that split reads agree."""
    entries = list(scan_records(io.BytesIO(data), len(data)))
    split_size = len(data) // 9 + 1
    splits = (
        range(start, start + split_size) for start in range(0, len(data), split_size)
    )
    assert [
        e for split in splits for e in scan_records(io.BytesIO(data), len(data), split)
    ] == entries
    assert [*(entry.offset for entry in entries), len(data)] == [
        *accumulate((entry.size for entry in entries), initial=0)
    ]
    return entries


@parametrize_compression
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    place=st.floats(0, 1), removed=st.integers(0, 500), inserted=st.binary(max_size=20)
)
def test_recovers_intact_records_and_returns_no_corrupt_payloads(
    pack, place, removed, inserted
):
    records = [
        pack(make_record(*id_and_payload)) for id_and_payload in enumerate(PAYLOADS)
    ]
    data = b"".join(records)
    start = int(place * len(data))
    end_offsets = accumulate(map(len, records))
    intact_payloads = {
        payload
        for payload, record, end in zip(PAYLOADS, records, end_offsets, strict=True)
        if end <= start or end - len(record) >= start + removed
    }

    entries = read_and_check_entries(data[:start] + inserted + data[start + removed :])

    recovered_payloads = {
        entry.payload for entry in entries if isinstance(entry, Record)
    }
    assert intact_payloads <= recovered_payloads <= set(PAYLOADS)


@pytest.mark.parametrize(
    ("damage", "reason"),
    [
        (lambda data: data.replace(b"WARC/1.1", b"WARC/9.9"), "version line"),
        (lambda data: data.replace(b"WARC-Date", b"Other"), "header"),
        (lambda data: data[: data.index(b"2025")], "header"),
        (lambda data: data.replace(b"Length: 5", b"Length: 90"), "content length"),
        (lambda data: data.replace(b"Length: 5", b"Length: 9000"), "truncated"),
        (lambda data: data.replace(b"Length: 5", b"Length: 9000000000"), "too large"),
        (lambda data: data.replace(b"hello", b"jello"), "block digest"),
        (lambda data: gzip_member(data)[:-8] + bytes(8), "gzip member"),
    ],
)
def test_gap_reports_failure_reason(damage, reason):
    valid = make_record(1, b"intact")
    corrupt = damage(make_record(2, b"hello"))

    first, gap, last = read_and_check_entries(valid + corrupt + valid)

    assert gap == Gap(len(valid), len(corrupt), reason)
    assert first.payload == last.payload == b"intact"


@parametrize_compression
def test_finds_record_near_read_buffer_boundary(pack):
    for gap_size in range(warc_records.READ_BYTES - 12, warc_records.READ_BYTES + 4):
        gap, record = read_and_check_entries(
            b"?" * gap_size + pack(make_record(1, b"late"))
        )

        assert (gap.size, record.payload) == (gap_size, b"late")


def test_reads_multiple_records_from_one_gzip_member():
    member = gzip_member(
        b"".join(make_record(*id_and_payload) for id_and_payload in enumerate(PAYLOADS))
    )

    entries = read_and_check_entries(member + gzip_member(make_record(9, b"last")))

    assert [(entry.offset, entry.payload) for entry in entries] == [
        *((0, payload) for payload in PAYLOADS),
        (len(member), b"last"),
    ]


def test_skips_only_corrupt_record_in_shared_gzip_member():
    valid = make_record(1, b"intact")
    corrupt = make_record(2, b"hello").replace(b"hello", b"jello")

    first, gap, last = read_and_check_entries(gzip_member(valid + corrupt + valid))

    assert (
        gap.reason
        == f"block digest: {len(corrupt)} bytes at {len(valid)} of the member"
    )
    assert first.payload == last.payload == b"intact"


def test_parses_header_field_with_long_run_of_spaces():
    value = f"a{' ' * 500_000}b"

    (record,) = read_and_check_entries(make_record(f"\t{value} ", b"intact"))

    assert record.fields["warc-record-id"] == value


def test_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path, no_broadcasts
):
    large_html = "é" * (9 << 20)
    edge_case_html = "WARC/1.1\r\n\r\n\x00 \U0001f600"
    pages = [
        (7, "https://example.org/a?b=c", edge_case_html, 3),
        (3, "https://example.org/é x\r\nInjected: 1", edge_case_html, None),
        (None, None, edge_case_html, 3),
        (-1, "https://example.org/", None, None),
        (4, "https://example.org/", "", None),
        (5, "https://example.org/", "repeated row", None),
        (5, "https://example.org/", "repeated row", None),
        (6, "https://example.org/", large_html, None),
    ]
    pages_df = create_small_df(
        spark, "page_id long, url string, html string, content long", pages
    )

    write_warc(pages_df, str(tmp_path / "warc"), min_revisit_bytes=1)
    records_df = read_warc(spark, str(tmp_path / "warc"), str(tmp_path / "gaps"))

    expected = Counter()
    for page_id, _, html, original_id in pages:
        payload = (html or "").encode()
        type_and_payload = ("revisit", b"") if original_id else ("response", payload)
        expected[
            page_id, original_id, len(payload), sha1_base32(payload), *type_and_payload
        ] += 1
    columns = (
        "page_id",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
    )
    assert to_multiset(records_df.select(*columns)) == expected
    fields = {
        row.page_id: row.fields
        for row in records_df.select("page_id", "fields").collect()
    }
    assert fields[7]["warc-refers-to"] == fields[3]["warc-record-id"]
    assert (
        fields[3]["warc-target-uri"]
        == "https://example.org/%C3%A9%20x%0D%0AInjected:%201"
    )
    assert spark.read.parquet(str(tmp_path / "gaps")).isEmpty()
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert [type(entry) for entry in read_and_check_entries(decompressed)] == [
        Record
    ] * len(pages)


@pytest.mark.parametrize("part_bytes", [10**6, 100], ids=["whole_files", "in_parts"])
def test_logs_gaps_and_recovers_subsequent_records(spark, tmp_path, part_bytes):
    warc_dir = tmp_path / "warc"
    valid = gzip_member(make_record(1, b"intact"))
    warc_dir.mkdir()
    (warc_dir / "torn 100%.warc.gz").write_bytes(valid[:40] + valid + valid[:-1])
    nested = make_record(3, b"inner") + valid + make_record(4, b"inner")
    (warc_dir / "whole.warc").write_bytes(
        make_record(2, nested) + make_record(5, b"plain")
    )
    (warc_dir / "shared.warc.gz").write_bytes(
        gzip_member(make_record(6, b"x") + make_record(7, b"y"))
    )
    (warc_dir / "empty.warc").touch()

    records_df = read_warc(
        spark, str(warc_dir), str(tmp_path / "gaps"), part_bytes=part_bytes
    )

    assert to_multiset(records_df.select("payload")) == Counter(
        zip([nested, b"intact", b"plain", b"x", b"y"])
    )
    gaps = sorted(collect_rows(spark.read.parquet(str(tmp_path / "gaps"))))
    assert [(Path(file).name, offset, size) for file, offset, size, _ in gaps] == [
        ("torn 100%.warc.gz", 0, 40),
        ("torn 100%.warc.gz", 40 + len(valid), len(valid) - 1),
    ]
