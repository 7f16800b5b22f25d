"""Tests for reading and writing WARC archives. All archive corruption is synthetic."""

import gzip
import io
import random
import tracemalloc
from datetime import datetime, timezone
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airstats.llm import warc_records
from airstats.llm.warc import parse_page_id, read_archives, write_archives
from airstats.llm.warc_records import (
    Gap,
    Record,
    align_split,
    serialise_record,
    scan,
    format_sha1_digest,
)
from airstats.task_files import publish_file
from tests.llm.support import frame, generate_text
from tests.support import Stop, assert_rows, list_data_files, stop

JUNK = [b"", b"x", b"\x1f\x8b\x08", b"WARC/1.1\r\n"]


def record(number, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{number}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return serialise_record(
        fields, generate_text(number, 30).encode() if block is None else block
    )


def scanned(data):
    items = list(scan(io.BytesIO(data)))
    assert [0, *accumulate(item.length for item in items)] == [
        *(item.offset for item in items),
        len(data),
    ]
    return items


def pages(spark, rows):
    return frame(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@settings(max_examples=300, deadline=None, database=None)
@given(place=st.floats(0, 1), cut=st.integers(0, 500), junk=st.sampled_from(JUNK))
def test_corruption_loses_only_overlapping_records(pack, place, cut, junk):
    encoded = [pack(record(number)) for number in range(6)]
    data = b"".join(encoded)
    end_offsets = list(accumulate(map(len, encoded)))
    start = int(place * len(data))
    items = scanned(data[:start] + junk + data[start + cut :])
    blocks = [item.block for item in items if isinstance(item, Record)]
    intact = [
        n
        for n, end in enumerate(end_offsets)
        if end <= start or end - len(encoded[n]) >= start + cut
    ]
    assert (
        {generate_text(n, 30).encode() for n in intact}
        <= set(blocks)
        <= {generate_text(n, 30).encode() for n in range(6)}
    )
    assert len(blocks) == len(set(blocks))


@pytest.mark.parametrize(
    ("broken", "reason"),
    [
        (random.Random(0).randbytes(100_000), "no version line"),
        (record(1, b"right").replace(b"right", b"wrong"), "wrong block digest"),
        (
            record(1, b"right").replace(b"Length: 5", b"Length: 4"),
            "wrong content length",
        ),
        (
            record(1, b"right").replace(b"Length: 5", b"Length: 99999"),
            "truncated record",
        ),
        (record(1).replace(b"WARC-Date", b"Date"), "incomplete header"),
        (record(1)[:25], "malformed header"),
        (gzip.compress(record(1))[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(b"not a record"), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_exact_byte_range_and_reason(broken, reason):
    before, gap, after = scanned(gzip.compress(record(0)) + broken + record(2))
    assert gap == Gap(before.length, len(broken), reason)
    assert after.fields["warc-record-id"] == "<urn:x:2>"


def test_scan_treats_nested_records_as_payload_and_reads_multi_record_gzip_members():
    (outer,) = scanned(record(0, record(1) + gzip.compress(record(2))))
    assert outer.block.startswith(b"WARC/1.1")
    assert len(list(scan(io.BytesIO(gzip.compress(record(0) + record(1)))))) == 2


@settings(max_examples=300, deadline=None, database=None)
@given(
    packs=st.lists(st.sampled_from([bytes, gzip.compress]), max_size=6),
    place=st.floats(0, 1),
    cut=st.integers(0, 500),
    junk=st.sampled_from([*JUNK, bytes(1500)]),
    split_bytes=st.integers(20, 3000),
)
def test_aligned_split_scans_match_full_scan(packs, place, cut, junk, split_bytes):
    original = b"".join(pack(record(number)) for number, pack in enumerate(packs))
    data = (
        original[: int(place * len(original))]
        + junk
        + original[int(place * len(original)) + cut :]
    )
    file = io.BytesIO(data)
    splits = [
        align_split(file, start, start + split_bytes)
        for start in range(0, len(data), split_bytes)
    ]
    assert [item for split in splits for item in scan(file, *split)] == scanned(data)


def test_single_member_gzip_archive_is_not_fully_loaded_into_memory(monkeypatch):
    monkeypatch.setattr(warc_records, "_PAGE_BYTES", 500_000)
    blocks = [random.Random(number).randbytes(10_000) for number in range(2000)]
    encoded = [record(number, block) for number, block in enumerate(blocks)]
    file = io.BytesIO(
        gzip.compress(
            b"".join([*encoded[:50], encoded[50][:-9], *encoded[51:]]), compresslevel=1
        )
    )
    tracemalloc.start()
    matches = [
        isinstance(item, Record) and item.block == block
        for item, block in zip(scan(file), blocks, strict=True)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches == [number != 50 for number in range(2000)]
    assert peak_bytes < sum(map(len, blocks)) / 4


def test_records_and_gaps_are_independent_of_split_size(spark, tmp_path, join_strategy):
    members = [gzip.compress(record(number)) for number in range(9)]
    nested = b"".join(map(record, range(20, 26)))
    (tmp_path / "damaged.warc.gz").write_bytes(
        b"".join([*members[:3], members[3][:50], bytes(2500), *members[4:]])
    )
    (tmp_path / "nested.warc").write_bytes(record(10) + record(11, nested) + record(12))
    (tmp_path / "empty.warc").touch()
    unsplit, split = (
        read_archives(spark, str(tmp_path), split_bytes=size) for size in (10**6, 900)
    )
    assert_rows(
        split.records.select("record_id"),
        [(f"<urn:x:{n}>",) for n in {*range(13)} - {3, 9}],
    )
    assert_rows(split.records, unsplit.records.collect())
    assert_rows(
        split.gaps.select("offset", "length"), [(sum(map(len, members[:3])), 2550)]
    )


def test_pages_round_trip_with_duplicate_payloads_as_revisits(
    spark, tmp_path, join_strategy
):
    long = generate_text(0, 100_000)
    tricky = "é😀\r\n\r\nWARC/1.1\r\n\x00"
    rows = [
        (5, "http://a/", tricky),
        (-3, "http://b/ \r\nX: y", tricky),
        (7, None, None),
        (8, "", ""),
        (9, "u", long),
    ]
    output_dir = f"{tmp_path}/100% [new]"
    compress = join_strategy == "broadcast"
    summary_df = write_archives(
        pages(spark, [*rows, rows[0], (None, "u", "x")]), output_dir, compress=compress
    )
    assert summary_df.agg(F.sum("records")).first()[0] == 5

    result = read_archives(spark, output_dir)
    id_columns = [parse_page_id(F.col(name)) for name in ("record_id", "refers_to")]
    digest = format_sha1_digest(tricky.encode())
    size = len(tricky.encode())
    assert_rows(result.gaps, [])
    assert_rows(
        result.records.select(
            *id_columns,
            "record_type",
            "url",
            "payload_digest",
            "payload_bytes",
            "payload",
        ),
        [
            (
                -3,
                None,
                "response",
                "http://b/%20%0D%0AX:%20y",
                digest,
                size,
                tricky.encode(),
            ),
            (5, -3, "revisit", "http://a/", digest, size, None),
            (
                7,
                None,
                "response",
                "urn:x-page:7",
                "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
                0,
                b"",
            ),
            (
                8,
                7,
                "revisit",
                "urn:x-page:8",
                "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
                0,
                None,
            ),
            (
                9,
                None,
                "response",
                "u",
                format_sha1_digest(long.encode()),
                len(long.encode()),
                long.encode(),
            ),
        ],
    )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), output_dir)


def test_corrupt_archive_returns_intact_records_and_logs_warning(spark, tmp_path, log):
    rows = [(n, f"http://site/{n}", "small") for n in range(20)]
    date = datetime(2020, 5, 1, tzinfo=timezone.utc)
    write_archives(
        pages(spark, rows).repartition(1), str(tmp_path), min_revisit_bytes=6, date=date
    )
    (archive,) = list_data_files(tmp_path)
    data = archive.read_bytes()
    target_record = scanned(data)[7]
    archive.write_bytes(
        data[: target_record.offset + 40]
        + b"damage"
        + data[target_record.offset + 46 :]
    )

    result = read_archives(spark, str(tmp_path))
    assert_rows(
        result.records.select("record_type", "date"),
        [("response", "2020-05-01T00:00:00Z")] * 19,
    )
    assert_rows(
        result.gaps.select("offset", "length"),
        [(target_record.offset, target_record.length)],
    )
    assert f"quarantined {target_record.length} bytes in 1 gaps" in log.text


def test_publish_file_is_atomic_and_idempotent_on_retry(tmp_path):
    with pytest.raises(Stop), publish_file(f"file://{tmp_path}/a.bin") as file:
        stop(file.write(b"half"))
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with publish_file(f"file://{tmp_path}/a.bin") as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert_rows(write_archives(pages(spark, []), f"{tmp_path}/none"), [])
    assert_rows(read_archives(spark, f"{tmp_path}/none").records, [])
