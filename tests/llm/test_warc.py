"""WARC read/write tests. All pages are synthetic and all archive corruption is deliberate."""

import gzip
import io
import random
from itertools import pairwise

import pytest

from stockwright.llm import queries, warc, warc_format
from stockwright.llm.frames import read_table
from stockwright.llm.statements import ARCHIVED_PAGES
from stockwright.llm.warc import (
    build_page_index,
    quarantined,
    read_archives,
    write_archives,
)
from stockwright.llm.warc_format import (
    CorruptRange,
    Record,
    RecoveringWarcReader,
    compress_record,
)
from tests.llm.texts import generate_prose
from tests.tables import assert_same_rows, tuples

PAGES_SCHEMA = "page_id long, url string, html string"
HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2026-01-01T00:00:00Z",
}
BLOCKS = [
    generate_prose(n, words=30).encode() + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08"
    for n in range(6)
]


@pytest.fixture(params=["compressed", "plain"])
def units(request):
    members = [compress_record(HEADER_FIELDS, block, level=6) for block in BLOCKS]
    return (
        members
        if request.param == "compressed"
        else list(map(gzip.decompress, members))
    )


def recover_blocks_and_gaps(data, **options):
    """Return recovered blocks and corrupt ranges, asserting that the entries cover every byte."""
    entries = list(RecoveringWarcReader(io.BytesIO(data), **options))
    byte_ranges = sorted(
        {(entry.offset, entry.offset + entry.length) for entry in entries}
    )
    assert all(
        a[1] == b[0] for a, b in pairwise([(0, 0), *byte_ranges, (len(data), None)])
    )
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry for entry in entries if isinstance(entry, CorruptRange)]


def test_sample_round_trip(spark, sample_dir, by_sql):
    expected = by_sql(ARCHIVED_PAGES, pages=read_table(spark, sample_dir, "pages"))
    assert_same_rows(queries.warc_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("streamed", [True, False])
def test_edge_case_rows(
    spark, table, odd_rows, with_clashes, by_sql, tmp_path, monkeypatch, streamed
):
    monkeypatch.setattr(warc, "_can_stream", lambda uri: streamed)
    sizes = [
        (23, 100),
        (21, 100),
        (21, 100),
        (None, 100),
        (22, 100),
        (24, 99),
        (25, 99),
    ]
    rows = [(page_id, None, text) for page_id, text in odd_rows]
    rows += [
        (page_id, "http://example.com/a b\r\n\r\n", "x" * size)
        for page_id, size in sizes
    ]
    archive_dir = str(tmp_path / "100% of #archives")
    write_archives(with_clashes(table(rows, PAGES_SCHEMA)), archive_dir)
    index_df = build_page_index(read_archives(spark, archive_dir))
    expected = by_sql(ARCHIVED_PAGES, pages=table(rows, PAGES_SCHEMA))
    assert_same_rows(index_df.drop("url"), expected)
    assert [row[-1] for row in expected].count(21) == 3
    urls = {row.url for row in index_df.collect()}
    assert urls == {"about:blank", "http://example.com/a%20b%0D%0A%0D%0A"}


def test_writes_standard_gzip_with_large_record(table, tmp_path):
    pages_df = table(
        [(1, "http://example.com", "x" * (1 << 24)), (2, None, "é")], PAGES_SCHEMA
    )
    write_archives(pages_df.coalesce(1), str(tmp_path / "archives"))
    (archive_path,) = tmp_path.glob("archives/*.warc.gz")
    content = gzip.decompress(archive_path.read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert content.endswith("Content-Length: 2\r\n\r\né\r\n\r\n".encode())
    blocks, corrupt_ranges = recover_blocks_and_gaps(archive_path.read_bytes())
    assert len(blocks) == 2 and not corrupt_ranges


def test_corrupt_record_is_quarantined_and_logged(spark, table, tmp_path, caplog):
    rows = [(n, "http://example.com", generate_prose(n % 9)) for n in range(10)]
    write_archives(table(rows, PAGES_SCHEMA).coalesce(1), str(tmp_path / "sound"))
    data = bytearray(next(tmp_path.glob("sound/*.warc.gz")).read_bytes())
    target_record = next(
        r
        for r in RecoveringWarcReader(io.BytesIO(data))
        if r.fields["warc-page-id"] == "0"
    )
    data[target_record.offset + 200] ^= 0xFF
    (tmp_path / "damaged.warc.gz").write_bytes(data)

    entries_df = read_archives(spark, str(tmp_path / "damaged.warc.gz"))
    corrupt_ranges = tuples(quarantined(entries_df).drop("file"))
    assert corrupt_ranges == [
        (target_record.offset, target_record.length, "corrupt member")
    ]
    assert tuples(build_page_index(entries_df), "page_id", "payload_bytes") == [
        *((n, len(generate_prose(n))) for n in range(1, 9)),
        (9, None),
    ]
    assert f"quarantined {target_record.length} bytes in 1 gaps" in caplog.text


def test_skips_only_invalid_bytes_between_records(units):
    invalid_bytes = b"WARC/1.1\r\nnot a header\r\n\r\n\x1f\x8b\x08" + bytes(20_000)
    blocks, corrupt_ranges = recover_blocks_and_gaps(
        units[0] + invalid_bytes + b"".join(units[1:])
    )
    assert blocks == BLOCKS
    assert corrupt_ranges == [
        CorruptRange(len(units[0]), len(invalid_bytes), "malformed header")
    ]


def test_truncated_record_does_not_affect_other_records(units):
    for prefix_length in range(1, len(units[2]) - 4):
        truncated = units[2][:prefix_length]
        blocks, corrupt_ranges = recover_blocks_and_gaps(
            b"".join([*units[:2], truncated, *units[3:], truncated])
        )
        assert blocks == BLOCKS[:2] + BLOCKS[3:]
        assert [entry.length for entry in corrupt_ranges] == [
            prefix_length,
            prefix_length,
        ]


def test_bit_flip_never_yields_corrupt_block(units):
    rng = random.Random(0)
    for offset in range(len(units[2])):
        corrupted = bytearray(units[2])
        corrupted[offset] ^= 1 << rng.randrange(8)
        blocks, corrupt_ranges = recover_blocks_and_gaps(
            b"".join([*units[:2], corrupted, *units[3:]])
        )
        assert blocks == (BLOCKS[:2] + BLOCKS[3:] if corrupt_ranges else BLOCKS)


def test_reads_multi_record_gzip_member_within_size_limit():
    records = [
        gzip.decompress(compress_record(HEADER_FIELDS, block, level=1))
        for block in BLOCKS
    ]
    data = gzip.compress(b"".join([records[0][:-9], *records[1:]]))
    blocks, corrupt_ranges = recover_blocks_and_gaps(data)
    assert blocks == BLOCKS[1:] and corrupt_ranges == [
        CorruptRange(0, len(data), "wrong length")
    ]
    assert recover_blocks_and_gaps(data, max_record_bytes=999) == (
        [],
        [CorruptRange(0, len(data), "oversized member")],
    )


@pytest.mark.parametrize("step", [97, 1000, 20_000])
def test_byte_range_reads_match_full_file_read(units, monkeypatch, step):
    monkeypatch.setattr(warc_format, "_MAX_HEADER_BYTES", 400)
    # At compression level 0, the nested records are stored verbatim and pass validation in place.
    nested_archive = compress_record(HEADER_FIELDS, b"".join(units[:4]), level=0)
    segments = [
        *units,
        nested_archive,
        gzip.decompress(nested_archive),
        units[0][:99],
        bytes(7000),
    ]
    data = b"".join(random.Random(0).choices(segments, k=60))
    reader = RecoveringWarcReader(io.BytesIO(data), max_record_bytes=3000)
    splits = (
        reader.between(start, start + step) for start in range(0, len(data), step)
    )
    assert [entry for entries in splits for entry in entries] == list(reader)


def test_large_file_is_split_across_partitions(spark, table, tmp_path):
    rows = [(n, "http://example.com", generate_prose(n)) for n in range(40)]
    write_archives(table(rows, PAGES_SCHEMA).coalesce(1), str(tmp_path / "archives"))
    (archive_path,) = tmp_path.glob("archives/*.warc.gz")
    entries_df = read_archives(
        spark, str(archive_path), split_bytes=archive_path.stat().st_size // 4 + 1
    )
    assert entries_df.selectExpr("spark_partition_id()").distinct().count() == 4
    sizes = tuples(build_page_index(entries_df), "page_id", "payload_bytes")
    assert sizes == [(n, len(generate_prose(n))) for n in range(40)]
    assert quarantined(entries_df).isEmpty()


def test_empty_input(spark, table, tmp_path):
    write_archives(table([], PAGES_SCHEMA), str(tmp_path / "archives"))
    assert (
        build_page_index(read_archives(spark, str(tmp_path / "archives"))).collect()
        == []
    )
