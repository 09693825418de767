"""Tests for WARC round trips and record recovery from deliberately corrupted files."""

import gzip
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from chartspark.llm import queries, queries_sql, warc
from chartspark.llm.warc_format import TolerantWarcReader, encode_record
from tests.llm.support import prose, write_corpus
from tests.support import assert_rows_equal, to_dicts, make_df

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    *((page_id, f"http://a.example/{page_id}", "é" * 500) for page_id in (1, 7, 3)),
    *((page_id, "http://a.example/small", "x" * 999) for page_id in (4, 5)),
    *[(8, "http://a.example/twice", "y" * 1000)] * 2,
    (10, None, None),
    (11, "", ""),
    # Synthetic URL and body that attempt WARC header and record injection.
    (12, "http://a.example/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00🌙"),
    (13, f"http://a.example/{'a' * 1_100_000}", "<p>"),
    (None, "http://a.example/long", prose(1, 50_000)),
]


def record(record_id, compress, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2025-06-11",
    }
    return encode_record(headers, block or prose(record_id, 12).encode(), compress)


def recover_spans(data, max_record_bytes=1 << 24):
    return list(TolerantWarcReader(pa.BufferReader(bytes(data)), max_record_bytes))


def summarize_spans(spans):
    return [span.damage or int(span.record.headers["warc-record-id"]) for span in spans]


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize("harm", ["flip", "cut", "insert"])
def test_corruption_at_any_offset_preserves_adjacent_records(compress, harm):
    first, middle, last = (record(record_id, compress) for record_id in range(3))
    for offset in range(len(middle)):
        corrupt_tails = {
            "flip": bytes([middle[offset] ^ 0x55]) + middle[offset + 1 :],
            "cut": b"",
        }
        data = (
            first
            + middle[:offset]
            + corrupt_tails.get(harm, b"\x1f\x8b\x08" + middle[offset:])
            + last
        )
        spans = recover_spans(data)
        assert summarize_spans([spans[0], spans[-1]]) == [0, 2]
        assert [span.offset + span.length for span in spans] == [
            *(span.offset for span in spans[1:]),
            len(data),
        ]
        assert all(
            s.damage or s.record.payload == prose(1, 12).encode() for s in spans[1:-1]
        )


def test_corrupt_spans_report_failure_reason():
    uncompressed = record(9, False)
    compressed = record(9, True)
    corrupt_records = {
        "no version line": random.Random(0).randbytes(100_000),
        "digest mismatch": uncompressed[:-6] + b"??" + uncompressed[-4:],
        "wrong content length": uncompressed.replace(
            b"Content-Length: ", b"Content-Length: 1"
        ),
        "malformed header": uncompressed.replace(b"WARC-Date", b"WARC-Fate"),
        "corrupt gzip member": compressed[:-8] + bytes(8),
        "over the size limit": record(9, True, bytes(5000)),
        "truncated gzip member": compressed[:-9],
    }
    data = b"".join(
        record(n, n % 2) + corrupt_record
        for n, corrupt_record in enumerate(corrupt_records.values())
    )
    spans = recover_spans(data, max_record_bytes=4000)
    assert summarize_spans(spans) == [
        entry for pair in enumerate(corrupt_records) for entry in pair
    ]
    assert [data[s.offset : s.offset + s.length] for s in spans[1::2]] == list(
        corrupt_records.values()
    )


def test_reader_ignores_nested_records_and_reads_multi_record_gzip_members():
    nested = record(1, False, record(8, False) + record(9, True) + bytes(5_000_000))
    assert summarize_spans(recover_spans(nested + record(2, False))) == [1, 2]
    multi_record_member = gzip.compress(record(1, False) + b"noise" + record(2, False))
    assert summarize_spans(recover_spans(multi_record_member)) == [
        1,
        "no version line",
        2,
    ]
    assert recover_spans(b"") == []


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("buffer_bytes", [1 << 22, 20_000])
def test_single_gzip_member_archive_is_streamed_and_recovered(
    monkeypatch, level, buffer_bytes
):
    monkeypatch.setattr("chartspark.llm.warc_format._BUFFER_BYTES", buffer_bytes)
    member = gzip.compress(
        b"".join(record(record_id, False) for record_id in range(900)), level
    )
    record_ids = list(range(900))
    trailing_record = record(900, True)
    assert summarize_spans(
        recover_spans(member + trailing_record, max_record_bytes=1000)
    ) == [*record_ids, 900]
    assert summarize_spans(recover_spans(member[:-20])) == [
        *record_ids[:-1],
        "truncated gzip member",
    ]
    spans = recover_spans(data := member[:-8] + bytes(8) + trailing_record)
    assert summarize_spans(spans) == [*record_ids, "corrupt gzip member", 900]
    assert sum(length for _, length in {span[:2] for span in spans}) == len(data)

    *recovered_ids, error, last_id = summarize_spans(
        recover_spans(member[: len(member) // 2] + trailing_record)
    )
    assert (recovered_ids, last_id) == (record_ids[: len(recovered_ids)], 900)
    assert len(recovered_ids) > 400
    assert "gzip member" in error


@pytest.mark.parametrize("split_bytes", [700, 3001])
def test_split_read_matches_sequential_read(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    nested_records = b"".join(record(100 + n, n % 2) for n in range(12))
    segments = [record(n, n % 2) for n in range(16)]
    segments += [
        record(50, False, nested_records),
        record(51, True)[:-9],
        rng.randbytes(3500),
    ]
    data = b"noise" + b"".join(rng.sample(segments, len(segments))) + rng.randbytes(900)
    files = {
        "large.warc": data,
        "small.warc": record(60, True),
        "ruined.warc": bytes(3500),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    spans_df = warc.read_archives(spark, str(tmp_path), split_bytes=split_bytes)
    assert_rows_equal(
        spans_df.selectExpr(
            "split_part(file, '/', -1)", "offset", "length", "damage", "payload"
        ),
        [
            (
                name,
                span.offset,
                span.length,
                span.damage,
                span.record and span.record.payload,
            )
            for name, content in files.items()
            for span in recover_spans(content)
        ],
    )
    assert spans_df.rdd.getNumPartitions() >= len(data) // split_bytes


@pytest.mark.parametrize("compress", [True, False])
def test_payloads_round_trip_and_are_deduplicated(spark, tmp_path, compress):
    archive_dir = str(tmp_path / "an archive")
    pages_df = make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES).repartition(3)
    assert warc.write_archives(pages_df, archive_dir, compress=compress) == len(
        EDGE_CASE_PAGES
    )
    spans_df = warc.read_archives(spark, archive_dir)
    assert_rows_equal(
        spans_df.selectExpr("bigint(headers['warc-page-id'])", "payload", "damage"),
        [
            (n, b"" if n in (1, 3) else (html or "").encode(), None)
            for n, _, html in EDGE_CASE_PAGES
        ],
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)


def test_corrupt_response_is_quarantined_and_its_revisits_are_retained(spark, tmp_path):
    warc.write_archives(
        make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES[:5]).coalesce(1), str(tmp_path)
    )
    catalog_df = warc.catalog(warc.read_archives(spark, str(tmp_path)))
    (response,) = to_dicts(catalog_df.filter("page_id = 7"))
    (archive_path,) = Path(tmp_path).glob("*.warc.gz")
    data = bytearray(archive_path.read_bytes())
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 5
    data[response["offset"] + response["length"] - 6] ^= 1
    archive_path.write_bytes(data)

    assert_rows_equal(
        warc.get_quarantined_spans(catalog_df),
        [{**response, "damage": "corrupt gzip member"}],
    )
    assert_rows_equal(
        warc.resolve_revisits(catalog_df).select(
            "page_id", "payload_bytes", "refers_to"
        ),
        [(1, None, None), (3, None, None), (4, 999, None), (5, 999, None)],
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_dir = write_corpus(
        tmp_path, pages=make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES).toArrow()
    )
    for data_dir in (sample_dir, edge_case_dir):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
            expected = connection.sql(queries_sql.WARC_ROUND_TRIP).to_arrow_table()
        assert_rows_equal(queries.warc_round_trip(spark, data_dir), expected)
