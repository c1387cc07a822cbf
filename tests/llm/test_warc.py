"""Test lossless WARC round trips and the handling of deliberately corrupted archives."""

import base64
import gzip
import hashlib

import pytest

from papertwine.llm.corpus import SCHEMAS, read
from papertwine.llm.queries import archived_pages
from papertwine.llm.warc import (
    SizeLimits,
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from papertwine.llm.warc_format import (
    CorruptRecordError,
    encode_chunked,
    gzip_record,
    http_payload,
    parse_records,
    payload_digest,
)
from papertwine.runtime import create_local_df
from tests.llm.made_up import (
    sort_rows_null_safe,
    generate_text,
    with_conflicting_columns,
)

CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "http://a.example/x y\r\nWARC-Type: bad", ""),
    (
        3,
        "http://b.example/é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\0😀",
    ),
    (4, "http://c.example", generate_text(4, 50_000)),
    (-5, "http://d.example", generate_text(4, 50_000)),
    (None, "http://e.example", generate_text(4, 50_000)),
    (6, "http://f.example", generate_text(6, 100)),
    (6, "http://f.example", generate_text(6, 100)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(create_local_df(spark, rows, SCHEMAS["pages"]))


def build_expected_records(rows, min_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same_payload_ids = [
            row[0]
            for row in rows
            if (row[2] or "") == (html or "") and row[0] is not None
        ]
        original_id = max(same_payload_ids) if len(payload) >= min_bytes else page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_reference


def summary(records_df):
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return sort_rows_null_safe(records_df.select(columns).collect())


def segments(name, block, size=20, total=None):
    chunks = [block[offset : offset + size] for offset in range(0, len(block), size)]
    for segment_number, chunk in enumerate(chunks, 1):
        headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": f"<{name}>"}
        if segment_number == 1:
            headers = {"WARC-Type": "response", "Content-Type": "application/http"}
        if segment_number == len(chunks):
            headers["WARC-Segment-Total-Length"] = total or len(block)
        record_id = f"<{name}>" if segment_number == 1 else f"<{name}/{segment_number}>"
        headers |= {
            "WARC-Record-ID": record_id,
            "WARC-Target-URI": name,
            "WARC-Segment-Number": segment_number,
        }
        yield gzip_record(headers, chunk)


def test_decodes_chunks_with_extensions_and_trailers():
    assert http_payload(
        CHUNKED_HTTP_HEADER + b"2;a=b\r\n\r\n\r\nA \r\n0123456789\r\n0\r\nX: y\r\n\r\n"
    ) == (b"\r\n0123456789")
    assert http_payload(b"HTTP/1.0 200 OK\n\n2\r\nab") == b"2\r\nab"


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nab\r\n0\r\n\r\n", b"2\r\nab\r\n", b"x\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(CorruptRecordError, match="bad_chunks"):
        http_payload(CHUNKED_HTTP_HEADER + body)


def test_sample_pages_produce_expected_records(spark, data_dirs):
    rows = read(spark, data_dirs["small"], "pages").collect()
    result_df = archived_pages(spark, data_dirs["small"])
    assert summary(result_df) == sort_rows_null_safe(build_expected_records(rows))
    assert result_df.filter("n_segments > 1").count() > 0


@pytest.mark.parametrize(
    ("framing", "min_bytes"), [(SizeLimits(), 0), (SizeLimits(61, 7, 61_000), 1)]
)
def test_edge_case_pages_round_trip_losslessly(spark, tmp_path, framing, min_bytes):
    write_archives(
        make_pages_df(spark, EDGE_CASE_PAGES), f"{tmp_path}/warc", min_bytes, framing
    )
    records_df = read_archives(spark, f"{tmp_path}/warc")
    assert summary(resolve_revisits(records_df)) == sort_rows_null_safe(
        build_expected_records(EDGE_CASE_PAGES, min_bytes)
    )
    metadata_df = list_archives(spark, f"{tmp_path}/warc")
    assert sort_rows_null_safe(metadata_df.collect()) == sort_rows_null_safe(
        records_df.drop("payload").collect()
    )
    payloads = {row[0]: (row[2] or "").encode() for row in EDGE_CASE_PAGES}
    for row in records_df.collect():
        assert row.problem is None
        assert row.record_type == "revisit" or row.payload == payloads[row.page_id]
    file_contents = [
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("warc/part*.warc.gz")
    ]
    assert file_contents
    assert all(
        content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        for content in file_contents
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    payload = generate_text(1, 40).encode()
    block = CHUNKED_HTTP_HEADER + encode_chunked(payload, 16)
    complete, missing_middle, missing_first, missing_last = (
        list(segments(name, block)) for name in "abcd"
    )
    wrong_digest_headers = {
        "WARC-Target-URI": "h",
        "WARC-Payload-Digest": "sha1:" + "A" * 32,
    }
    members = [
        *complete,
        complete[3],
        *missing_middle[:2],
        *missing_middle[3:],
        *missing_first[1:],
        *missing_last[:-1],
        *segments("e", block, total=999),
        *segments("f", block),
        list(segments("f", block.upper()))[5],
        *segments("g", block[:-20]),
        gzip_record(wrong_digest_headers, b"text"),
        gzip_record({"WARC-Type": "revisit", "WARC-Target-URI": "\r\n i"}, b""),
    ][::-1]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(members[::2]))
    truncated_record = (
        b"WARC/1.0\r\nWARC-Target-URI: <j>\r\nContent-Length: 99999999999\r\n\r\nabc"
    )
    (tmp_path / "two.warc").write_bytes(
        gzip.decompress(b"".join(members[1::2])) + truncated_record
    )
    (tmp_path / "three.warc.gz").write_bytes(b"\x1f\x8b no gzip at all")
    records_df = read_archives(spark, str(tmp_path))
    metadata_df = list_archives(spark, str(tmp_path))
    assert metadata_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert sort_rows_null_safe(metadata_df.collect()) == sort_rows_null_safe(
        records_df.drop("payload").collect()
    )
    assert records_df.dropna(subset="payload").select(
        "payload", "n_segments"
    ).collect() == [(payload, len(complete))]
    assert sort_rows_null_safe(
        resolve_revisits(records_df).select("url", "problem").collect()
    ) == [
        ("a", None),
        ("b", "missing_segment"),
        ("c", "missing_segment"),
        ("d", "missing_segment"),
        ("e", "wrong_length"),
        ("f", "conflicting_segments"),
        ("g", "bad_chunks"),
        ("h", "wrong_digest"),
        ("i", "missing_original"),
        ("j", "truncated"),
        (None, "truncated"),
    ]


def test_corrupt_byte_in_gzip_member_does_not_affect_other_records():
    blocks = [generate_text(n, 60).encode() for n in range(3)]
    first, middle, last = (gzip_record({}, block) for block in blocks)
    for offset in range(len(middle)):
        corrupted = (
            middle[:offset] + bytes([middle[offset] ^ 0xFF]) + middle[offset + 1 :]
        )
        records = list(parse_records(first + corrupted + last))
        assert [records[0].block, records[-1].block] == blocks[::2]
        assert records[1].block == blocks[1] or not records[-2].is_whole


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parser_recovers_after_invalid_data_and_wrong_content_length(pack):
    valid_record = gzip.decompress(gzip_record({}, b"text"))
    parts = [
        valid_record,
        b"junk\r\nmore junk\r\n",
        valid_record,
        valid_record.replace(b": 4", b": 4000"),
        valid_record,
    ]
    records = parse_records(b"".join(map(pack, parts)))
    assert [record.is_whole for record in records] == [True, False, True, False, True]


@pytest.mark.parametrize("member_bytes", [1000, 1 << 16, 1 << 30])
def test_parses_records_not_aligned_with_gzip_members(member_bytes):
    blocks = [generate_text(n, 9**n).encode() for n in range(6)] + [b"a" * 3_000_000]
    uncompressed = gzip.decompress(b"".join(gzip_record({}, block) for block in blocks))
    chunks = (
        uncompressed[offset : offset + member_bytes]
        for offset in range(0, len(uncompressed), member_bytes)
    )
    archive = b"".join(gzip.compress(chunk) + b"\0\0" for chunk in chunks)
    assert [record.block for record in parse_records(archive)] == blocks


def test_reads_records_from_third_party_writers(spark, tmp_path):
    body = encode_chunked(b"some text", 4)
    headers = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": f"sha1:{payload_digest(body)}",
        "Page-ID": 1 << 63,
    }
    (tmp_path / "other.warc.gz").write_bytes(
        gzip_record(headers, CHUNKED_HTTP_HEADER + body)
    )
    records_df = read_archives(spark, str(tmp_path)).select(
        "page_id", "payload", "problem"
    )
    assert records_df.collect() == [(None, b"some text", None)]


@pytest.mark.parametrize("words", [5, 500])
def test_files_reach_target_size_regardless_of_page_size(spark, tmp_path, words):
    rows = [(n, f"http://a.example/{n}", generate_text(n, words)) for n in range(1500)]
    write_archives(
        make_pages_df(spark, rows).coalesce(1),
        f"{tmp_path}/w",
        0,
        SizeLimits(file_bytes=100_000),
    )
    sizes = sorted(path.stat().st_size for path in tmp_path.glob("w/part*.warc.gz"))
    assert len(sizes) > 2
    assert all(100_000 <= size < 125_000 for size in sizes[1:])


def test_empty_input(spark, tmp_path):
    write_archives(make_pages_df(spark, []), f"{tmp_path}/warc")
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/warc")).collect() == []
    assert resolve_revisits(list_archives(spark, f"{tmp_path}/warc")).collect() == []
