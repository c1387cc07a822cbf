"""Write web pages to WARC archives and read archives back, including segmented records.

An oversized record is split into a first segment and ``continuation`` records, which may span
files. The reader shuffles only these segments: it groups them by origin ID, sorts them by segment
number, validates the total length, and then decodes the HTTP chunks.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, groupby, repeat
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from papertwine.llm import warc_format
from papertwine.llm.corpus import digest
from papertwine.llm.texts import arrow_schema, to_record_batch
from papertwine.llm.warc_format import (
    CorruptRecordError,
    WarcRecord,
    number,
    payload_digest,
)
from papertwine.operators.skew import lookup_join
from papertwine.runtime import (
    broadcast_if_small,
    resolve_hadoop_path,
    materialize,
    spread,
)

RECORDS_SCHEMA = (
    "record_id STRING, record_type STRING, page_id BIGINT, url STRING, refers_to STRING,"
    " file STRING, n_segments INT, payload BINARY, payload_bytes BIGINT, payload_digest STRING,"
    " problem STRING"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_SEGMENT_BYTES = 8 << 20

_SEGMENTS_SCHEMA = (
    "record_id STRING, record_type STRING, page_id BIGINT, url STRING, refers_to STRING,"
    " file STRING, origin STRING, number BIGINT, total_length BIGINT, is_http BOOLEAN,"
    " digest STRING, is_whole BOOLEAN, block BINARY"
)
_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f\s<>]")
_PAGE_ID_PATTERN = re.compile(r"-?[0-9]{1,19}")
_BATCH_ROWS = 256
# Whole records are buffered into runs, flushed at file_bytes / _RUNS_PER_FILE or _MAX_RUN_BYTES,
# whichever is smaller.
_RUNS_PER_FILE, _MAX_RUN_BYTES = 16, 256 << 10
_MAX_CONCURRENT_RENAMES = 32


@dataclass(frozen=True)
class SizeLimits:
    """Maximum record block size, maximum HTTP chunk size and target file size, in bytes."""

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    file_bytes: int = 64 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    limits: SizeLimits = SizeLimits(),
    captured_at: datetime | None = None,
) -> None:
    """Write ``page_id, url, html`` to ``.warc.gz`` files in ``output_dir``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID becomes the ``response`` and the others become ``revisit`` records. Null IDs sort first, ties
    are broken by URL, and duplicate rows produce duplicate records. Null HTML is written as empty,
    a null URL as ``about:blank``, and whitespace in URLs is percent-encoded. Other columns are
    ignored, and empty input produces no records. Each page must fit in task memory. Except for each
    task's last file, files are about ``limits.file_bytes`` long, regardless of record size.
    """
    if not 0 < limits.segment_bytes <= MAX_SEGMENT_BYTES:
        raise ValueError(f"segment_bytes must be from 1 to {MAX_SEGMENT_BYTES}")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        struct(col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
        digest(col("html")).alias("content"),
    )
    originals = materialize(
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("content", xxhash64("original").alias("original"))
    )

    def encode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            member
            for row in _rows(batches)
            for member in _encode_page(*row, warc_date, limits)
        )
        return (
            to_record_batch([[run[:-1]]], schema) for run in _runs(members, run_bytes)
        )

    # A gzip member under 16 MB ends in a zero byte. Emitting that byte as the line separator lets
    # Spark's built-in text writer commit the files exactly once on any file system.
    schema = arrow_schema("members BINARY")
    run_bytes = max(min(limits.file_bytes // _RUNS_PER_FILE, _MAX_RUN_BYTES), 1)
    (
        payloads.join(broadcast_if_small(originals), "content", "left")
        .select("page.*", "payload", "content", xxhash64("page"), "original")
        .mapInArrow(encode_pages, "members BINARY")
        .select(col("members").cast("string"))
        .write.option("maxRecordsPerFile", max(limits.file_bytes // run_bytes, 1))
        .text(output_dir, compression="none", lineSep="\0")
    )
    _add_archive_suffix(pages.sparkSession, output_dir)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into one ``RECORDS_SCHEMA`` row per logical record.

    Corrupt records are kept, with a null payload and ``problem`` set to one of ``truncated``
    (also used for an unreadable byte range, after which parsing resumes), ``missing_segment``,
    ``conflicting_segments``, ``wrong_length``, ``bad_http``, ``bad_chunks`` or ``wrong_digest``.
    Digests of the chunk-encoded body are also accepted, since some crawlers write them. Duplicate
    segments count once. Revisit records have no payload; see :func:`resolve_revisits`. Each task
    loads one compressed file into memory at a time, which Spark limits to 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    record_schema = arrow_schema(RECORDS_SCHEMA)
    segment_schema = arrow_schema(_SEGMENTS_SCHEMA)

    def decode_unsegmented(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            _decode_record(seg, [seg])
            for seg in _parse_segments(batches)
            if seg.origin is None
        )
        return _to_record_batches(records, record_schema)

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (seg for seg in _parse_segments(batches) if seg.origin is not None),
            segment_schema,
        )

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            map(_Segment._make, _rows(batches)), key=lambda seg: seg.origin
        )
        return _to_record_batches(
            (row for _, group in groups for row in _reassemble_records(group)),
            record_schema,
        )

    # Scanning twice is cheaper than shuffling or persisting the unsegmented payloads.
    segments = spread(files.mapInArrow(extract_segments, _SEGMENTS_SCHEMA), "origin")
    reassembled = segments.sortWithinPartitions("origin", "number").mapInArrow(
        reassemble, RECORDS_SCHEMA
    )
    return files.mapInArrow(decode_unsegmented, RECORDS_SCHEMA).unionByName(reassembled)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the rows of :func:`read_archives` without payloads, parsing each file only once.

    Every payload is still decoded and validated: unsegmented payloads during the scan, so that only
    the result is shuffled, and segmented payloads after reassembly.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    segment_ddl = f"{_SEGMENTS_SCHEMA}, payload_bytes BIGINT, payload_digest STRING, problem STRING"
    record_schema = arrow_schema(RECORDS_SCHEMA)
    segment_schema = arrow_schema(segment_ddl)
    num_fields = len(_Segment._fields)

    def validate_unsegmented(seg: _Segment) -> tuple:
        if seg.origin is not None:
            return *seg, None, None, None
        return *seg._replace(block=b""), *_decode_record(seg, [seg])[-3:]

    def build_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        pairs = ((_Segment._make(row[:num_fields]), row[num_fields:]) for row in rows)
        for origin, group in groupby(pairs, key=lambda pair: pair[0].origin):
            if origin is None:
                yield from ((*seg[:6], 1, None, *result) for seg, result in group)
            else:
                yield from _reassemble_records(seg for seg, _ in group)

    segments = files.mapInArrow(
        lambda batches: _to_record_batches(
            map(validate_unsegmented, _parse_segments(batches)), segment_schema
        ),
        segment_ddl,
    )
    sorted_segments = spread(segments, coalesce("origin", "file")).sortWithinPartitions(
        "origin", "number"
    )
    records = sorted_segments.mapInArrow(
        lambda batches: _to_record_batches(
            build_records(_rows(batches)), record_schema
        ),
        RECORDS_SCHEMA,
    )
    return records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and join each revisit record to its original response.

    A revisit reports the original's payload size and digest, and ``refers_to`` becomes the
    original's ``page_id``. If no valid response matches the revisit's reference and digest, its
    ``problem`` is ``missing_original``.
    """
    records = materialize(records.drop("payload"))
    responses = (
        records.filter("record_type = 'response' AND problem IS NULL")
        .groupBy(col("record_id").alias("refers_to"), "payload_digest")
        .agg(
            F.max("page_id").alias("original"),
            F.max("payload_bytes").alias("original_bytes"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    missing_original = when(isnull("original_bytes"), "missing_original")
    revisits = lookup_join(
        records.filter(is_revisit), responses, ["refers_to", "payload_digest"], "left"
    )
    revisits = revisits.withColumns(
        {
            "refers_to": col("original"),
            "payload_bytes": col("original_bytes"),
            "problem": coalesce("problem", missing_original),
        }
    )
    non_revisits = records.filter(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.unionByName(revisits.select(records.columns))


class _Segment(NamedTuple):
    """A physical WARC record. ``origin`` is set only if it is part of a segmented record."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    refers_to: str | None
    file: str
    origin: str | None
    number: int | None
    total_length: int | None
    is_http: bool
    digest: str | None
    is_whole: bool
    block: bytes

    @classmethod
    def of(cls, record: WarcRecord, file: str) -> _Segment:
        get_header = record.fields.get
        segment_number = number(get_header("warc-segment-number"))
        page_id = get_header("page-id", "")
        algorithm, _, declared_digest = get_header("warc-payload-digest", "").partition(
            ":"
        )
        origin = get_header("warc-segment-origin-id", get_header("warc-record-id"))
        is_valid_id = (
            _PAGE_ID_PATTERN.fullmatch(page_id) and -(1 << 63) <= int(page_id) < 1 << 63
        )
        return cls(
            record_id=get_header("warc-record-id"),
            record_type=get_header("warc-type"),
            page_id=int(page_id) if is_valid_id else None,
            url=get_header("warc-target-uri", "").strip("<>") or None,
            refers_to=get_header("warc-refers-to"),
            file=file,
            origin=None if segment_number is None else origin,
            number=segment_number,
            total_length=number(get_header("warc-segment-total-length")),
            is_http=get_header("content-type", "").startswith("application/http"),
            digest=(
                declared_digest.upper()
                if algorithm.lower() == "sha1" and len(declared_digest) == 32
                else None
            ),
            is_whole=record.is_whole,
            block=record.block,
        )


def _encode_page(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content_hash: bytes,
    page_key: int,
    original_key: int | None,
    warc_date: str,
    limits: SizeLimits,
) -> Iterator[bytes]:
    """Encode a page as gzip members, one per physical record.

    ``page_key`` and ``original_key`` distinguish pages with the same ``content_hash``.
    """

    def make_record_id(key: int, segment_number: int = 1) -> str:
        id_bytes = hashlib.blake2b(
            content_hash + b"%d/%d" % (key, segment_number), digest_size=16
        ).digest()
        return f"<urn:uuid:{uuid.UUID(bytes=id_bytes, version=4)}>"

    target_uri = _UNSAFE_URL_CHARS.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )
    common_headers = {
        "WARC-Record-ID": make_record_id(page_key),
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri,
    }
    response_headers = {
        "WARC-Type": "response",
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original_key not in (None, page_key):
        revisit_headers = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_key),
        }
        yield warc_format.gzip_record(
            response_headers | {"WARC-Type": "revisit"} | revisit_headers,
            _HTTP_RESPONSE_HEADER,
        )
        return
    block = _HTTP_RESPONSE_HEADER + warc_format.encode_chunked(
        payload, limits.chunk_bytes
    )
    offsets = range(0, len(block), limits.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        headers = response_headers
        if segment_number > 1:
            headers = {"WARC-Type": "continuation", **common_headers} | {
                "WARC-Record-ID": make_record_id(page_key, segment_number),
                "WARC-Segment-Origin-ID": common_headers["WARC-Record-ID"],
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        headers["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield warc_format.gzip_record(
            headers, block[offset : offset + limits.segment_bytes]
        )


def _runs(members: Iterable[bytes], min_bytes: int) -> Iterator[bytes]:
    buffer = bytearray()
    for member in members:
        buffer += member
        if len(buffer) >= min_bytes:
            yield bytes(buffer)
            buffer.clear()
    if buffer:
        yield bytes(buffer)


def _add_archive_suffix(spark: SparkSession, output_dir: str) -> None:
    """Rename part files to ``.warc.gz``, since Spark's text writer has no extension option."""
    fs, part_glob = resolve_hadoop_path(spark, f"{output_dir}/part-*.txt")

    def rename(source: str) -> None:
        paths = source, f"{source.removesuffix('.txt')}.warc.gz"
        if not fs.rename(*(resolve_hadoop_path(spark, path)[1] for path in paths)):
            raise OSError(f"could not rename {source}")

    part_files = (status.getPath().toString() for status in fs.globStatus(part_glob))
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, part_files))


def _parse_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[_Segment]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for record in warc_format.parse_records(content.as_py()):
                yield _Segment.of(record, path)


def _reassemble_records(segments: Iterator[_Segment]) -> Iterator[tuple]:
    """Reassemble sorted segments into one row per first segment, or one row if there is none."""
    seen, first_segment_counts = {}, Counter()
    for seg in segments:
        seen.setdefault((seg.number, seg.block), seg)
        if seg.number == 1:
            first_segment_counts[seg._replace(block=b"")] += 1
    unique_segments = list(seen.values())
    for first, count in first_segment_counts.items() or [(unique_segments[0], 1)]:
        yield from repeat(_decode_record(first, unique_segments), count)


def _decode_record(first: _Segment, segments: list[_Segment]) -> tuple:
    metadata = (*first[:6], len(segments))
    try:
        block = _concat_segments(segments)
        if first.record_type == "revisit":
            return *metadata, None, None, first.digest, None
        payload = warc_format.http_payload(block) if first.is_http else block
        actual_digest = payload_digest(payload)
        if first.digest not in (None, actual_digest):
            if not first.is_http or first.digest != payload_digest(
                warc_format.http_body(block)
            ):
                raise CorruptRecordError("wrong_digest")
    except CorruptRecordError as exc:
        return *metadata, None, None, None, str(exc)
    return *metadata, payload, len(payload), actual_digest, None


def _concat_segments(segments: list[_Segment]) -> bytes:
    if not all(seg.is_whole for seg in segments):
        raise CorruptRecordError("truncated")
    block = b"".join(seg.block for seg in segments)
    if segments[0].origin is not None:
        numbers = [seg.number for seg in segments]
        if len(set(numbers)) < len(numbers):
            raise CorruptRecordError("conflicting_segments")
        if (
            numbers != list(range(1, len(segments) + 1))
            or segments[-1].total_length is None
        ):
            raise CorruptRecordError("missing_segment")
        if segments[-1].total_length != len(block):
            raise CorruptRecordError("wrong_length")
    return block


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _BATCH_ROWS):
        yield to_record_batch(map(list, zip(*batch_rows, strict=True)), schema)
