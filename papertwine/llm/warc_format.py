"""Encode and parse WARC records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Generator, Iterator
from contextlib import suppress
from typing import NamedTuple

CRLF = b"\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_MEMBER_START = re.compile(_GZIP_MAGIC + rb"\x08")
_RECORD_START = re.compile(rb"(?m)^WARC/[0-9.]+\r\n")
_PADDING = re.compile(rb"\x00*")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_NUMBER = re.compile(r"[0-9]{1,18}")
_READ_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 16
_PACKED_BYTES = 1 << 14


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its possibly truncated block."""

    fields: dict[str, str]
    block: bytes
    is_whole: bool


class CorruptRecordError(ValueError):
    """Raised when a record fails validation. The message is the ``problem`` code."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the conventional WARC encoding."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def number(value: str | None) -> int | None:
    """Parse an unsigned decimal header value, or return ``None`` if it is missing or invalid."""
    return int(value) if value and _NUMBER.fullmatch(value) else None


def gzip_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, omitting header fields that are ``None``."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        header.encode() + block + CRLF + CRLF, zlib.Z_BEST_SPEED, _GZIP_WBITS
    )


def parse_records(archive: bytes) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped archive.

    An unreadable byte range yields one record with ``is_whole=False``; parsing resumes after it.
    """
    start = 0
    while start is not None:
        corrupt_offset = yield from _parse_until_corrupt(archive, start)
        start = (
            None
            if corrupt_offset is None
            else _find_next_record(archive, corrupt_offset + 1)
        )


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def http_body(message: bytes) -> bytes:
    """Return the raw body of an HTTP message, with any transfer encoding intact."""
    return _HEADER_END.split(message, maxsplit=1)[-1]


def http_payload(message: bytes) -> bytes:
    """Return the HTTP body with chunked encoding, chunk extensions and trailers removed."""
    header_end = _HEADER_END.search(message)
    if not header_end:
        raise CorruptRecordError("bad_http")
    pos = header_end.end()
    if not _IS_CHUNKED.search(message, 0, header_end.start()):
        return message[pos:]
    chunks = []
    while chunk_header := _CHUNK_SIZE.match(message, pos):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        pos = chunk_header.end() + size + len(CRLF)
        if message[pos - len(CRLF) : pos] != CRLF:
            break
        chunks.append(message[chunk_header.end() : pos - len(CRLF)])
    raise CorruptRecordError("bad_chunks")


class _GzipMemberStream(io.RawIOBase):
    """A decompressed stream over gzip members. ``start`` is the current member's offset."""

    def __init__(self, archive: bytes, start: int):
        self._archive = memoryview(archive)
        self._at = start
        self.start = start
        self._member = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data:
            if self._member.eof:
                self._at = _PADDING.match(self._archive, self._at).end()
                if self._at == len(self._archive):
                    return 0
                self._member, self.start = zlib.decompressobj(_GZIP_WBITS), self._at
            decompressor = self._member
            compressed = self._archive[self._at : self._at + _PACKED_BYTES]
            data = decompressor.decompress(compressed, len(buffer))
            self._at += len(compressed) - len(
                decompressor.unused_data or decompressor.unconsumed_tail
            )
            if not (data or compressed or decompressor.eof):
                raise EOFError
        buffer[: len(data)] = data
        return len(data)


def _parse_until_corrupt(
    archive: bytes, start: int
) -> Generator[WarcRecord, None, int | None]:
    """Yield records from ``start`` and return the offset of the first corrupt one, if any."""
    gzip_stream = (
        _GzipMemberStream(archive, start) if archive.startswith(_GZIP_MAGIC) else None
    )
    stream = (
        io.BufferedReader(gzip_stream, _BUFFER_BYTES)
        if gzip_stream
        else io.BytesIO(archive)
    )
    if not gzip_stream:
        stream.seek(start)
    fields, record_offset = {}, None
    try:
        for line in iter(stream.readline, b""):
            if not line.strip():
                continue
            record_offset = (
                gzip_stream.start if gzip_stream else stream.tell() - len(line)
            )
            if not line.startswith(b"WARC/"):
                raise EOFError
            name = ""
            while header_line := stream.readline().decode(errors="replace").rstrip():
                if header_line[0] in " \t":
                    fields[name] = (
                        f"{fields.get(name, '')} {header_line.lstrip()}".lstrip()
                    )
                else:
                    name, _, value = header_line.partition(":")
                    fields[name := name.lower()] = value.lstrip()
            yield WarcRecord(
                fields, _read_block(stream, number(fields.get("content-length"))), True
            )
            fields, record_offset = {}, None
    except (EOFError, zlib.error):
        yield WarcRecord(fields, b"", False)
        return gzip_stream.start if record_offset is None else record_offset
    return None


def _find_next_record(archive: bytes, start: int) -> int | None:
    """Return the offset of the first plain or gzipped record at or after ``start``, if any."""
    if not archive.startswith(_GZIP_MAGIC):
        match = _RECORD_START.search(archive, start)
        return match and match.start()
    for match in _MEMBER_START.finditer(archive, start):
        compressed = archive[match.start() : match.start() + _PACKED_BYTES]
        with suppress(zlib.error):
            if zlib.decompressobj(_GZIP_WBITS).decompress(compressed, 5) == b"WARC/":
                return match.start()
    return None


def _read_block(stream: io.BufferedIOBase, length: int | None) -> bytes:
    """Read a block in chunks, so a corrupt length cannot allocate more than the archive holds."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length != 0:
        raise EOFError
    return b"".join(chunks)
