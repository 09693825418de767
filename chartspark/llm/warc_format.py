"""Encode and parse WARC records (ISO 28500), with recovery from corrupt records."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START_MARKER = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_HEADER_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)")
_INVALID_HEADER_LINE = re.compile(rb"\r\n[^ \t:\r\n][^:\r\n]*\r\n")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_HTTP_HEAD = re.compile(rb".*?\r?\n\r?\n", re.DOTALL)
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_HEADERS = {"warc-block-digest", "warc-payload-digest"}
_BUFFER_BYTES = 1 << 22
_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A WARC record with lowercase header names. `http_head` is empty for non-HTTP blocks."""

    headers: dict[str, str]
    http_head: bytes
    payload: bytes


class Span(NamedTuple):
    """A byte range with either its parsed `record` or the reason it was skipped (`damage`)."""

    offset: int
    length: int
    record: Record | None = None
    damage: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def encode_record(
    headers: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record, as a separate gzip member if `compress` is set. Omit null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return zlib.compress(record, wbits=_GZIP_WBITS) if compress else record


class _GzipMember:
    """A file-like view of a gzip member's content, up to the first decompression error.

    Small members are cached in memory. For large members, only decompressor checkpoints are
    stored, and each read decompresses again from the nearest preceding checkpoint.
    """

    def __init__(self, read: Callable[[int, int], bytes], offset: int) -> None:
        self._read = read
        self._size = 0
        self._held = b""
        self.damage = None
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        end = offset
        self._bookmarks = [(0, offset, None)]
        while not decompressor.eof and not self.damage:
            if self._size - self._bookmarks[-1][0] > _BUFFER_BYTES:
                self._bookmarks.append((self._size, end, decompressor.copy()))
            chunk = read(end, _CHUNK_BYTES)
            try:
                content = decompressor.decompress(chunk)
                self.damage = None if chunk else "truncated gzip member"
            except zlib.error:
                content, self.damage = self._up_to_flaw(end), "corrupt gzip member"
            self._size = self._size + len(content)
            end = end + len(chunk)
            self._held = self._held + content if self.is_small else b""
        self.end = end - len(decompressor.unused_data)

    @property
    def is_small(self) -> bool:
        return self._size <= _BUFFER_BYTES

    def size(self) -> int:
        return self._size

    def read_at(self, length: int, offset: int) -> bytes:
        stop = min(offset + length, self._size)
        return (
            self._held[offset:stop] if self.is_small else self.inflate(offset, stop)[0]
        )

    def inflate(self, start: int, stop: int) -> tuple[bytes, int]:
        """Return a range of decompressed bytes and the compressed file offset reached."""
        position, file_offset, decompressor = self._resume(start)
        parts = []
        while position < stop:
            chunk = self._read(file_offset, _CHUNK_BYTES)
            content = decompressor.decompress(chunk, stop - position)
            parts.append(content[max(start - position, 0) :])
            position = position + len(content)
            file_offset = file_offset + len(chunk) - len(decompressor.unconsumed_tail)
        return b"".join(parts), file_offset

    def _resume(self, position: int) -> tuple:
        checkpoint_index = (
            bisect_right(self._bookmarks, position, key=itemgetter(0)) - 1
        )
        position, file_offset, decompressor = self._bookmarks[checkpoint_index]
        return (
            position,
            file_offset,
            decompressor.copy() if decompressor else zlib.decompressobj(_GZIP_WBITS),
        )

    def _up_to_flaw(self, chunk_offset: int) -> bytes:
        """Decompress a failed chunk byte by byte, and cap later reads at the error offset."""
        read, (_, file_offset, decompressor), parts = (
            self._read,
            self._resume(self._size),
            [],
        )
        decompressor.decompress(read(file_offset, chunk_offset - file_offset))
        with suppress(zlib.error):
            for error_offset in range(chunk_offset, chunk_offset + _CHUNK_BYTES):
                parts.append(decompressor.decompress(read(error_offset, 1)))
        self._read = lambda offset, length: read(
            offset, min(length, error_offset - offset)
        )
        return b"".join(parts)


class TolerantWarcReader:
    """Streams a plain, gzipped or mixed WARC file, one buffer and one record at a time."""

    def __init__(
        self, file: pa.NativeFile | _GzipMember, max_record_bytes: int
    ) -> None:
        self._file = file
        self._size = file.size()
        self._max_bytes = max_record_bytes
        self._buffer, self._buffer_at = b"", 0

    def __iter__(self) -> Iterator[Span]:
        return self.between(0, self._size)

    def between(self, offset: int, end: int) -> Iterator[Span]:
        """Yield spans for the records that start in this range and for the remaining gaps.

        Each gap reports its first validation error.
        """
        gap, end = None, min(end, self._size)
        while offset < end:
            try:
                spans, length, trailing_error = self._spans_at(offset)
            except _CorruptRecordError as error:
                gap = gap or Span(offset, 0, damage=str(error))
                offset = self._next_start(offset + 1, end)
                continue
            if gap:
                yield gap._replace(length=offset - gap.offset)
            yield from (span._replace(offset=offset, length=length) for span in spans)
            offset += length
            gap = Span(offset, 0, damage=trailing_error) if trailing_error else None
        if gap:
            yield gap._replace(length=max(end - gap.offset, 0))

    def following(self, offset: int, end: int) -> int | None:
        """Return the offset of the next record after this range, or None if the range has none."""
        record_ends = (
            span.offset + span.length
            for span in self.between(offset, end)
            if span.record
        )
        if (last_end := max(record_ends, default=None)) is None:
            return None
        remaining_spans = self.between(max(last_end, end), self._size)
        return next(
            (span.offset for span in remaining_spans if span.record), self._size
        )

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if offset >= end:
            return b""
        if offset < self._buffer_at or end > self._buffer_at + len(self._buffer):
            self._buffer = self._file.read_at(max(length, _BUFFER_BYTES), offset)
            self._buffer_at = offset
        return self._buffer[offset - self._buffer_at : end - self._buffer_at]

    def _next_start(self, offset: int, end: int) -> int:
        for start in range(offset, end, _CHUNK_BYTES):
            if marker := _RECORD_START_MARKER.search(
                self._read(start, _CHUNK_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return start + marker.start()
        return end

    def _spans_at(self, offset: int) -> tuple[Iterable[Span], int, str | None]:
        """Return the spans at `offset`, the bytes consumed and any error that ended the read."""
        if (
            isinstance(self._file, _GzipMember)
            or self._read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC
        ):
            return [span := self._record_at(offset)], span.length, None
        member = _GzipMember(self._read, offset)
        member_spans = TolerantWarcReader(member, self._max_bytes)
        member_spans = list(member_spans) if member.is_small else member_spans
        if not member.damage:
            if not any(span.record for span in member_spans):
                raise _CorruptRecordError(
                    next((span.damage for span in member_spans), "empty gzip member")
                )
            return member_spans, member.end - offset, None

        def reject_unverified(span: Span) -> Span:
            lacks_digest = span.record and _DIGEST_HEADERS.isdisjoint(
                span.record.headers
            )
            return (
                span._replace(record=None, damage=member.damage)
                if lacks_digest
                else span
            )

        verified_end = max(
            (
                s.offset + s.length
                for s in map(reject_unverified, member_spans)
                if s.record
            ),
            default=0,
        )
        # Reject a member's only record: the corruption may be in headers that no digest covers.
        if not verified_end or not any(
            span.record for span in islice(member_spans, 1, None)
        ):
            raise _CorruptRecordError(member.damage)
        recovered_spans = (
            reject_unverified(span)
            for span in member_spans
            if span.offset < verified_end
        )
        return (
            recovered_spans,
            member.inflate(verified_end - 1, verified_end - 1)[1] - offset,
            member.damage,
        )

    def _record_at(self, offset: int) -> Span:
        headers, block_start = self._headers_at(offset)
        if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
            raise _CorruptRecordError("malformed header")
        length = int(headers["content-length"])
        if block_start + length + len(_BLANK_LINE) > self._size:
            raise _CorruptRecordError("truncated record")
        if self._read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError("wrong content length")
        if length > self._max_bytes:
            raise _CorruptRecordError("over the size limit")

        block = self._read(block_start, length)
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        head = _HTTP_HEAD.match(block) if is_http else None
        record = Record(
            headers, head[0] if head else b"", block[head.end() :] if head else block
        )
        has_full_payload = (
            headers["warc-type"] != "revisit" and "warc-truncated" not in headers
        )
        if "warc-block-digest" in headers:
            _check_digest(headers["warc-block-digest"], block)
        elif has_full_payload and "warc-payload-digest" in headers:
            _check_digest(headers["warc-payload-digest"], record.payload)
        return Span(offset, block_start + length + len(_BLANK_LINE) - offset, record)

    def _headers_at(self, offset: int) -> tuple[dict[str, str], int]:
        head = self._read(offset, _CHUNK_BYTES)
        if not (version := _VERSION_LINE.match(head)):
            raise _CorruptRecordError("no version line")
        while (end := head.find(_BLANK_LINE)) < 0:
            if offset + len(head) >= self._size or _INVALID_HEADER_LINE.search(head):
                raise _CorruptRecordError("truncated record")
            if len(head) > self._max_bytes:
                raise _CorruptRecordError("over the size limit")
            head = self._read(offset, 4 * len(head))
        lines = _HEADER_CONTINUATION.sub(
            " ", head[version.end() : end].decode(errors="replace")
        ).split("\r\n")
        fields = [_HEADER_FIELD.fullmatch(line) for line in lines]
        names = [field[1].lower() for field in fields if field]
        # A truncated header runs into the next record's header, producing a duplicate field.
        if not all(fields) or any(names.count(name) != 1 for name in _REQUIRED_HEADERS):
            raise _CorruptRecordError("malformed header")
        values = (field[2].strip(" \t") for field in fields)
        return dict(zip(names, values)), offset + end + len(_BLANK_LINE)


def _check_digest(labelled_digest: str, data: bytes) -> None:
    """Verify a Base32 or hex digest. Skip verification if the algorithm is unsupported."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, data).digest()
        encodings = (
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        )
        if expected.rstrip("=") not in encodings:
            raise _CorruptRecordError("digest mismatch")
