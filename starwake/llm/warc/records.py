"""Serialize and parse plain or gzip-compressed WARC records. Headers are parsed before the content block is read."""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

Headers = dict[str, str]

_END_OF_RECORD = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 20
_READ_SIZE = 1 << 16
_HEADER_READ_SIZE = 1 << 10

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# A gzip header through the "sl" (skip lengths) extra field, where crawlers store the compressed and uncompressed sizes.
_MEMBER_HEADER = struct.Struct("<4s6s6sII")
_DEFLATE_WITH_EXTRA = _GZIP_MAGIC + b"\x08\x04"
_ZERO_MTIME_UNKNOWN_OS = b"\x00\x00\x00\x00\x00\xff"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_MEMBER_TRAILER = struct.Struct("<II")


class MalformedArchive(ValueError):
    """Raised when a file is not a WARC file, or is corrupt or truncated."""


def serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize one record. Null headers are omitted, and line breaks in values are percent-encoded."""
    fields = {name: value for name, value in headers.items() if value is not None} | {
        "Content-Length": str(len(block))
    }
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + _END_OF_RECORD


def compress_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into its own gzip member, storing its length in the header so that readers can skip it."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS)
    member_size = _MEMBER_HEADER.size + len(body) + _MEMBER_TRAILER.size
    header = _MEMBER_HEADER.pack(
        _DEFLATE_WITH_EXTRA,
        _ZERO_MTIME_UNKNOWN_OS,
        _SKIP_LENGTHS,
        member_size,
        len(record),
    )
    return header + body + _MEMBER_TRAILER.pack(zlib.crc32(record), len(record))


def read_records(
    file: BinaryIO, predicate: Callable[[Headers], bool], include_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield the headers (with lowercase names) and content block of each record that matches ``predicate``.

    Other blocks are skipped by seeking, in a plain file or a gzip member that declares its length. Otherwise they are
    decompressed in chunks and discarded.
    """
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(0)
    while file.tell() < file_size:
        member = _GzipMemberReader(file, file_size) if is_compressed else None
        stream = io.BufferedReader(member, _HEADER_READ_SIZE) if member else file
        while (headers := _read_headers(stream)) is not None:
            length = _parse_content_length(headers)
            end = stream.tell() + length
            is_match = predicate(headers)
            block = _read_up_to(stream, length) if is_match and include_blocks else None
            if (
                stream.seek(end if member else min(end, file_size)) < end
                or block is not None
                and len(block) < length
            ):
                raise MalformedArchive("a record is shorter than its Content-Length")
            if is_match:
                yield headers, block


def _read_headers(stream: BinaryIO) -> Headers | None:
    """Return the next record's headers, or None at EOF. Joins repeated fields with commas, folded lines with spaces."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        continue
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchive(f"expected a record, found {line[:20]!r}")
    headers: Headers = {}
    name = None
    while (text := stream.readline().decode(errors="replace")) not in ("\r\n", "\n"):
        if text.startswith((" ", "\t")) and name:
            headers[name] += f" {text.strip()}"
            continue
        name, colon, value = text.partition(":")
        if not colon:
            raise MalformedArchive("a record's header is damaged or cut off")
        name = name.strip().lower()
        value = value.strip(" \t\r\n")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _parse_content_length(headers: Headers) -> int:
    raw_length = headers.get("content-length", "")
    if not (raw_length.isascii() and raw_length.isdigit() and len(raw_length) <= 18):
        raise MalformedArchive("a record has no valid Content-Length")
    return int(raw_length)


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _MAX_LINE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the current file position, leaving the file at the next member when exhausted."""

    def __init__(self, file: BinaryIO, file_size: int):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._position = 0
        self._finished = False
        start = file.tell()
        self._input = file.read(_MEMBER_HEADER.size)
        prefix, _, extra, member_size, content_size = _MEMBER_HEADER.unpack(
            self._input.ljust(_MEMBER_HEADER.size)
        )
        has_skip_lengths = (prefix, extra) == (
            _DEFLATE_WITH_EXTRA,
            _SKIP_LENGTHS,
        ) and len(self._input) < member_size <= file_size - start
        self._next_member = start + member_size
        self._last_block_end = (
            content_size - len(_END_OF_RECORD) if has_skip_lengths else None
        )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, position: int, whence: int = io.SEEK_SET) -> int:
        """Seek forward to an absolute position, stopping at the end of the member."""
        if position == self._last_block_end:
            self._file.seek(self._next_member)
            self._position, self._finished = position, True
        while self._position < position and self._inflate(
            min(position - self._position, _READ_SIZE)
        ):
            continue
        return self._position

    def readinto(self, buffer) -> int:
        content = self._inflate(len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def _inflate(self, max_bytes: int) -> bytes:
        content = b""
        while not content and not self._finished:
            compressed = self._input or self._file.read(
                min(max(max_bytes, _HEADER_READ_SIZE), _READ_SIZE)
            )
            try:
                content = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise MalformedArchive(f"a gzip member is damaged: {error}") from error
            self._input, self._finished = (
                self._inflater.unconsumed_tail,
                self._inflater.eof,
            )
            if self._finished:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise MalformedArchive("a gzip member is cut off")
        self._position += len(content)
        return content
