"""Parse and serialize individual WARC records (ISO 28500), either uncompressed or as one gzip member each."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

# read(offset, size) returns up to `size` bytes of a file, starting at `offset`.
ReadFn = Callable[[int, int], bytes]

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_FIELD_LINES = re.compile(
    rb"(?:(?:[ \t]|[^:\r\n]++:)[^\r]*+(?:\r(?!\n)[^\r]*+)*+\r\n)*+"
)
_LENGTH_LINE = re.compile(
    rb"\r\n(?i:content-length)[ \t]*:\s*+([0-9]{1,18})[ \t]*(?=\r\n)"
)
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")
_READ_BYTES = 1 << 13


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block. Field names are lowercased on read."""

    fields: Mapping[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block

    def to_bytes(self, compressed: bool) -> bytes:
        lines = [
            f"{name}: {value}"
            for name, value in {
                **self.fields,
                "Content-Length": len(self.block),
            }.items()
        ]
        serialized = (
            "\r\n".join(["WARC/1.1", *lines]).encode()
            + _BLANK_LINE
            + self.block
            + _BLANK_LINE
        )
        return (
            gzip.compress(serialized, compresslevel=4, mtime=0)
            if compressed
            else serialized
        )


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of the payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_field_lines(read: ReadFn, offset: int) -> tuple[bytes, bool]:
    """Return the header field lines starting at ``offset``, however long, and whether a blank line terminates them."""
    data = read(offset, _READ_BYTES)
    while True:
        size = _FIELD_LINES.match(data).end()
        if data.find(_LINE_END, size) >= 0 or not (
            chunk := read(offset + len(data), len(data))
        ):
            return data[:size], data.startswith(_LINE_END, size)
        data += chunk


class _HeaderScanner:
    """Locates the content blocks of uncompressed records. Offsets must be queried in ascending order.

    A header that starts inside another header's fields ends at the same offset, so those fields are scanned only once.
    """

    def __init__(self, read: ReadFn):
        self._read = read
        self._end = -1
        self._length_at = -1
        self._length = 0

    def block(self, offset: int) -> tuple[int, int] | None:
        """Return the block's start and end, or None if no complete header with a Content-Length is at ``offset``."""
        if not _VERSION_LINE.match(self._read(offset, _VERSION_BYTES)):
            return None
        fields_start = offset + _VERSION_BYTES
        if fields_start > self._end:
            lines, is_terminated = _read_field_lines(self._read, fields_start)
            self._end = fields_start + len(lines)
            for length_match in _LENGTH_LINE.finditer(
                _LINE_END + lines if is_terminated else b""
            ):
                self._length_at, self._length = (
                    fields_start + length_match.start(),
                    int(length_match[1]),
                )
        start = self._end + len(_LINE_END)
        return (
            (start, start + self._length) if self._length_at >= fields_start else None
        )

    def successor(self, offset: int) -> int | None:
        block = self.block(offset)
        return (
            block[1] + len(_BLANK_LINE)
            if block and self._read(block[1], len(_BLANK_LINE)) == _BLANK_LINE
            else None
        )


def _inflate(read: ReadFn, offset: int) -> Iterator[tuple[bytes, int]]:
    """Decompress the gzip member at ``offset``, yielding each chunk with the file offset reached so far."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while not decompressor.eof:
        if not (data := read(offset, _READ_BYTES)):
            raise zlib.error("the file ends inside a gzip member")
        chunk = decompressor.decompress(data)
        offset += len(data) - len(decompressor.unused_data)
        yield chunk, offset


def _make_bytes_reader(content: bytes) -> ReadFn:
    return lambda offset, size: content[offset : offset + size]


def _next_gzip_offset(read: ReadFn, offset: int) -> int | None:
    header, size, in_header = bytearray(), 0, True
    try:
        for chunk, end in _inflate(read, offset):
            if in_header:
                header += chunk
                if len(header) >= _VERSION_BYTES and not _VERSION_LINE.match(header):
                    return None
                in_header = (
                    header.find(_BLANK_LINE, max(0, size - len(_BLANK_LINE))) < 0
                )
            size += len(chunk)
    except zlib.error:
        return None
    block = _HeaderScanner(_make_bytes_reader(bytes(header))).block(0)
    return end if block and block[1] + len(_BLANK_LINE) == size else None


def find_record_boundaries(
    read: ReadFn, offsets: Iterable[int], compressed: bool
) -> list[tuple[int, int]]:
    """Return ``(offset, next_offset)`` for each complete record at the ascending ``offsets``. Blocks are not buffered."""
    find_next_offset = (
        partial(_next_gzip_offset, read)
        if compressed
        else _HeaderScanner(read).successor
    )
    return [
        (offset, next_offset)
        for offset in offsets
        if (next_offset := find_next_offset(offset))
    ]


def read_record(read: ReadFn, offset: int, compressed: bool) -> tuple[Record, int]:
    """Return the record at an offset validated by ``find_record_boundaries``, and the next record's offset."""
    if compressed:
        chunks, ends = zip(*_inflate(read, offset))
        return read_record(_make_bytes_reader(b"".join(chunks)), 0, False)[0], ends[-1]
    header = _LINE_CONTINUATION.sub(
        " ",
        _read_field_lines(read, offset + _VERSION_BYTES)[0].decode(errors="replace"),
    )
    lines = (line.partition(":") for line in header.split("\r\n")[:-1])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    start, end = _HeaderScanner(read).block(offset)
    return Record(fields, read(start, end - start)), end + len(_BLANK_LINE)
