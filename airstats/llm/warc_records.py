"""Serialise and parse WARC records (ISO 28500), skipping corrupt byte ranges."""

import base64
import hashlib
import io
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain, islice
from typing import BinaryIO

# Byte signatures that mark the start of a gzip member or a WARC record.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_START_BYTES = len(_VERSION_LINES[0])

BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = {"warc-record-id", "warc-type", "warc-date", "content-length"}
_CHUNK_BYTES = 16 * 1024
_PAGE_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class Record:
    """A valid WARC record. If it is compressed, ``offset`` and ``length`` refer to its gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class Gap:
    """A skipped byte range, with the validation error found at its start."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in the WARC format ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialise_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise an uncompressed record, adding the content length and block digest to the header ``fields``."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in all_fields.items())
    return b"".join(
        (_VERSION_LINES[-1], header.encode(), BLANK_LINE, block, BLANK_LINE)
    )


def _digest_differs(label: str, data: bytes) -> bool:
    algorithm, _, expected = label.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") not in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def _read_fields(file: BinaryIO) -> dict[str, str]:
    """Parse a record's header fields into a dict keyed by lowercase name."""
    fields, name = {}, None
    while (line := file.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        name = name.lower()
        # A mandatory field is duplicated when a truncated header runs directly into the next record.
        if not (colon and line.endswith("\r\n")) or (
            name in fields and name in _MANDATORY_FIELDS
        ):
            raise _CorruptRecordError("malformed header")
        fields[name] = value.strip()
    if _MANDATORY_FIELDS - fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("incomplete header")
    return fields


def _read_record(file: BinaryIO, offset: int, size: int) -> Record:
    file.seek(offset)
    if file.read(_START_BYTES) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    fields = _read_fields(file)
    length = int(fields["content-length"])
    if file.tell() + length + len(BLANK_LINE) > size:
        raise _CorruptRecordError("truncated record")
    block = file.read(length)
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    if _digest_differs(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    return Record(offset, file.tell() - offset, fields, block)


class _GzipMember(io.RawIOBase):
    """A seekable reader over the validated content of the gzip member between ``offset`` and ``end``.

    An archive compressed as a whole is a single huge member. To limit memory use, only one decompressed page is
    cached, and the other pages are decompressed again on demand from saved decompressor states.
    """

    def __init__(self, file: BinaryIO, offset: int):
        self._file = file
        self._position = 0
        self._starts = [0]
        self._states = []
        decompressor = zlib.decompressobj(wbits=31)
        file.seek(offset)
        while not decompressor.eof:
            self._states.append((file.tell(), decompressor.copy()))
            self._page = self._inflate_page(decompressor)
            self._starts.append(self._starts[-1] + len(self._page))
        self._held = len(self._states) - 1
        self.end = file.tell() - len(decompressor.unused_data)

    def _inflate_page(self, decompressor: "zlib._Decompress") -> bytearray:
        page = bytearray()
        while not decompressor.eof and len(page) < _PAGE_BYTES:
            if not (chunk := self._file.read(_CHUNK_BYTES)):
                raise _CorruptRecordError("truncated gzip member")
            try:
                page += decompressor.decompress(chunk)
            except zlib.error as error:
                raise _CorruptRecordError("corrupt gzip member") from error
        return page

    def content(self) -> BinaryIO:
        """Return the content as a file object. Single-page members, the usual case, are read directly from memory."""
        return (
            io.BytesIO(self._page)
            if len(self._states) == 1
            else io.BufferedReader(self)
        )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._starts[-1])[whence]
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        page_index = (
            bisect_right(self._starts, self._position, hi=len(self._states)) - 1
        )
        if page_index != self._held:
            offset, decompressor = self._states[page_index]
            self._file.seek(offset)
            self._held, self._page = page_index, self._inflate_page(decompressor.copy())
        data = memoryview(self._page)[self._position - self._starts[page_index] :][
            : len(buffer)
        ]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _read_gzip_member(
    file: BinaryIO, offset: int
) -> tuple[Iterable[Record | Gap], int]:
    """Return the records and gaps in the gzip member at ``offset``, and the member's end offset."""
    member = _GzipMember(file, offset)
    items = scan(member.content(), members=False)
    # Gaps are never consecutive, so peeking at two items shows whether the member contains any record.
    peeked = list(islice(items, 2))
    if peeked and not any(isinstance(item, Record) for item in peeked):
        raise _CorruptRecordError(peeked[0].reason)
    return (
        replace(item, offset=offset, length=member.end - offset)
        for item in chain(peeked, items)
    ), member.end


def _find_next_start(file: BinaryIO, position: int, size: int) -> int:
    """Return the offset of the first gzip or WARC signature at or after ``position``, or ``size`` if there is none."""
    for offset in range(position, size, _CHUNK_BYTES):
        file.seek(offset)
        if match := _RECORD_START_PATTERN.search(
            file.read(_CHUNK_BYTES + _START_BYTES)
        ):
            return offset + match.start()
    return size


def scan(
    file: BinaryIO, start: int = 0, end: int | None = None, members: bool = True
) -> Iterator[Record | Gap]:
    """Yield the valid records that begin in ``[start, end)``, and the gaps between them, in file order.

    After a validation failure, the scan tries each later gzip magic number and version line until one validates.
    Memory use scales with record size, not with file or gzip member size.
    """
    position = start
    size = file.seek(0, io.SEEK_END)
    pending_gap = None
    end = size if end is None else min(end, size)
    while position < end:
        file.seek(position)
        try:
            if members and file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                items, next_position = _read_gzip_member(file, position)
            else:
                items, next_position = [_read_record(file, position, size)], file.tell()
        except _CorruptRecordError as error:
            pending_gap = pending_gap or Gap(position, 0, str(error))
            position = _find_next_start(file, position + 1, end)
            continue
        if pending_gap:
            yield replace(pending_gap, length=position - pending_gap.offset)
        position, pending_gap = next_position, None
        yield from items
    if pending_gap:
        yield replace(pending_gap, length=end - pending_gap.offset)


def _find_first_record_offset(file: BinaryIO, start: int, end: int) -> int:
    return next(
        (item.offset for item in scan(file, start, end) if isinstance(item, Record)),
        end,
    )


def align_split(file: BinaryIO, start: int, end: int) -> tuple[int, int]:
    """Advance each split boundary to the next valid record. A split in which no record begins becomes empty.

    Scanning all aligned splits is equivalent to scanning the whole file, unless a boundary lands on a record nested
    in another record's payload. That case is detectable because the outer record overruns the end of its split.
    """
    offset = _find_first_record_offset(file, start, end) if start else 0
    return offset, (
        _find_first_record_offset(file, end, file.seek(0, io.SEEK_END))
        if offset < end
        else offset
    )
