"""Reader for the legacy ARC web archive format: a header line, a block of the declared length, then a newline."""

import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO, NamedTuple

# Header patterns by version. Old crawlers left spaces in URLs and content types, and omitted seconds from dates.
_COMMON_FIELDS_PATTERN = (
    rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{12}|\d{14}) (?P<content_type>\S.*?) "
)
_LENGTH_PATTERN = rb"(?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    b"1": re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN),
    b"2": re.compile(
        _COMMON_FIELDS_PATTERN
        + rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) \d+ (?P<file>\S+) "
        + _LENGTH_PATTERN
    ),
}
# Try version 2 first: its headers also match the version 1 pattern, with the extra fields read as the content type.
_SUPPORTED_VERSIONS = (b"2", b"1")
_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n")


class ArcRecord(NamedTuple):
    """A capture or ``filedesc`` record. ``offset`` is in uncompressed bytes, and ``date`` is ISO 8601."""

    offset: int
    url: str
    date: str
    fields: dict[str, str]
    block: bytes

    @property
    def is_http(self) -> bool:
        """Whether the block is an HTTP response, including its headers."""
        return self.block.startswith(b"HTTP/")

    @property
    def payload_start(self) -> int:
        """Offset in the block where the HTTP headers end, or 0 if there are none."""
        if not self.is_http:
            return 0
        blank_line = _END_OF_HTTP_HEADERS.search(self.block)
        return blank_line.end() if blank_line else len(self.block)


class CorruptRecord(NamedTuple):
    """Marks the start of a byte range that contains no valid record."""

    offset: int
    reason: str


class _PushbackReader:
    """A stream wrapper that tracks its offset and supports pushing bytes back."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._returned = io.BytesIO()
        self.offset = 0

    def line(self) -> bytes:
        line = self._returned.readline()
        if not line.endswith(b"\n"):
            line += self._stream.readline()
        self.offset += len(line)
        return line

    def take(self, size: int) -> bytes:
        """Read up to ``size`` bytes in chunks, so memory use is bounded by the rest of the file even for a bad size."""
        chunks = [self._returned.read(size)]
        while (size := size - len(chunks[-1])) and (
            chunk := self._stream.read(min(size, 2**24))
        ):
            chunks.append(chunk)
        data = b"".join(chunks)
        self.offset += len(data)
        return data

    def give_back(self, data: bytes) -> None:
        self._returned = io.BytesIO(data + self._returned.read())
        self.offset -= len(data)


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptRecord]:
    """Yield the records of an ARC file. Each ``filedesc`` record sets the version for the records that follow.

    After a bad header or a wrong length, parsing resumes at the next valid header line. If the ``filedesc`` record
    is corrupt or missing, the version is inferred from the fields of each header.
    """
    reader = _PushbackReader(stream)
    versions = _SUPPORTED_VERSIONS
    is_resyncing = False
    try:
        while line := reader.line():
            if not line.strip():
                continue
            is_filedesc = line.startswith(b"filedesc:")
            versions = _SUPPORTED_VERSIONS if is_filedesc else versions
            record = _parse_record(reader, line, versions, is_filedesc)
            if isinstance(record, CorruptRecord):
                versions = _SUPPORTED_VERSIONS
            elif is_filedesc:
                version = record.block.partition(b" ")[0]
                if version.isdigit() and version not in _HEADER_PATTERNS:
                    yield CorruptRecord(record.offset, "unknown version")
                    return
                versions = (
                    (version,) if version in _HEADER_PATTERNS else _SUPPORTED_VERSIONS
                )
            if not (
                is_resyncing and record == CorruptRecord(record.offset, "bad header")
            ):
                yield record
            is_resyncing = isinstance(record, CorruptRecord)
    except (EOFError, zlib.error, BadGzipFile):
        yield CorruptRecord(reader.offset, "broken compression")


def _parse_record(
    reader: _PushbackReader, line: bytes, versions: tuple[bytes, ...], is_filedesc: bool
) -> ArcRecord | CorruptRecord:
    offset = reader.offset - len(line)
    header = next(
        filter(
            None, (_HEADER_PATTERNS[version].fullmatch(line) for version in versions)
        ),
        None,
    )
    if not header:
        return CorruptRecord(offset, "bad header")
    fields = {
        name: value.decode(errors="replace")
        for name, value in header.groupdict().items()
    }
    length = int(fields.pop("length"))
    raw_date = fields.pop("date")
    data = reader.take(length + 1)
    if (
        is_filedesc
        and len(data) > length
        and data[:length].endswith((b"\n\n", b"\n\r\n"))
    ):
        # Some crawlers include the trailing blank line in the length of the filedesc record.
        reader.give_back(data[length:])
    elif len(data) < length or data[length:] not in (b"\n", b"\r", b""):
        reader.give_back(data)
        return CorruptRecord(offset, "wrong length")
    try:
        date = datetime.fromisoformat(f"{raw_date[:8]}T{raw_date[8:]}")
    except ValueError:
        return CorruptRecord(offset, "bad date")
    return ArcRecord(
        offset, fields.pop("url"), f"{date.isoformat()}Z", fields, data[:length]
    )
