"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from io import SEEK_END, BytesIO
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_RECORD_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 2**14


class Record(NamedTuple):
    """A WARC record and its location in the archive. Header names are lowercased."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP header stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def gzip_member(content: bytes, level: int) -> bytes:
    """Compress a record as a standalone gzip member, so it can be read directly from its offset."""
    return zlib.compress(content, level, _GZIP_WINDOW)


def parse_archive(content: bytes) -> Iterator[Record]:
    """Iterate over the records of a plain or gzipped archive. Raises ValueError on corrupt data."""
    return ArchiveReader(BytesIO(content)).records(0, len(content))


class ArchiveReader:
    """Read an archive from a seekable stream, holding one unit (a gzip member or plain record) in memory at a time."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._is_gzipped = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self._size = stream.seek(0, SEEK_END)

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records of the unit at `start` and of all subsequent units that begin before `end`."""
        while start < end:
            records, start = self._unit(start)
            yield from records

    def walk(self, start: int, end: int) -> int:
        """Scan forward from the unit at `start` and return the first unit boundary at or after `end`."""
        while start < end:
            _, start = self._unit(start)
        return start

    def guess_start(self, start: int, end: int) -> int | None:
        """Return the first offset in the range where a valid unit parses, or None. It may be inside another unit's payload."""
        magic = _GZIP_MAGIC if self._is_gzipped else _RECORD_MAGIC
        self._stream.seek(start)
        for match in re.finditer(
            re.escape(magic), self._stream.read(end - start + len(magic) - 1)
        ):
            with suppress(ValueError):
                self._unit(start + match.start())
                return start + match.start()
        return None

    def _unit(self, offset: int) -> tuple[list[Record], int]:
        if not self._is_gzipped:
            record = _read_plain_record(self._stream, offset, self._size)
            return [record], offset + record.length
        content, end = _inflate(self._stream, offset)
        member_stream, records = BytesIO(content), []
        while member_stream.tell() < len(content):
            record = _read_plain_record(
                member_stream, member_stream.tell(), len(content)
            )
            records.append(record._replace(offset=offset, length=end - offset))
        return records, end


def _inflate(stream: BinaryIO, offset: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    parts = []
    stream.seek(offset)
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_CHUNK_BYTES)):
            raise ValueError(f"The gzip member at byte {offset} is cut off.")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise ValueError(f"The gzip member at byte {offset} is damaged.") from error
    return b"".join(parts), stream.tell() - len(decompressor.unused_data)


def _read_plain_record(stream: BinaryIO, offset: int, stream_size: int) -> Record:
    stream.seek(offset)
    if not stream.readline(_READ_CHUNK_BYTES).startswith(_RECORD_MAGIC):
        raise ValueError(f"There is no record header at byte {offset}.")
    headers = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()] = value.strip(" \t\r\n")
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"The record at byte {offset} states no length.")
    content_length = int(headers["content-length"])
    block = (
        stream.read(content_length)
        if stream.tell() + content_length <= stream_size
        else None
    )
    if block is None or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ValueError(
            f"The record at byte {offset} does not end where its length says."
        )
    return Record(offset, stream.tell() - offset, headers, block)
