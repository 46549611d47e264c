"""Serialise and parse WARC 1.1 records, recovering the intact ones from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
EMPTY_GZIP_MEMBER = GZIP_MAGIC + bytes(7) + b"\x03\x00" + bytes(8)
VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START_PATTERN = re.compile(
    re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE_PATTERN.pattern
)
MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
HEADER_LINE_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
REQUIRED_FIELDS = frozenset(
    {"warc-type", "warc-record-id", "warc-date", "content-length"}
)
REPEATABLE_FIELDS = frozenset({"warc-concurrent-to", "warc-protocol"})
DIGEST_ALGORITHMS = frozenset({"md5", "sha1", "sha256", "sha512"})

READ_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 20

# Larger records or gzip members are quarantined: with their copies, they would exceed task memory.
MAX_RECORD_BYTES = 1 << 29


class Record(NamedTuple):
    """An intact record and its byte range in the file. Field names are lowercased."""

    offset: int
    size: int
    fields: dict[str, str]
    http_header: bytes
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no intact record, and the validation check that failed at its start."""

    offset: int
    size: int
    reason: str


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message names the failed check."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting None ``fields`` and adding the block's length and digest."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = {**fields, **block_fields}
    lines = (f"{name}: {value}" for name, value in header.items() if value is not None)
    return b"".join(
        ("\r\n".join(("WARC/1.1", *lines)).encode(), BLANK_LINE, block, BLANK_LINE)
    )


def gzip_member(data: bytes, level: int = 4) -> bytes:
    return zlib.compress(data, level, GZIP_WBITS)


def scan_records(
    file: BinaryIO, size: int, split: range | None = None
) -> Iterator[Record | Gap]:
    """Parse a seekable file into intact records and gaps, which together cover every byte.

    Records are either uncompressed or in gzip members, optionally padded with an empty member.
    After a validation failure, the search for a member or version line resumes at the next byte,
    since a corrupt length could skip valid records. Only one record or member is held in memory.

    Records and gaps within one member all report its offset, and only the last reports its size.
    The reason for such a gap includes its byte range within the decompressed member.

    If ``split`` is given, the scan starts at the first record that begins in that byte range (or at
    the start of the file, for the first split) and stops at the first record that begins after it.
    """
    return _iter_entries(file, size, split or range(size), _read_gzip_or_plain)


def _iter_entries(
    file: BinaryIO,
    size: int,
    split: range,
    read: Callable[[BinaryIO, int, int], list[Record | Gap]],
) -> Iterator[Record | Gap]:
    offset = split.start
    gap = None
    is_synced = split.start == 0
    while offset < (limit := size if is_synced else min(size, split.stop)):
        try:
            entries = read(file, offset, size)
        except CorruptRecordError as error:
            if is_synced and not gap:
                gap = Gap(offset, 0, str(error))
            offset = _find_next_record_start(file, offset + 1, limit)
            continue
        if gap:
            yield gap._replace(size=offset - gap.offset)
        if offset >= split.stop:
            return
        yield from entries
        offset = offset + entries[-1].size
        gap = None
        is_synced = True
    if gap:
        yield gap._replace(size=size - gap.offset)


def _read_at(file: BinaryIO, offset: int, count: int) -> bytes:
    file.seek(offset)
    return file.read(count)


def _find_next_record_start(file: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, READ_BYTES):
        match = RECORD_START_PATTERN.search(
            _read_at(file, start, READ_BYTES + MAX_START_MARKER_BYTES)
        )
        if match and match.start() < READ_BYTES:
            return start + match.start()
    return size


def _read_gzip_or_plain(file: BinaryIO, offset: int, size: int) -> list[Record | Gap]:
    if _read_at(file, offset, len(GZIP_MAGIC)) != GZIP_MAGIC:
        return _read_plain(file, offset, size)
    content, consumed = _inflate(file, offset)
    if _read_at(file, offset + consumed, len(EMPTY_GZIP_MEMBER)) == EMPTY_GZIP_MEMBER:
        consumed += len(EMPTY_GZIP_MEMBER)
    entries = list(
        _iter_entries(
            io.BytesIO(content), len(content), range(len(content)), _read_plain
        )
    )
    if not any(isinstance(entry, Record) for entry in entries):
        raise CorruptRecordError(entries[0].reason if entries else "version line")
    return [
        _rebase_member_entry(entry, offset, consumed if entry is entries[-1] else 0)
        for entry in entries
    ]


def _rebase_member_entry(entry: Record | Gap, offset: int, size: int) -> Record | Gap:
    if isinstance(entry, Record):
        return entry._replace(offset=offset, size=size)
    return Gap(
        offset,
        size,
        f"{entry.reason}: {entry.size} bytes at {entry.offset} of the member",
    )


def _read_plain(file: BinaryIO, offset: int, size: int) -> list[Record | Gap]:
    """Read the uncompressed record at ``offset``.

    The record terminator is checked first, so a corrupt length does not trigger a block read.
    """
    data = _read_at(file, offset, READ_BYTES)
    if BLANK_LINE not in data:
        data = _read_at(file, offset, MAX_HEADER_BYTES)
    fields, start, end = _parse_header(data)
    record_size = end + len(BLANK_LINE)
    if offset + record_size > size:
        raise CorruptRecordError("truncated")
    if _read_at(file, offset + end, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("content length")
    block = _read_at(file, offset + start, end - start)
    _check_digest(fields, "warc-block-digest", block)
    http_header, payload = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    # Writers disagree on what the payload digest covers, so it is only checked as a fallback.
    if "warc-block-digest" not in fields and fields["warc-type"] in (
        "response",
        "resource",
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return [Record(offset, record_size, fields, http_header, payload)]


def _inflate(file: BinaryIO, offset: int) -> tuple[bytes, int]:
    """Return the CRC-verified content and compressed size of the gzip member at ``offset``."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    content = bytearray()
    bytes_read = 0
    while not decompressor.eof:
        if not (data := _read_at(file, offset + bytes_read, READ_BYTES)):
            raise CorruptRecordError("truncated")
        try:
            content += decompressor.decompress(data)
        except zlib.error as error:
            raise CorruptRecordError("gzip member") from error
        if len(content) > MAX_RECORD_BYTES:
            raise CorruptRecordError("too large")
        bytes_read += len(data)
    return bytes(content), bytes_read - len(decompressor.unused_data)


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int]:
    """Parse the header at the start of ``data`` into its fields and block start and end offsets."""
    if not (version := VERSION_LINE_PATTERN.match(data)):
        raise CorruptRecordError("version line")
    if (header_end := data.find(BLANK_LINE, 0, MAX_HEADER_BYTES)) < 0:
        raise CorruptRecordError("header")
    unfolded = re.sub(rb"\r\n[ \t]+", b" ", data[version.end() : header_end])
    fields = {}
    for line in unfolded.decode(errors="replace").split("\r\n"):
        field = HEADER_LINE_PATTERN.fullmatch(line)
        # A duplicate field indicates a truncated header that runs into the next record's header.
        if (
            not field
            or (name := field[1].lower()) in fields
            and name not in REPEATABLE_FIELDS
        ):
            raise CorruptRecordError("header")
        fields[name] = field[2].strip(" \t")
    if not REQUIRED_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("header")
    if (length := int(fields["content-length"])) > MAX_RECORD_BYTES:
        raise CorruptRecordError("too large")
    return fields, header_end + len(BLANK_LINE), header_end + len(BLANK_LINE) + length


def _check_digest(fields: dict[str, str], name: str, data: bytes) -> None:
    """Verify a base32 or hex digest field, if it is present and uses a supported algorithm."""
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        encodings = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if expected.rstrip("=") not in encodings:
            raise CorruptRecordError(name.removeprefix("warc-").replace("-", " "))
