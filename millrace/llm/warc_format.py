"""Encode and decode WARC records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_WINDOW = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
READ_BYTES, HEADER_BYTES = 2**14, 2**10


class DamagedRecord(Exception):
    """Raised when a record cannot be read. The argument is `gzip`, `truncated` or `framing`."""


class Record(NamedTuple):
    """A WARC record whose gzip member starts at `offset`. Field names are lowercase."""

    offset: int
    fields: Mapping[str, str]
    payload: bytes | None
    fault: str | None


def format_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(digest).decode()


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Check the data against the expected base32 or hex digest, if any. An unknown algorithm never matches."""
    if expected is None:
        return True
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, adding the block's digest and length and omitting fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]), level, GZIP_WINDOW
    )


class _GzipMember:
    """A single gzip member of a stream, decompressed on demand. zlib verifies the CRC at the end of the member."""

    def __init__(self, stream: BinaryIO, unread: bytes):
        self._stream = stream
        self._inflater = zlib.decompressobj(GZIP_WINDOW)
        self.unread = unread

    def read(self, size: int) -> bytes:
        """Read `size` decompressed bytes, or fewer at the end of the member."""
        chunks = []
        while size > 0 and not self._inflater.eof:
            compressed = self.unread or self._stream.read(READ_BYTES)
            try:
                chunks.append(self._inflater.decompress(compressed, min(size, 2**20)))
            except zlib.error as error:
                raise DamagedRecord("gzip") from error
            if not (compressed or chunks[-1] or self._inflater.eof):
                raise DamagedRecord("truncated")
            self.unread = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)


def _parse_record(member: _GzipMember) -> tuple[dict[str, str], bytes]:
    """Parse a member into header fields and a content block. Only Content-Length determines where the block ends."""
    buffer = member.read(HEADER_BYTES)
    while (
        buffer.startswith(b"WARC/")
        and BLANK_LINE not in buffer
        and (chunk := member.read(len(buffer)))
    ):
        buffer += chunk
    header, _, block = buffer.partition(BLANK_LINE)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if not (version.startswith("WARC/") and length.isdecimal() and len(length) < 20):
        raise DamagedRecord("framing")
    # Request one extra byte to verify that the member ends where the record does.
    block += member.read(int(length) + len(BLANK_LINE) + 1 - len(block))
    if block[int(length) :] != BLANK_LINE:
        raise DamagedRecord("framing")
    return fields, block[: int(length)]


def _verified(offset: int, fields: Mapping[str, str], block: bytes) -> Record:
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if not _digest_matches(fields.get("warc-block-digest"), block):
        return Record(offset, fields, payload, "block_digest")
    # Skip revisits, whose payload digest describes the record they refer to.
    if fields.get("warc-type") != "revisit" and not _digest_matches(
        fields.get("warc-payload-digest"), payload
    ):
        return Record(offset, fields, payload, "payload_digest")
    return Record(offset, fields, payload, None)


def _seek_gzip_magic(stream: BinaryIO, offset: int) -> bytes:
    """Find the first gzip magic number at or after `offset`, and return the buffered bytes starting there."""
    stream.seek(offset)
    buffer = b""
    while GZIP_MAGIC not in buffer:
        if not (chunk := stream.read(READ_BYTES)):
            return b""
        buffer = buffer[1 - len(GZIP_MAGIC) :] + chunk
    return buffer[buffer.index(GZIP_MAGIC) :]


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream an archive's records in order. A corrupt section yields one record with only its offset and fault."""
    unread, is_resyncing = b"", False
    while unread := unread or stream.read(READ_BYTES):
        offset = stream.tell() - len(unread)
        member = _GzipMember(stream, unread)
        try:
            record = _verified(offset, *_parse_record(member))
        except DamagedRecord as error:
            if not is_resyncing:
                yield Record(offset, {}, None, str(error))
            unread, is_resyncing = _seek_gzip_magic(stream, offset + 1), True
        else:
            unread, is_resyncing = member.unread, False
            yield record
