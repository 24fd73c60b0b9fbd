"""WARC 1.1 records in Zstandard archives: an optional dictionary in a skippable frame, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import zstandard

# Frame magic numbers. The low four bits of a skippable frame's magic number can take any value.
RECORD_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

MAX_RECORD_BYTES = 1 << 28
DICTIONARY_BYTES = 1 << 16
TRAINING_BYTES = 1 << 21

_DOUBLE_CRLF = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
# Required header fields and the patterns their values must match.
_MANDATORY_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}


class ArchiveError(ValueError):
    """Raised when archive data is malformed."""


@dataclass(frozen=True)
class Record:
    """A validated record: header fields keyed by lower-case name, the payload, and the payload's SHA-1.

    For a revisit, the digest is that of the original payload.
    """

    fields: dict[str, str]
    payload: bytes
    digest: bytes | None


def format_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(digest).decode()


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a record, omitting null fields and adding ``Content-Length``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
        + _DOUBLE_CRLF
        + block
        + _DOUBLE_CRLF
    )


def _parse_sha1_field(fields: dict[str, str], name: str) -> bytes | None:
    algorithm, _, value = fields.get(name, "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return (
            bytes.fromhex(value)
            if len(value) == 40
            else base64.b32decode(value, casefold=True)
        )
    except ValueError:
        raise ArchiveError(f"{name} is malformed") from None


def parse_record(data: bytes) -> Record:
    """Parse a single record from a decompressed frame, validating its version, fields, length and digests."""
    header, separator, body = data.partition(_DOUBLE_CRLF)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if (
        version not in _VERSIONS
        or not separator
        or not all(":" in line for line in lines)
    ):
        raise ArchiveError("no WARC header")
    fields = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    for name, pattern in _MANDATORY_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise ArchiveError(f"{name} is missing or malformed")
    block = body[: int(fields["content-length"])]
    if body[len(block) :] != _DOUBLE_CRLF:
        raise ArchiveError("content-length does not match the block")
    if (
        declared_digest := _parse_sha1_field(fields, "warc-block-digest")
    ) and declared_digest != hashlib.sha1(block).digest():
        raise ArchiveError("warc-block-digest does not match the block")

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_DOUBLE_CRLF)[2] if is_http else block
    declared_digest = _parse_sha1_field(fields, "warc-payload-digest")
    if fields["warc-type"] == "revisit":
        return Record(fields, payload, declared_digest)
    digest = hashlib.sha1(payload).digest()
    if declared_digest not in (None, digest) and "warc-truncated" not in fields:
        raise ArchiveError("warc-payload-digest does not match the payload")
    return Record(fields, payload, digest)


def write_archive(stream: BinaryIO, records: Iterable[bytes]) -> int:
    """Write a compression dictionary followed by the records, and return the record count.

    The dictionary is trained on the leading records, and omitted if there is too little training data.
    """
    records, sample, n_bytes = iter(records), [], 0
    while n_bytes < TRAINING_BYTES and (record := next(records, None)):
        sample.append(record)
        n_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            min(DICTIONARY_BYTES, n_bytes // 8), sample, k=200, d=8
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dictionary = zstandard.compress(dictionary.as_bytes())
        stream.write(
            struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dictionary))
            + compressed_dictionary
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    n_records = 0
    for n_records, record in enumerate(chain(sample, records), 1):
        stream.write(compressor.compress(record))
    return n_records


def _read(stream: BinaryIO, n_bytes: int) -> bytes:
    data = stream.read(n_bytes)
    if len(data) < n_bytes:
        raise ArchiveError("the file ends inside a frame")
    return data


def _read_next_frame(stream: BinaryIO) -> bytearray:
    """Read the next frame by following its block headers, without decompressing. Return an empty buffer at EOF."""
    frame = bytearray(stream.read(4))

    def read_into_frame(n_bytes: int) -> bytes:
        if len(frame) + n_bytes > MAX_RECORD_BYTES:
            raise ArchiveError("a frame is too large")
        frame.extend(data := _read(stream, n_bytes))
        return data

    magic = int.from_bytes(frame, "little")
    if magic & ~0xF == SKIPPABLE_MAGIC:
        read_into_frame(int.from_bytes(read_into_frame(4), "little"))
    elif magic == RECORD_MAGIC:
        has_checksum = read_into_frame(1)[0] & 4
        is_last_block = False
        read_into_frame(zstandard.frame_header_size(frame) - len(frame))
        while not is_last_block:
            header = int.from_bytes(read_into_frame(3), "little")
            is_last_block = header & 1
            is_rle_block = header & 6 == 2
            read_into_frame(1 if is_rle_block else header >> 3)
        read_into_frame(4 if has_checksum else 0)
    elif frame:
        raise ArchiveError("no Zstandard frame starts here")
    return frame


def _decompress_frame(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    if zstandard.frame_content_size(frame) > MAX_RECORD_BYTES:
        raise ArchiveError("a record is too large")
    return decompressor.decompress(frame, max_output_size=MAX_RECORD_BYTES)


def read_archive(stream: BinaryIO) -> Iterator[tuple[int, Record | str]]:
    """Yield the offset of each record's frame, with either the parsed record or an error message.

    A corrupt record does not affect the others. If the framing is broken, one final error covers the rest of the file.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_next_frame(stream):
            magic = int.from_bytes(frame[:4], "little")
            if magic == RECORD_MAGIC:
                try:
                    yield offset, parse_record(_decompress_frame(decompressor, frame))
                except (ArchiveError, zstandard.ZstdError) as error:
                    yield offset, str(error)
            elif magic == DICTIONARY_MAGIC:
                content = bytes(frame[8:])
                if content.startswith(zstandard.FRAME_HEADER):
                    content = _decompress_frame(zstandard.ZstdDecompressor(), content)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            offset += len(frame)
    except (ArchiveError, zstandard.ZstdError) as error:
        yield offset, str(error)
