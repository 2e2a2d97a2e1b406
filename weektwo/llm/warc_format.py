"""Parse and serialize WARC records and the Zstandard framing of `.warc.zst` archives.

An archive may begin with a skippable frame containing a compression dictionary, which may itself be
compressed. Each record is stored in one frame. Other skippable frames are extensions and are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers of the Zstandard format, and the one that WARC reserves for the dictionary.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_RLE_BLOCK_TYPE = 1

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_HEADER_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_HTTP_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcError(ValueError):
    """Raised when an archive, frame or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A validated WARC record with lowercase header names."""

    headers: dict[str, str]
    http_headers: bytes | None
    payload: bytes | None

    @property
    def payload_bytes(self) -> int | None:
        """The full payload size, taken from the HTTP headers for revisit records."""
        if self.payload is not None:
            return len(self.payload)
        length_match = _HTTP_LENGTH_PATTERN.search(self.http_headers or b"")
        return int(length_match[1]) if length_match else None


class Span(NamedTuple):
    """A byte range of frames from `start` to `stop` (or EOF), with the offset of their dictionary."""

    start: int = 0
    stop: int | None = None
    dictionary_at: int | None = None


class _Frame(NamedTuple):
    magic: int
    content: bytes


def format_sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join([_VERSIONS[-1], *lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def parse_record(content: bytes) -> Record:
    """Parse exactly one record, validating its version, headers, length and digests."""
    raw_headers, _, rest = content.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = int(headers["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise WarcError(f"the record does not end after its Content-Length of {length}")
    block = rest[:length]
    _check_digest(headers, "warc-block-digest", block)

    http_headers, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    if headers["warc-type"] == "revisit":
        return Record(headers, http_headers, None)
    if not headers.keys() & {"warc-truncated", "warc-segment-number"}:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_headers, payload)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    version, *lines = unfolded.split("\r\n")
    if version not in _VERSIONS:
        raise WarcError(f"unknown version line {version[:40]!r}")
    headers = {}
    for line in lines:
        if not (header_match := _HEADER_PATTERN.fullmatch(line)):
            raise WarcError(f"malformed header line {line[:40]!r}")
        name = header_match[1].lower()
        value = header_match[2].strip(" \t")
        if name in headers and name in _REQUIRED_HEADERS:
            raise WarcError(f"repeated header {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise WarcError(f"missing header {name}")
    for name, pattern in (
        ("content-length", _LENGTH_PATTERN),
        ("warc-date", _DATE_PATTERN),
    ):
        if not pattern.fullmatch(headers[name]):
            raise WarcError(f"malformed {name} {headers[name][:40]!r}")
    return headers


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected_digest = headers.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        base32 = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected_digest.rstrip("=") not in (base32, digest.hex()):
            raise WarcError(f"{name} does not match")


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack("<II", _DICTIONARY_MAGIC, len(content)) + content


def read_records(
    stream: BinaryIO, max_bytes: int, span: Span = Span()
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield `(offset, record)` or `(offset, error)` for each record frame in `span`.

    Reading continues after an invalid record, since the next frame boundary is still known. It
    stops with an error if the framing itself is corrupt. Frames are limited to `max_bytes`.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = span.start
    try:
        if span.dictionary_at is not None:
            stream.seek(span.dictionary_at)
            decompressor = _make_decompressor(
                _read_next_frame(stream, max_bytes).content, max_bytes
            )
        stream.seek(offset)
        while offset != span.stop and (frame := _read_next_frame(stream, max_bytes)):
            if frame.magic == _DICTIONARY_MAGIC:
                decompressor = _make_decompressor(frame.content, max_bytes)
            elif frame.magic == _FRAME_MAGIC:
                try:
                    yield offset, parse_record(
                        _decompress_frame(decompressor, frame.content, max_bytes)
                    )
                except WarcError as error:
                    yield offset, error
            offset = stream.tell()
    except WarcError as error:
        yield offset, error


def split_archive(stream: BinaryIO, span_bytes: int, max_bytes: int) -> Iterator[Span]:
    """Split an archive into spans of about `span_bytes` that can be read independently.

    Boundaries are found from frame sizes, without decoding any records. Scanning for the magic
    number would give false positives on an archived Zstandard file. An unrecoverable error is left
    in the last span for its reader to report.
    """
    span, offset, dictionary_offset = Span(), 0, None
    with suppress(WarcError):
        while frame := _read_next_frame(stream, max_bytes):
            if offset - span.start >= span_bytes:
                yield span._replace(stop=offset)
                span = Span(offset, dictionary_at=dictionary_offset)
            if frame.magic == _DICTIONARY_MAGIC:
                _make_decompressor(frame.content, max_bytes)
                dictionary_offset = offset
            offset = stream.tell()
    yield span


def _read_next_frame(stream: BinaryIO, max_bytes: int) -> _Frame | None:
    if not (magic_bytes := stream.read(4)):
        return None
    magic = int.from_bytes(magic_bytes, "little")
    if magic == _FRAME_MAGIC:
        return _Frame(magic, _read_rest_of_frame(stream, magic_bytes, max_bytes))
    if magic not in _SKIPPABLE_MAGICS:
        raise WarcError("not a Zstandard frame")
    size = _check_size(int.from_bytes(_read_exact(stream, 4), "little"), max_bytes)
    return _Frame(magic, _read_exact(stream, size))


def _make_decompressor(dictionary: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dictionary[:4], "little") == _FRAME_MAGIC:
        dictionary = _decompress_frame(
            zstandard.ZstdDecompressor(), dictionary, max_bytes
        )
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    except zstandard.ZstdError as error:
        raise WarcError(f"the dictionary cannot be loaded: {error}") from error


def _read_rest_of_frame(stream: BinaryIO, magic_bytes: bytes, max_bytes: int) -> bytes:
    """Read to the end of a frame using its block sizes, without decompressing the blocks."""
    frame = bytearray(magic_bytes + _read_exact(stream, 1))
    has_checksum = frame[4] & 4
    frame += _read_exact(stream, zstandard.frame_header_size(bytes(frame)) - len(frame))
    is_last = False
    while not is_last:
        header = _read_exact(stream, 3)
        header_bits = int.from_bytes(header, "little")
        is_last = header_bits & 1
        block_type = header_bits >> 1 & 3
        size = header_bits >> 3
        frame += header + _read_exact(
            stream, 1 if block_type == _RLE_BLOCK_TYPE else size
        )
        _check_size(len(frame), max_bytes)
    return bytes(frame + _read_exact(stream, 4 if has_checksum else 0))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    try:
        _check_size(zstandard.frame_content_size(frame), max_bytes)
        return decompressor.decompress(frame, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        raise WarcError(f"the frame cannot be decoded: {error}") from error


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise WarcError("the archive ends inside a frame")
    return content


def _check_size(size: int, max_bytes: int) -> int:
    if size > max_bytes:
        raise WarcError(f"a frame takes more than {max_bytes} bytes")
    return size
