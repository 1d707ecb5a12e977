"""Encode and parse WARC 1.1 archives (ISO 28500) in which each record is a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_RECORD_BYTES = 2**30

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14
_INFLATE_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, has invalid framing, or fails digest verification."""


class WarcRecord(NamedTuple):
    """A parsed WARC record, with header fields keyed by lowercase name.

    For non-HTTP records, ``http`` is empty and ``payload`` is the entire content block.
    """

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def digest(data: bytes, algorithm: str = "sha1") -> str:
    return base64.b32encode(hashlib.new(algorithm, data).digest()).decode()


def encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header with its terminating blank line, omitting fields whose value is None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def encode_gzip_member(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode one record as a gzip member, adding the block's length and digest to its header fields."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    return zlib.compress(
        encode_header("WARC/1.1", {**fields, **block_fields}) + block + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def iter_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[int, WarcRecord]]:
    """Yield ``(offset, record)`` for each record after verifying it. Only one record is in memory at a time."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        record_offset = offset
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        try:
            while not decompressor.eof:
                compressed = pending or stream.read(_READ_BYTES)
                content += (
                    decompressed := decompressor.decompress(compressed, _INFLATE_BYTES)
                )
                if not compressed and not decompressed:
                    raise ValueError("the gzip member is cut short")
                if len(content) > max_record_bytes:
                    raise ValueError(
                        f"the record has more than {max_record_bytes} bytes"
                    )
                pending = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
                offset += len(compressed) - len(pending)
            record = _parse_record(bytes(content))
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(f"at byte {record_offset}: {error}") from error
        yield record_offset, record


def _parse_record(content: bytes) -> WarcRecord:
    header, _, body = content.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    if (
        not header.startswith(b"WARC/1.")
        or not fields.get("content-length", "").isdigit()
    ):
        raise ValueError("the member has no WARC header with a Content-Length")
    content_length = int(fields["content-length"])
    block = body[:content_length]
    if body[content_length:] != _BLANK_LINE:
        raise ValueError("the record does not end where its Content-Length says")
    _verify_digest(fields, "warc-block-digest", block)

    http_fields, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        http_fields = _parse_header_fields(http_header)
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if (
        fields.get("warc-type") != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        _verify_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(fields, http_fields, payload)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines[1:])
    }


def _verify_digest(fields: dict[str, str], field_name: str, data: bytes) -> None:
    """Verify ``data`` against a digest field, if present. Accepts base32 and base16, since writers use either."""
    if field_name in fields:
        algorithm, _, expected = fields[field_name].partition(":")
        actual = digest(data, algorithm.lower().replace("-", ""))
        expected = expected.upper().rstrip("=")
        if (
            expected != actual.rstrip("=")
            and expected != base64.b32decode(actual).hex().upper()
        ):
            raise ValueError(f"{field_name} does not match")
