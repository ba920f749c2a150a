"""Decode the transfer and content encodings of an HTTP payload."""

import io
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from gzip import GzipFile

import pyarrow as pa

# Reject payloads that decompress beyond this size, so that a decompression bomb cannot exhaust memory.
MAX_CONTENT_BYTES = 64 << 20

_STEP_BYTES = 1 << 12
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]++)[ \t]*+(?:;[^\n]*+)?\r?\n")


def decode_payload(payload: bytes, encodings: Sequence[str]) -> tuple[bytes, bool]:
    """Return the decoded content and whether it is intact. `encodings` are listed in the order applied.

    Corrupt content is returned up to the point of failure. Raises ValueError if nothing can be decoded, if an
    encoding is unknown, or if the content expands beyond `MAX_CONTENT_BYTES`.
    """
    is_intact = True
    for encoding in reversed(encodings):
        content = bytearray()
        try:
            for part in _parts(payload, encoding):
                content += part
                if len(content) > max(MAX_CONTENT_BYTES, len(payload)):
                    raise ValueError("the content is too large")
        except (EOFError, OSError, zlib.error) as exc:
            if not content:
                raise ValueError(
                    f"the payload is not in the encoding {encoding}"
                ) from exc
            is_intact = False
        payload = bytes(content)
    return payload, is_intact


def _parts(payload: bytes, encoding: str) -> Iterator[bytes]:
    if encoding == "identity" or not payload:
        return iter([payload])
    if encoding == "chunked":
        return _iter_http_chunks(payload)
    if encoding in ("br", "zstd"):
        stream = pa.CompressedInputStream(
            pa.BufferReader(payload), "brotli" if encoding == "br" else encoding
        )
        return iter(partial(stream.read, _STEP_BYTES), b"")
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"the encoding {encoding} is unknown")
    # Servers mislabel gzip and deflate, so detect the format from the payload's magic bytes.
    if payload.startswith(_GZIP_MAGIC):
        return iter(
            partial(GzipFile(fileobj=io.BytesIO(payload)).read1, _STEP_BYTES), b""
        )
    return _decompress(payload, may_be_bare=encoding == "deflate")


def _iter_http_chunks(payload: bytes) -> Iterator[bytes]:
    # Some crawlers store the dechunked body but keep the Transfer-Encoding: chunked header.
    if not _CHUNK_HEADER.match(payload):
        yield payload
        return
    position = 0
    while header := _CHUNK_HEADER.match(payload, position):
        if not (size := int(header[1], 16)):
            return
        position = min(header.end() + size, len(payload))
        yield payload[header.end() : position]
    raise EOFError("the closing chunk is missing")


def _decompress(payload: bytes, may_be_bare: bool) -> Iterator[bytes]:
    has_zlib_header = (
        payload[0] & 0x0F == zlib.DEFLATED and int.from_bytes(payload[:2]) % 31 == 0
    )
    decompressor = zlib.decompressobj(
        -zlib.MAX_WBITS if may_be_bare and not has_zlib_header else zlib.MAX_WBITS
    )
    yield decompressor.decompress(payload, max(MAX_CONTENT_BYTES, len(payload)) + 1)
    if not decompressor.eof:
        raise EOFError("the stream has no end")
