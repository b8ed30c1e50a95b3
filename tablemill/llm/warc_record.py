"""Parse a WARC record and validate its payload against the declared digest."""

import base64
import hashlib
import re
import zlib

GZIP_WBITS = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b"
_SUPPORTED_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_CHUNKED_HEADER_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*chunked")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def parse_record(data: bytes) -> dict:
    """Parse a plain or gzipped record into its ``headers``, ``payload`` and ``payload_sha1``.

    For an HTTP message, the payload is the body with any chunked transfer encoding removed. Raises ``ValueError``
    or ``zlib.error`` if the record is corrupt.
    """
    head, _, content = (
        zlib.decompress(data, GZIP_WBITS) if data.startswith(_GZIP_MAGIC) else data
    ).partition(b"\r\n\r\n")
    version, *lines = (
        head.decode().replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(content):
        raise ValueError("not a whole WARC record")

    payload = raw_body = content[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, raw_body = raw_body.partition(b"\r\n\r\n")
        payload = (
            _decode_chunked_body(raw_body)
            if _CHUNKED_HEADER_PATTERN.search(http_headers)
            else raw_body
        )

    # Some crawlers hash the raw chunked body, so accept either form. Skip revisits, which carry the original's digest.
    digest = headers.get("warc-payload-digest", "")
    if (
        headers.get("warc-type") != "revisit"
        and _is_digest_mismatch(digest, payload)
        and _is_digest_mismatch(digest, raw_body)
    ):
        raise ValueError("the payload does not match its digest")
    return {
        "headers": headers,
        "payload": payload,
        "payload_sha1": hashlib.sha1(payload).hexdigest(),
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it cannot be parsed as chunks.

    Crawlers often store the decoded body but keep the Transfer-Encoding header.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        chunks.append(body[size_match.end() : end])
        position = end + len(b"\r\n")
    return body


def _is_digest_mismatch(expected_digest: str, content: bytes) -> bool:
    """Return True if the hex or Base32 digest uses a supported algorithm and does not match the content."""
    label, _, value = expected_digest.lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in _SUPPORTED_DIGESTS:
        return False
    actual_digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") not in (
        actual_digest.hex(),
        base64.b32encode(actual_digest).decode().lower().rstrip("="),
    )
