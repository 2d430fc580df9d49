"""Serialization and parsing of WARC records and the HTTP messages they contain."""

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from io import BufferedReader, BytesIO, RawIOBase
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# Terminates both a record's header and the record itself.
SEPARATOR = b"\r\n\r\n"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class FormatError(ValueError):
    """Raised for malformed WARC or HTTP data."""


@dataclass(frozen=True)
class RecordWriter:
    captured_at: str
    segment_bytes: int
    chunk_bytes: int

    def records(
        self,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        originals: list | None,
    ) -> Iterator[bytes]:
        """Yield the serialized records for one page. Record ids are deterministic, so task retries are idempotent."""
        digest = sha1_base32(payload)
        record_id = _record_id(page_id, digest)
        target_uri = url and re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        )
        common = {"WARC-Date": self.captured_at, "WARC-Target-URI": target_uri}
        first_header = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            **common,
            "WARC-Page-ID": page_id,
        }
        first_header |= {
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if original := originals and _find_page_by_payload(payload, originals):
            reference = {
                "WARC-Refers-To": _record_id(original["page_id"], digest),
                "WARC-Profile": _REVISIT_PROFILE,
            }
            yield record_bytes(
                first_header | {"WARC-Type": "revisit"} | reference, _HTTP_HEAD
            )
            return

        message = _HTTP_HEAD + encode_chunked(payload, self.chunk_bytes)
        first_segment, *continuations = _pieces(message, self.segment_bytes)
        yield record_bytes(
            first_header | {"WARC-Segment-Number": 1 if continuations else None},
            first_segment,
        )
        for number, block in enumerate(continuations, start=2):
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page_id, digest, number),
                **common,
            }
            fields |= {
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Number": number,
            }
            fields["WARC-Segment-Total-Length"] = (
                len(message) if number > len(continuations) else None
            )
            yield record_bytes(fields, block)


def record_bytes(fields: dict, block: bytes) -> bytes:
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )


def zero_ended_gzip(record: bytes) -> bytes:
    """Gzip a record so that the output ends with a zero byte.

    A gzip member ends with the high byte of its uncompressed size. If that is nonzero, an empty member is appended.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def parse_archive(
    chunks: Iterator[bytes],
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield each record's header fields (keyed by lowercase name), block and error. Parsing stops at the first error.

    The file may be passed as a single chunk or split at any of its separators. Chunks are consumed lazily.
    """
    stream = BufferedReader(_JoinedReader(chunks))
    if stream.peek().startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.strip():
                yield *_parse_record(line, stream), None
    except FormatError as error:
        yield {}, b"", str(error)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, b"", "damaged compression"


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    return b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in [*_pieces(payload, chunk_bytes), b""]
    )


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body (RFC 9112, section 7.1), discarding chunk extensions and trailer fields."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_line.end() : end])
        position = end + 2
    raise FormatError("broken chunk framing")


def extract_http_body(message: bytes) -> tuple[bytes, bytes]:
    """Return an HTTP message's raw body, and the body with any chunked transfer encoding decoded."""
    if not (blank_line := _BLANK_LINE.search(message)):
        raise FormatError("unfinished HTTP header")
    body = message[blank_line.end() :]
    return body, (
        decode_chunked(body)
        if _CHUNKED_ENCODING.search(message, 0, blank_line.start())
        else body
    )


def sha1_base32(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def parse_sha1_digest(digest_field: str | None) -> str | None:
    """Return the value of a digest field if it is a Base32 SHA-1, otherwise None."""
    match = re.fullmatch("SHA-?1:([A-Z2-7]{32})", (digest_field or "").upper())
    return match[1] if match else None


class _JoinedReader(RawIOBase):
    """A readable stream of byte chunks joined by ``SEPARATOR``."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (bytes_read := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = BytesIO(SEPARATOR + chunk)
        return bytes_read


def _parse_record(version: bytes, stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not version.startswith(b"WARC/"):
        raise FormatError("not a WARC record")
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    if not re.fullmatch("[0-9]{1,10}", length := fields.get("content-length", "")):
        raise FormatError("no content length")
    if len(block := stream.read(int(length))) < int(length):
        raise FormatError("truncated record")
    return fields, block


def _find_page_by_payload(payload: bytes, pages: list[dict]) -> dict | None:
    digest = hashlib.sha256(payload).digest()
    return next((page for page in pages if page["digest"] == digest), None)


def _record_id(page_id: int | None, digest: str, segment: int = 1) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}/{segment}').urn}>"


def _pieces(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]
