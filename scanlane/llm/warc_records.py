"""WARC 1.1 records (ISO 28500) for web pages, each compressed as a separate gzip member.

Encoding is deterministic: every header is derived from the page, so the same page always produces the same bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Extension headers, as allowed by the standard: the record's page id and, for a revisit, the original's page id.
_PAGE_ID_HEADER = "WARC-Page-ID"
_ORIGINAL_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "urn:x-page:unknown"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"


class OriginalRecord(NamedTuple):
    """The page whose response record stores the payload that revisit records refer to."""

    page_id: int
    url: str | None


class RecordEncoder(NamedTuple):
    """Encodes gzip-compressed WARC records with `date` as their capture timestamp."""

    date: str
    level: int

    def info(self, file_name: str) -> bytes:
        """Encode the warcinfo record that starts a file."""
        headers = {
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        block = b"software: scanlane\r\nformat: WARC File Format 1.1\r\n"
        return self._member(
            "warcinfo", _record_id(file_name, self.date), headers, block
        )

    def page(
        self,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        duplicate_index: int,
        original: OriginalRecord | None,
    ) -> bytes:
        """Encode a response record, or a revisit record if `original` is given.

        `duplicate_index` is the number of earlier rows with the same page id and payload.
        """
        digest = _digest(payload)
        block = _HTTP_HEADER_TEMPLATE % len(payload)
        record_id = _record_id(page_id, digest, duplicate_index)
        headers = {
            "WARC-Target-URI": _escape_uri(url),
            _PAGE_ID_HEADER: page_id,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
        }
        if original is None:
            return self._member("response", record_id, headers, block + payload)
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original.page_id, digest, 0),
            "WARC-Refers-To-Target-URI": _escape_uri(original.url),
            "WARC-Refers-To-Date": self.date,
            _ORIGINAL_PAGE_ID_HEADER: original.page_id,
        }
        return self._member("revisit", record_id, headers, block)

    def _member(
        self,
        record_type: str,
        record_id: str,
        headers: Mapping[str, object],
        block: bytes,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
            **headers,
        }
        fields |= {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
        lines = [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
        record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
        return gzip.compress(record, self.level, mtime=0)


def read_pages(gzip_file: BinaryIO) -> Iterator[dict]:
    """Stream the response and revisit records of a file. Raises `ValueError` on a block digest mismatch."""
    stream = gzip.GzipFile(fileobj=gzip_file, mode="rb")
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record but found {version[:40]!r}")
        lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        headers = dict(line.decode().split(": ", 1) for line in lines)
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(headers, block)


def _parse_page(headers: Mapping[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    url = headers["WARC-Target-URI"]
    is_revisit = headers["WARC-Type"] == "revisit"
    return {
        "page_id": (
            int(headers[_PAGE_ID_HEADER]) if _PAGE_ID_HEADER in headers else None
        ),
        "url": None if url == _PLACEHOLDER_URL else url,
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": int(headers[_ORIGINAL_PAGE_ID_HEADER]) if is_revisit else None,
        "payload_bytes": (
            int(http_headers.rpartition(b"Content-Length: ")[2])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": None if is_revisit else payload,
    }


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key_parts))).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode characters that are unsafe in a header, or return a placeholder for a missing URL."""
    return quote(url, safe=_URI_SAFE_CHARS) if url else _PLACEHOLDER_URL
