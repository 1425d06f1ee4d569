"""Serialize and parse WARC 1.1 response and revisit records. The `Page-ID` header is an extension to the standard."""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class Page(NamedTuple):
    """Identifies a single capture of a payload."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The header-safe target URI, with spaces and control characters percent-encoded."""
        return _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), self.url or _DEFAULT_URL
        )

    def record_id(self, digest: str) -> str:
        """Derive a deterministic record id from the content, so any task can reference it and retries reproduce it."""
        return uuid5(NAMESPACE_URL, f"{self.target} {self.page_id} {digest}").urn


class Record(NamedTuple):
    """A parsed record. A revisit has no `payload`, only its size, its digest and a reference to the response record."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    date: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to_record: str | None
    refers_to: int | None


RECORD_FIELDS = (
    "record_id string, record_type string, page_id bigint, url string, date string, payload binary, "
    "payload_bytes bigint, payload_digest string, refers_to_record string, refers_to bigint"
)


def format_record(
    page: Page, payload: bytes, date: str, original: Page | None
) -> tuple[str, bytes]:
    """Return the id and serialized bytes of a page's response record, or its revisit record if `original` is given."""
    digest = _digest(payload)
    record_id = page.record_id(digest)
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original.record_id(digest)}>",
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def parse_records(data: bytes) -> Iterator[Record]:
    """Yield the records in `data`. Raises ValueError if a record is truncated or does not match its digest."""
    offset = 0
    while offset < len(data):
        headers, block_start = _parse_headers(data, offset)
        block_end = block_start + int(headers["content-length"])
        if not data.startswith(b"WARC/", offset) or not data.startswith(
            _BLANK_LINE, block_end
        ):
            raise ValueError(f"no whole WARC record starts at offset {offset}")
        yield _build_record(headers, data[block_start:block_end])
        offset = block_end + len(_BLANK_LINE)


def _build_record(headers: Mapping[str, str], block: bytes) -> Record:
    http_headers, body_offset = _parse_headers(block, 0)
    payload = None if headers["warc-type"] == "revisit" else block[body_offset:]
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if payload is not None and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    return Record(
        record_id=headers["warc-record-id"].strip("<>"),
        record_type=headers["warc-type"],
        page_id=int(headers["page-id"]) if "page-id" in headers else None,
        url=headers["warc-target-uri"],
        date=headers["warc-date"],
        payload=payload,
        payload_bytes=(
            int(http_headers["content-length"]) if payload is None else len(payload)
        ),
        payload_digest=digest,
        refers_to_record=headers.get("warc-refers-to", "").strip("<>") or None,
        refers_to=(
            int(headers["refers-to-page-id"])
            if "refers-to-page-id" in headers
            else None
        ),
    )


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Return the headers keyed by lowercase name, and the offset of the body."""
    end = data.index(_BLANK_LINE, start)
    fields = (
        line.partition(":") for line in data[start:end].decode().split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, end + len(
        _BLANK_LINE
    )
