"""Serialize and parse individual WARC 1.1 records for HTML pages."""

import base64
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote, unquote

RESPONSE, REVISIT = "response", "revisit"

_END_OF_HEADERS = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """An archived page. A revisit record has no `html` but keeps the original's size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    html: str | None


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit if another page, `original_id`, has the payload."""
    digest = _digest(payload)
    is_revisit = original_id not in (None, page_id)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        # WARC-Target-URI cannot distinguish a space from a literal %20; this encoding is lossless.
        "Page-URL": url and quote(url, safe="/:"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original_id, digest)
        headers["Refers-To-Page-ID"] = original_id
    return _format_headers("WARC/1.1", headers) + block + _END_OF_HEADERS


def parse_record(content: bytes) -> Record:
    """Parse one record, raising `ValueError` if a response's payload does not match its digest."""
    headers, body = _split_headers(content)
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == RESPONSE
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id = headers.get("Page-ID")
    original_id = headers.get("Refers-To-Page-ID")
    return Record(
        page_id=page_id and int(page_id),
        url=unquote(headers["Page-URL"]) if "Page-URL" in headers else None,
        record_type=headers["WARC-Type"],
        refers_to=original_id and int(original_id),
        payload_bytes=(
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        payload_digest=digest,
        html=payload.decode(errors="replace") if is_response else None,
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _END_OF_HEADERS


def _split_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = content.partition(_END_OF_HEADERS)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
