"""Format and parse individual WARC 1.1 records and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import string
import uuid
import zlib
from datetime import datetime
from urllib.parse import quote

GZIP = 16 + zlib.MAX_WBITS
NO_URL = "about:blank"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_HEAD = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)[^\r\n]*\r\n")


def format_record(page: dict, captured_at: datetime) -> tuple[bytes, dict]:
    """Return the serialised WARC record and the index entry for a page.

    A page with an `original` (its `page_id` and `url`) becomes a revisit record, which has the HTTP
    headers and the payload digest but omits the payload.
    """
    payload = page["payload"]
    original = page["original"]
    digest = f"sha1:{_payload_digest(payload)}"
    url = _target_uri(page["url"])
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if original else payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>" if original else _response_id(page, digest)
        ),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _SAME_PAYLOAD,
            "WARC-Refers-To": _response_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": fields["WARC-Date"],
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    entry = {
        "url": url,
        "mime": "warc/revisit" if original else "text/html",
        "status": "200",
        "digest": digest,
    }
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block), entry


def format_cdxj_line(entry: dict, captured_at: datetime) -> str:
    """Format a CDXJ line: SURT key (host reversed, so a site's pages sort together), timestamp and JSON entry."""
    url_key = entry["url"].lower()
    if parts := re.match(r"https?://(?:www\.)?([^/?#]*)([^#]*)", url_key):
        url_key = f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
    return f"{url_key} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def parse_index_line(line: bytes) -> tuple[str, str, int, int] | None:
    """Parse a CDXJ or 11-field CDX line into (URL, filename, offset, length); return None for a header or blank line."""
    text = line.decode(errors="replace").strip()
    if not text or text.startswith(("!", "CDX ")):
        return None
    _, _, rest = text.split(" ", 2)
    if rest.startswith("{"):
        entry = json.loads(rest)
        return (
            entry.get("url"),
            entry["filename"],
            int(entry["offset"]),
            int(entry["length"]),
        )
    url, *_, length, offset, filename = rest.split(" ")
    return url, filename, int(offset), int(length)


def parse_record(data: memoryview) -> dict:
    """Parse one record, optionally gzipped. Raise `ValueError` if it is truncated or fails its SHA-1 digest check."""
    version, fields, body = _parse_message(
        zlib.decompress(data, GZIP) if data[:2] == b"\x1f\x8b" else bytes(data)
    )
    if not version.startswith("WARC/") or len(body) < int(fields["content-length"]):
        raise ValueError("the index points at something other than a whole record")
    http_headers = {}
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _parse_message(payload)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        size = _number(http_headers.get("content-length"))
        digest = declared_digest.upper() or None
    else:
        raw_payload = payload
        payload = (
            _decode_chunked(payload)
            if "chunked" in http_headers.get("transfer-encoding", "")
            else payload
        )
        size = len(payload)
        digest = _payload_digest(payload)
        if (
            algorithm == "sha1"
            and len(declared_digest) == len(digest)
            and digest != declared_digest.upper() != _payload_digest(raw_payload)
        ):
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} does not match its digest"
            )
    return {
        "page_id": _number(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _number(fields.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its start line, header fields (keyed by lowercase name) and body."""
    header, *body = _HEAD_END.split(message, maxsplit=1)
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\n")
    fields = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    return start_line, fields, b"".join(body)


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body as is if the crawler decoded it but kept the header."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEAD.match(body, offset):
        offset = chunk_header.end() + int(chunk_header[1], 16)
        if offset == chunk_header.end():
            return b"".join(chunks)
        if offset > len(body):
            break
        chunks.append(body[chunk_header.end() : offset])
    return body


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else NO_URL


def _response_id(page: dict, digest: str) -> str:
    """Return a deterministic record id, so that tasks writing revisit records can derive it independently."""
    name = f"{page['page_id']} {digest} {_target_uri(page['url'])}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _number(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
