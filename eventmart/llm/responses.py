"""Parse an archived HTTP response into its status, headers, payload, page text and links.

Every pattern stops at the next tag or consumes the rest of the page, so malformed markup cannot
cause repeated rescanning.
"""

import re
import zlib
from html import unescape

_MAX_DECOMPRESSED_BYTES = 1 << 28

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(r"HTTP/\S+ +(\d{3})", re.ASCII)
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)

_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_INVISIBLE_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TITLE = re.compile(rf"<title\b{_ATTRIBUTES}>([^<]*)", re.IGNORECASE)
_ANCHOR = re.compile(rf"<a(\s{_ATTRIBUTES})>([^<]*)", re.IGNORECASE)
_HREF = re.compile(
    r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE
)
# In URLs, only decode entities that end in a semicolon, so "&copy=1" stays a query parameter.
_BARE_AMPERSAND = re.compile(r"&(?!#?\w+;)")
# Elements that start a new line.
_BLOCK_TAG = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header"
    rf"|hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b{_ATTRIBUTES}>",
    re.IGNORECASE,
)
_TAG = re.compile(rf"<[A-Za-z/!?]{_ATTRIBUTES}>")
# No code point needs this many digits, and an entity with thousands would make unescape raise.
_OVERLONG_NUMERIC_ENTITY = re.compile(r"&#[0-9]{32,};?")

RESPONSE_SCHEMA = (
    "struct<status: int, headers: array<struct<name: string, value: string>>, payload_start: int,"
    " title: string, links: array<struct<url: string, text: string>>, text: string,"
    " problem: string>"
)


def parse_response(block: bytes) -> dict:
    """Return the ``RESPONSE_SCHEMA`` fields. If ``text`` is missing, ``problem`` explains why."""
    header_end = _HEADER_END.search(block)
    header_text = block[: header_end.start()].decode("latin-1") if header_end else ""
    if not (status := _STATUS.match(header_text)):
        return {"payload_start": 0, "problem": "not an HTTP response"}
    fields = (line.partition(":") for line in header_text.split("\n")[1:])
    headers = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    response = {
        "status": int(status[1]),
        "headers": headers,
        "payload_start": header_end.end(),
    }
    headers_by_name = {name.lower(): value.lower() for name, value in headers}
    return response | _parse_payload(block[header_end.end() :], headers_by_name)


def parse_page(page: str) -> dict:
    """Extract a page's ``title``, ``links`` and visible ``text`` (one line per block element)."""
    page = _INVISIBLE_MARKUP.sub("", page)
    title = _TITLE.search(page)
    links = [
        (
            _to_plain_text(_BARE_AMPERSAND.sub("&amp;", href[href.lastindex])),
            _to_plain_text(label),
        )
        for attributes, label in _ANCHOR.findall(page)
        if (href := _HREF.search(attributes))
    ]
    lines = (
        _to_plain_text(_TAG.sub("", part)) for part in _BLOCK_TAG.split(page) if part
    )
    text = "\n".join(filter(None, lines))
    return {"title": title and _to_plain_text(title[1]), "links": links, "text": text}


def _parse_payload(payload: bytes, headers: dict[str, str]) -> dict:
    content_type = headers.get("content-type", "text/html")
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return {"problem": "not text"}
    if "chunked" in headers.get("transfer-encoding", ""):
        payload = _dechunk(payload)
    if headers.get("content-encoding", "identity") not in ("", "identity"):
        decompressor = zlib.decompressobj(wbits=47)
        try:
            payload = decompressor.decompress(payload, _MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            return {"problem": "unreadable content encoding"}
        if decompressor.unconsumed_tail:
            return {"problem": "inflates beyond memory"}
    text = _decode_payload(payload, content_type)
    return {"text": text} if content_type.startswith("text/plain") else parse_page(text)


def _dechunk(payload: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the payload but keep the header; such payloads are returned unchanged.
    """
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(payload, offset)) and (
        length := int(size_match[1], 16)
    ):
        offset = min(size_match.end() + length, len(payload))
        chunks.append(payload[size_match.end() : offset])
    return b"".join(chunks) if size_match or chunks else payload


def _decode_payload(payload: bytes, content_type: str) -> str:
    charset = _CHARSET.search(content_type) or _CHARSET.search(
        payload[:1024].decode("latin-1")
    )
    if charset and charset[1] != "utf-8":
        try:
            return (
                payload.decode(charset[1], "replace").encode(errors="replace").decode()
            )
        except (LookupError, UnicodeError):
            pass
    return payload.decode("utf-8-sig", "replace")


def _to_plain_text(markup: str) -> str:
    if "&" in markup:
        markup = unescape(_OVERLONG_NUMERIC_ENTITY.sub("\ufffd", markup))
    return " ".join(markup.split())
