"""Metadata and plain-text records derived from WARC response records.

For every response there is a ``metadata`` record with its HTTP headers (names
and values in their order), title and links as JSON, and a ``conversion``
record with the page's text.  Both name the response they refer to, keep its
URI, date and digests, and have ids that follow from its id, so that a repeated
run derives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Headers of a response that its derivatives repeat.
KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID")
COLUMNS = ("refers_to", "target_uri", "warc_type", "record_id", "warc_date", "source_digest", "block_digest", "content", "record")

HIDDEN = re.compile(r"<(!--|(?:script|style|noscript|template|head)\b)", re.I)
HIDDEN_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "head")} | {"!--": re.compile("-->")}
BLOCKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|blockquote|pre|main|aside)\b[^>]*>", re.I)
TAGS = re.compile(r"<[a-zA-Z/!?][^>]*>")
TITLE, TITLE_END = re.compile(r"<title\b[^>]*(>|\Z)", re.I), re.compile(r"</title\s*>", re.I)
#: A link's address, or the end of an anchor without one.
LINKS = re.compile(r"""<a\b[^>]*?(?:\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))|>|\Z)""", re.I)
#: The line before each part of a chunked body.
CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_head(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers in their order and body of a WARC record or an HTTP message."""
    head, _, body = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    headers = [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]
    return first, headers, body


def header(headers: list[tuple[str, str]], name: str) -> str | None:
    """The values of a header joined by commas, whatever the case of its name; None if it is missing."""
    values = [value for own, value in headers if own.lower() == name.lower()]
    return ", ".join(values) if values else None


def unchunked(body: bytes) -> bytes:
    """A chunked body's content, as far as it goes; other bodies as they are."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size[1], 16)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
        if not length:
            break
    return b"".join(parts) if at else body


def inflated(body: bytes, raw: bool) -> bytes:
    """A compressed body's content, as far as it is intact; other bodies as they are."""
    parts, rest = [], body
    while rest:
        stream = zlib.decompressobj(-15 if raw else 47)
        try:
            for at in range(0, len(rest), 1 << 14):
                parts.append(stream.decompress(rest[at:at + (1 << 14)]))
                if stream.eof:
                    break
        except zlib.error:
            break
        rest = stream.unused_data + rest[at + (1 << 14):] if stream.eof else b""
    return b"".join(parts) if parts else body


def decoded(body: bytes, headers: list[tuple[str, str]]) -> bytes:
    """A body without its transfer and content encodings.

    Crawlers often store bodies decoded but keep the headers, so a body that
    isn't encoded as they say stays as it is.  In an encoding that can't be
    undone here (such as br) it counts as empty.
    """
    codings = f"{header(headers, 'Content-Encoding') or ''},{header(headers, 'Transfer-Encoding') or ''}".lower().split(",")
    for coding in map(str.strip, reversed(codings)):
        if coding == "chunked":
            body = unchunked(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            body = inflated(body, coding == "deflate" and body[:1] != b"\x78")
        elif coding not in ("", "identity") and "\ufffd" in body.decode("utf-8", "replace"):
            return b""
    return body


def make_record(kind: str, headers: dict[str, str], content_type: str, block: bytes) -> bytes:
    """A WARC 1.1 record with its length and digest, ended by two empty lines."""
    fields = {"WARC-Type": kind, **headers, "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def without_hidden(page: str) -> str:
    """The page without comments, scripts and the like; those that nothing closes stay."""
    parts, start, at, open_ended = [], 0, 0, set()
    while found := HIDDEN.search(page, at):
        name, at = found[1].lower(), found.end()
        end = None if name in open_ended else HIDDEN_ENDS[name].search(page, at)
        if end:
            parts.append(page[start:found.start()])
            start = at = end.end()
        else:
            open_ended.add(name)  # no need to look for its end again
    return " ".join([*parts, page[start:]])


def page_title(page: str) -> str | None:
    start = TITLE.search(page)
    end = TITLE_END.search(page, start.end()) if start and start[1] else None
    return html.unescape(page[start.end():end.start()]).strip() if end else None


def page_links(page: str) -> list[str]:
    return [html.unescape(next(filter(None, found.groups()), "")) for found in LINKS.finditer(page) if found.lastindex]


def page_text(page: str) -> str:
    """The text of a page: a line for each block, without markup, scripts and repeated spaces."""
    shown = without_hidden(page)
    last = shown.rfind(">") + 1  # no tag ends after it
    text = html.unescape(TAGS.sub("", BLOCKS.sub("\n", shown[:last])) + shown[last:])
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def derive(record: bytes | None) -> list[tuple]:
    """The derivatives of one record as values of ``COLUMNS``; none unless it is a response with an id."""
    first, headers, rest = split_head(record or b"")
    source = header(headers, "WARC-Record-ID")
    length = header(headers, "Content-Length") or ""
    if not first.startswith("WARC/") or header(headers, "WARC-Type") != "response" or not source or not length.isdigit():
        return []
    status, http, body = split_head(rest[:int(length)])
    charset, plain = CHARSET.search(header(http, "Content-Type") or ""), decoded(body, http)
    try:
        page = plain.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = plain.decode("utf-8", "replace")
    about = {"status": status, "headers": http, "title": page_title(page), "links": page_links(page)}
    payload = header(headers, "WARC-Payload-Digest") or digest(body)
    rows = []
    for kind, content_type, content in (("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
                                        ("conversion", "text/plain; charset=utf-8", page_text(page))):
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
        block = content.encode("utf-8", "replace")
        kept = {name: value for name in KEPT if (value := header(headers, name)) is not None}
        linked = {"WARC-Record-ID": own, "WARC-Refers-To": source, **kept, "WARC-Source-Payload-Digest": payload}
        rows.append((source, header(headers, "WARC-Target-URI"), kind, own, header(headers, "WARC-Date"), payload, digest(block),
                     block.decode("utf-8"), make_record(kind, linked, content_type, block)))
    return rows


def derivative_records(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Two rows for every response record: its metadata and its text, each also as a complete WARC record.

    ``source_digest`` is the response's payload digest, computed if it has
    none.  NULL, damaged and other records have no derivatives; repeated ones
    have repeated derivatives.  Other columns are ignored.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = [row for record in batch.column(0)[at:at + 256] for row in derive(record.as_py())]
                if rows:
                    kinds = [pa.string()] * 8 + [pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], list(COLUMNS))

    return responses.select(F.col(record_col).cast("binary")).mapInArrow(
        build, ", ".join(f"{name} {'binary' if name == 'record' else 'string'}" for name in COLUMNS))
