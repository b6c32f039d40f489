"""Derivatives of invented response records: links, digests, text and odd records."""

from __future__ import annotations

import gzip
import json
import time
import zlib

import pytest

from netpulse.llm.warc import derivative_records, derive, digest, make_record, page_links, page_text, page_title, split_head

PAGE = ('<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><script>var t="</p>";</script>'
        "<h1>Über  uns</h1><p>One <b>two</b>three<br>4 &lt; 5</p><a href='/x?a=1&amp;b=2'>link</a><a href=y>z</a></body></html>")


def response(number, page=PAGE, **more):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nServer: test\r\n\r\n" + page.encode()
    headers = {"WARC-Record-ID": f"<urn:uuid:{number}>", "WARC-Target-URI": f"http://example.org/{number}", "WARC-Date": "2026-01-01T00:00:00Z", **more}
    return make_record("response", headers, "application/http; msgtype=response", http)


def test_derivatives(spark):
    good, other = response(1), make_record("request", {"WARC-Record-ID": "<urn:uuid:9>"}, "application/http", b"GET / HTTP/1.1\r\n\r\n")
    records = [good, response(2, "", **{"WARC-Payload-Digest": "sha1:KEPT"}), None, b"", b"junk", other, good[:20], response(3, "long text " * 100_000)]
    docs = spark.createDataFrame([(r, "clash") for r in records], "record binary, content string")
    got = {(r.refers_to, r.warc_type): r for r in derivative_records(docs).collect()}
    assert set(got) == {(f"<urn:uuid:{n}>", kind) for n in (1, 2, 3) for kind in ("metadata", "conversion")}
    text, about = got["<urn:uuid:1>", "conversion"], got["<urn:uuid:1>", "metadata"]
    assert text.content == "Über uns\nOne twothree\n4 < 5\nlinkz"
    assert json.loads(about.content) == {"status": "HTTP/1.1 200 OK", "headers": [["Content-Type", "text/html"], ["Server", "test"]],
                                         "title": "A & B", "links": ["/x?a=1&b=2", "y"]}
    assert got["<urn:uuid:2>", "conversion"].source_digest == "sha1:KEPT" and text.source_digest == digest(PAGE.encode())
    assert len(got["<urn:uuid:3>", "conversion"].content) == 999_999
    for r in got.values():
        first, headers, rest = split_head(bytes(r.record))
        headers = dict(headers)
        block = rest[:int(headers["Content-Length"])]
        assert first == "WARC/1.1" and rest == block + b"\r\n\r\n" and block.decode() == r.content
        assert headers["WARC-Refers-To"] == r.refers_to and headers["WARC-Block-Digest"] == digest(block) == r.block_digest
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (r.target_uri, r.warc_date)
    assert {r.record_id for r in got.values()} == {r.record_id for r in derivative_records(docs).collect()}
    assert derivative_records(docs.limit(0)).count() == 0


def test_text_of_fragments():
    assert page_text("") == "" and page_text("a < b") == "a < b" and page_text("<p>x") == "x"


def test_repeated_headers_and_encoded_bodies():
    page = "<p>Café".encode("latin-1") * 9000
    packed = gzip.compress(page[:700]) + gzip.compress(page[700:])
    chunks = b"".join(b"%x;a=b\r\n%s\r\n" % (len(c), c) for c in (packed[:50], packed[50:])) + b"0\r\n\r\n"
    for head, body in ((b"content-encoding: gzip\r\ntransfer-encoding: chunked", chunks), (b"Content-Encoding: gzip", page),
                       (b"Content-Encoding: deflate", zlib.compress(page)), (b"Content-Encoding: deflate", zlib.compress(page, wbits=-15)),
                       (b"Transfer-Encoding: chunked", page)):
        http = b"HTTP/1.1 200 OK\r\ncontent-type: text/html; charset=iso-8859-1\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n" + head + b"\r\n\r\n" + body
        about, text = derive(make_record("response", {"warc-record-id": "<urn:uuid:5>"}, "application/http", http))
        assert text[7] == "\n".join(["Café"] * 9000)
        assert json.loads(about[7])["headers"][1:3] == [["Set-Cookie", "a=1"], ["Set-Cookie", "b=2"]]


@pytest.mark.parametrize("damage", ["<!--", "<script>", "<a ", "<a", "<title", "<title>", "<p ", "</head", "<a href=", "<head> <!-- x"])
def test_damaged_pages_take_linear_time(damage):
    """Invented pages of 3 MB with nothing but one unclosed piece of markup."""
    page = damage * (3_000_000 // len(damage))
    start = time.process_time()
    page_text(page), page_title(page), page_links(page)
    assert time.process_time() - start < 10


def test_unclosed_markup_stays_and_later_ends_count():
    assert page_text("a<script>b<!-- c -->d") == "ab d"
    assert page_text("a<style>x</style >b<style>c<script>y</SCRIPT>d") == "a bc d"
    assert page_text("x < y <b>z</b> <i") == "x < y z <i"
    assert page_links("<a name=x><a class=b href = '/1'>t</a><a href=2><A HREF=\"3>4\">") == ["/1", "2", "3>4"]
    assert (page_title("<title>a"), page_title("<TITLE lang=en> a &gt; b</title >"), page_title("<title")) == (None, "a > b", None)
