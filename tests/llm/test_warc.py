import base64
import gzip
import hashlib
import json
import zlib

import pytest
import zstandard

from sanitas.llm.warc import derive, derived_records, page_text, split_headers

PAGE = (
    "<html><head><title>A &amp; B</title><style>p{}</style><script>var a='<a href=no>';</script></head>"
    "<body><!-- <a href='hidden'> --><p>One  <b>bold</b> word</p><p>café<br>1 < 2</p>"
    "<a class=x href=\"/a?x=1&amp;y=2\">link</a> <A HREF='b'>next</A></body></html>"
)


def response(page, extra="", kind="response"):
    """A made-up stored response."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n" + page.encode("latin-1", "replace")
    head = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://x.example/\r\n"
        f"WARC-Date: 2024-01-01T00:00:00Z\r\nwarc-payload-digest: sha1:ABC\r\n{extra}Content-Length: {len(http)}\r\n\r\n"
    )
    return head.encode() + http + b"\r\n\r\n"


def test_derived_records(spark):
    odd = [None, b"", b"no record", response(PAGE, kind="request"), b"WARC/1.0\r\nWARC-Type: response\r\n\r\n"]
    rows = [(1, response(PAGE), "x"), (1, response(PAGE), "x"), (None, response(""), "x")] + [(9, r, "x") for r in odd]
    out = derive(spark.createDataFrame(rows, "page_id long, record binary, date string"), "page_id").collect()
    assert len(out) == 6 and not [r for r in out if r.page_id == 9]
    meta, text = [next(r for r in out if r.page_id == 1 and r.record_type == kind) for kind in ("metadata", "conversion")]
    for r in (meta, text):
        first, headers, content = split_headers(bytes(r.record))
        content = content[: int(headers["content-length"])]
        assert first == "WARC/1.1" and headers["warc-refers-to"] == r.refers_to == "<urn:uuid:1>"
        assert headers["warc-block-digest"] == "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
        assert r.source_digest == "sha1:ABC" and r.target_uri == "http://x.example/" and r.date.startswith("2024")
        if r is meta:
            about = json.loads(content)
            assert about["title"] == "A & B" and about["links"] == ["/a?x=1&y=2", "b"]
            assert about["source"]["warc-payload-digest"] == "sha1:ABC" and about["http"]["status"].endswith("200 OK")
        else:
            assert content.decode() == "A & B\nOne bold word\ncafé\n1 < 2\nlink next"
    assert derive(spark.createDataFrame([], "page_id long, record binary"), "page_id").count() == 0


def test_unclosed_markup_takes_linear_time():
    assert page_text("a<!--" * 200_000) == "a"
    assert page_text("<script>" * 100_000) == ""
    assert page_text("x" + "<" * 300_000).startswith("x<")


def stored_as_sent(headers, payload):
    """A made-up response, stored as it was sent."""
    http = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
    return b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\n\r\n" + http


def derived(headers, payload):
    """Content of each derived record by its type."""
    rows = derived_records(stored_as_sent(headers, payload))
    return {row[0]: split_headers(row[-1])[2].removesuffix(b"\r\n\r\n").decode() for row in rows}


BODY = "<title>T</title><p>café 1 &lt; 2</p>".encode()
CHUNKED = b"5;x=y\r\n" + BODY[:5] + b"\r\n" + f"{len(BODY) - 5:X}\r\n".encode() + BODY[5:] + b"\r\n0\r\n\r\n"
DEFLATED = zlib.compress(BODY)


@pytest.mark.parametrize("headers,payload", [
    ("Content-Type: text/html\r\nContent-Encoding: gzip", gzip.compress(BODY)),
    ("Content-Type: text/html\r\nContent-Encoding: gzip", gzip.compress(BODY[:9]) + gzip.compress(BODY[9:]) + b"\0\0"),
    ("Content-Type: text/html\r\nContent-Encoding: gzip", BODY),
    ("Content-Encoding: deflate", DEFLATED),
    ("Content-Encoding: deflate", DEFLATED[2:-4]),
    ("Content-Encoding: zstd", zstandard.compress(BODY)),
    ("Transfer-Encoding: chunked", CHUNKED),
    ("Transfer-Encoding: chunked", BODY),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", b"%x\r\n" % len(gzip.compress(BODY)) + gzip.compress(BODY)),
])
def test_encodings_are_undone(headers, payload):
    got = derived(headers, payload)
    assert got["conversion"] == "T\ncafé 1 < 2" and json.loads(got["metadata"])["title"] == "T"


def test_only_text_is_converted():
    assert list(derived("Content-Type: image/png", b"\x89PNG\r\n<title>x</title>")) == ["metadata"]
    assert list(derived("Content-Type: text/html\r\nContent-Encoding: br", b"\x0b")) == ["metadata"]
    assert list(derived("Content-Type: text/html\r\nContent-Encoding: gzip", b"\x1f\x8bbroken")) == ["metadata"]
    plain = "Content-Type: text/plain; charset=utf-8\r\nTransfer-Encoding: chunked"
    assert derived(plain, b"a <b> c\nd")["conversion"] == "a <b> c\nd"
