"""Metadata and plain-text records derived from WARC response records.

Each HTTP response yields a ``metadata`` record (JSON with the source's WARC
and HTTP headers, title and links) and, if it is text, a ``conversion`` record (the
page as plain text).  Responses are stored as they were sent, so chunks are
joined and gzip, deflate and zstd undone first.  Both records refer to the response by its id and keep its target and
date, and all ids follow from the source's, so a repeated run gives the same
records.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whatever is never closed reaches to the end of the page, as in browsers.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|title|blockquote|pre)\b[^<>]*>", re.I)
_TAG = re.compile(r"</?[a-z!][^<>]*>", re.I)
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
_LINK = re.compile(r"""<a\s[^<>]*?\bhref\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""", re.I)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
# Text types, and those of them whose tags are no text. A response without a type counts as a page.
_TEXT_TYPE = re.compile(r"(?:text/|application/(?:[\w.-]+\+)?(?:xml|json|javascript)\s*(?:;|\Z)|\Z)", re.I)
_PAGE_TYPE = re.compile(r"(?:text/(?:html|xml)|application/(?:[\w.-]+\+)?xml)\s*(?:;|\Z)|\Z", re.I)
_CHUNK = re.compile(rb"\s*([0-9a-f]+)[ \t]*(?:;[^\n]*)?\r?\n", re.I)
_SPACES = re.compile(r"[^\S\n]+")

SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, date string, "
    "source_digest string, block_digest string, record binary"
)


def split_headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers by lower-case name, and what follows the empty line."""
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}, body


def page_text(page: str) -> str:
    """The visible text of a page, one line for each block, without empty lines."""
    return _shown_text(_HIDDEN.sub(" ", page))


def _shown_text(shown: str) -> str:
    text = _TAG.sub("", _BREAK.sub("\n", shown))
    lines = (line.strip() for line in _SPACES.sub(" ", html.unescape(text)).split("\n"))
    return "\n".join(filter(None, lines))


def _decoded(payload: bytes, content_type: str) -> str:
    found = _CHARSET.search(content_type.encode()) or _CHARSET.search(payload[:1024])
    try:
        charset = codecs.lookup(found[1].decode()).name if found else "utf-8"
        return payload.decode(charset, "replace")
    except (LookupError, ValueError):
        return payload.decode("utf-8", "replace")


def _joined_chunks(payload: bytes) -> bytes:
    """What a chunked payload carries; one that was stored joined is returned as it is."""
    parts, at = [], 0
    while at < len(payload):
        size = _CHUNK.match(payload, at)
        if not size:
            return b"".join(parts) if parts else payload
        length = int(size[1], 16)
        if not length:
            break
        parts.append(payload[size.end() : size.end() + length])
        at = size.end() + length
    return b"".join(parts)


def _inflated(payload: bytes, bits: int) -> bytes:
    """All of a compressed payload that can be read, every gzip member of it."""
    parts = []
    while payload:
        stream = zlib.decompressobj(bits)
        try:
            parts.append(stream.decompress(payload))
        except zlib.error:
            if not parts:
                raise
            break  # what follows the last member is no compressed data
        payload = stream.unused_data
    return b"".join(parts)


def content_of(payload: bytes, http: dict[str, str]) -> bytes | None:
    """The content of an HTTP payload without its encodings, or None where one is unknown or broken.

    Some crawlers store decoded payloads under the original headers; a
    payload that does not start like its encoding is taken for decoded.
    """
    if "chunked" in http.get("transfer-encoding", "").lower():
        payload = _joined_chunks(payload)
    try:
        for coding in reversed(http.get("content-encoding", "").lower().split(",")):
            coding = coding.strip()
            if coding in ("gzip", "x-gzip"):
                payload = _inflated(payload, 31) if payload.startswith(b"\x1f\x8b") else payload
            elif coding == "deflate":
                # Sent with or without the zlib header.
                try:
                    payload = _inflated(payload, 15)
                except zlib.error:
                    payload = _inflated(payload, -15)
            elif coding == "zstd":
                payload = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
            elif coding not in ("", "identity"):
                return None
    except (zlib.error, zstandard.ZstdError):
        return None
    return payload


def _digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derived_records(record: bytes | None) -> list[tuple]:
    """The derived records of a response, as rows of ``SCHEMA``; none for anything else."""
    version, source, block = split_headers(record or b"")
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or not source.get("warc-record-id"):
        return []
    length = source.get("content-length", "")
    status, http, payload = split_headers(block[: int(length)] if length.isdecimal() else block)
    kind_of_content = http.get("content-type", "").strip()
    content = content_of(payload, http) if _TEXT_TYPE.match(kind_of_content) else None
    page = _decoded(content or b"", kind_of_content)
    tagged = _PAGE_TYPE.match(kind_of_content)
    shown = _HIDDEN.sub(" ", page) if tagged else ""
    title = _TITLE.search(shown)
    about = {
        "source": source,
        "http": {"status": status, "headers": http},
        "title": html.unescape(title[1]).strip() if title else None,
        "links": [html.unescape(a or b or c) for a, b, c in _LINK.findall(shown)],
    }
    derived = [("metadata", "application/json", json.dumps(about, ensure_ascii=False))]
    if content is not None:
        derived.append(("conversion", "text/plain; charset=utf-8", _shown_text(shown) if tagged else page))
    made = []
    for kind, content_type, text in derived:
        content = text.encode("utf-8", "replace")
        source_id, target, date = source["warc-record-id"], source.get("warc-target-uri", ""), source.get("warc-date", "")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
        source_digest = source.get("warc-payload-digest") or source.get("warc-block-digest") or _digest(payload)
        headers = {
            "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source_id, "WARC-Target-URI": target,
            "WARC-Date": date, "WARC-Block-Digest": _digest(content), "Content-Type": content_type, "Content-Length": len(content),
        }
        head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
        whole = head.encode("utf-8", "replace") + content + b"\r\n\r\n"
        made.append((kind, record_id, source_id, target, date, source_digest, headers["WARC-Block-Digest"], whole))
    return made


def derive(records: DataFrame, id_col: str, record_col: str = "record") -> DataFrame:
    """``id_col`` and the columns of ``SCHEMA``: two rows for each text response in ``records``.

    ``record_col`` holds one whole WARC record.  Responses that are no text, or
    whose encoding is unknown or broken, yield only metadata.  Records that are null, broken
    or no responses yield nothing; repeated ones yield the same rows again.
    Joined in any order, the ``record`` values form a WARC file.
    """
    id_type = records.schema[id_col].dataType.simpleString()

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["id", *(part.split()[0] for part in SCHEMA.split(", "))]
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                rows = [(i, *row) for i, record in zip(part["id"], part["record"]) for row in derived_records(record)]
                yield pd.DataFrame(rows, columns=names)

    rows = records.select(F.col(id_col).cast("string").alias("id"), F.col(record_col).alias("record"))
    out = rows.mapInPandas(convert, f"id string, {SCHEMA}")
    return out.select(F.col("id").cast(id_type).alias(id_col), *out.columns[1:])
