"""Metadata and plain-text records derived from the response records of web archives.

Each response gives a metadata record with all its own headers, the HTTP status and headers and
digests, and, if it holds a page or text, a conversion record with the text. Both refer to the
response by its identifier, and the metadata names the conversion. Identifiers are made from
that of the response, so a task that runs again makes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.llm.html_tree import read_page

_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_NO_TEXT = {"head"}
SCHEMA = "source_id string, record_id string, type string, target_uri string, block_digest string, record binary"


def _head(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers and the rest of a record or an HTTP message."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return first, [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines) if k.strip()], rest


def _value(headers: list[tuple[str, str]], name: str) -> str:
    return next((v for k, v in headers if k.lower() == name), "")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _unchunked(body: bytes) -> bytes:
    """The body of a chunked message; one that is not chunked after all, or is cut off, as far as it goes."""
    parts, at = [], 0
    while match := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        size = int(match[1], 16)
        parts.append(body[match.end() : match.end() + size])
        at = match.end() + size + 2
        if not size:
            break
    return b"".join(parts) if parts else body


def _content(headers: list[tuple[str, str]], body: bytes) -> bytes:
    """The message body without transfer and content codings; as it is if it cannot be decoded."""
    if _value(headers, "transfer-encoding").lower() == "chunked":
        body = _unchunked(body)
    try:
        coding = _value(headers, "content-encoding").lower()
        return gzip.decompress(body) if coding == "gzip" else zlib.decompress(body) if coding == "deflate" else body
    except (OSError, EOFError, zlib.error):
        return body


def _plain_text(kind: str, content: bytes) -> str | None:
    """All text of a page, a block on each line, or None if the content is neither page nor text."""
    if not kind.startswith(("text/", "application/xhtml")):
        return None
    charset = _CHARSET.search(kind.encode()) or _CHARSET.search(content[:2048])
    try:
        text = content.decode(charset[1].decode() if charset else "utf-8", "replace")
    except (LookupError, ValueError):  # no such coding, or none for texts
        text = content.decode("utf-8", "replace")
    if "html" not in kind:
        return text
    nodes, blocks = read_page(text)
    return "\n".join(block for node, block in blocks if nodes[node].tag not in _NO_TEXT)


def _record(kind: str, record_id: str, source: list[tuple[str, str]], content_type: str, block: bytes, **more: str) -> bytes:
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": _value(source, "warc-record-id"), "WARC-Target-URI": _value(source, "warc-target-uri"),
        "WARC-Date": _value(source, "warc-date"), **{k.replace("_", "-"): v for k, v in more.items()}, "WARC-Block-Digest": digest(block),
        "Content-Type": content_type, "Content-Length": str(len(block)),
    }
    return "".join(["WARC/1.0\r\n", *(f"{k}: {v}\r\n" for k, v in headers.items() if v), "\r\n"]).encode() + block + b"\r\n\r\n"


def derivatives(record: bytes) -> list[dict]:
    """The records derived from one record; none unless it is a response with an identifier."""
    first, source, block = _head(record)
    source_id = _value(source, "warc-record-id")
    if not first.startswith("WARC/") or _value(source, "warc-type").lower() != "response" or not source_id:
        return []
    length = _value(source, "content-length")
    block = block[: int(length)] if length.isascii() and length.isdigit() else block.removesuffix(b"\r\n\r\n")
    status, http, body = _head(block)
    text = _plain_text(_value(http, "content-type").lower() or "text/html", _content(http, body))
    made = lambda kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
    found = []
    if text is not None:
        found.append(("conversion", _record("conversion", made("conversion"), source, "text/plain", text.encode())))
    about = {
        "source": source, "status": status, "headers": http, "payload_digest": digest(body), "block_digest": digest(block),
        "digest_matches": {"": None, digest(block): True}.get(_value(source, "warc-block-digest"), False), "conversion": made("conversion") if found else None,
    }
    found.append(("metadata", _record("metadata", made("metadata"), source, "application/json", json.dumps(about, ensure_ascii=False).encode())))
    uri = _value(source, "warc-target-uri")
    return [{"source_id": source_id, "record_id": made(kind), "type": kind, "target_uri": uri, "block_digest": _value(_head(r)[1], "warc-block-digest"), "record": r} for kind, r in found]


def derive(responses: DataFrame) -> DataFrame:
    """The derived records of all response records (record binary), as rows of ``SCHEMA``.

    Null, broken and other records give none, and repeated ones give theirs each time. Other
    columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):  # the records of a few responses at a time
                rows = [d for r in batch.column("record").slice(at, 64).to_pylist() if r for d in derivatives(r)]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([(c.split()[0], pa.binary() if "binary" in c else pa.string()) for c in SCHEMA.split(", ")]))

    return responses.select("record").mapInArrow(scan, SCHEMA)
