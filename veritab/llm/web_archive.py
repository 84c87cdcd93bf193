"""Derive metadata and plain-text records from archived web responses.

Each WARC ``response`` record becomes a ``metadata`` record with what is known
of the response and a ``conversion`` record with the page's plain text.  Both
name the response in ``WARC-Refers-To`` and carry its address, date and
digests, so a text can always be traced to its source.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

DERIVED = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
           "source_payload_digest string, source_block_digest string, source_headers map<string,string>, "
           "block_digest string, record binary, problem string")
DERIVED_ARROW = pa.schema([
    ("record_id", pa.string()), ("warc_type", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
    ("warc_date", pa.string()), ("source_payload_digest", pa.string()), ("source_block_digest", pa.string()),
    ("source_headers", pa.map_(pa.string(), pa.string())), ("block_digest", pa.string()), ("record", pa.binary()),
    ("problem", pa.string()),
])
#: Elements whose content is no text, and elements that end a line.
UNSHOWN = re.compile(r"<(script|style|noscript|template|title)\b[^<>]*>|<!--", re.I | re.A)
#: What ends each of them, by the element's name; comments have none.
CLOSE = {None: re.compile("-->")} | {name: re.compile(f"</{name}", re.I | re.A) for name in ("script", "style", "noscript", "template", "title")}
LINE_END = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav"
                      r"|ol|p|pre|section|table|td|th|tr|ul)\b[^<>]*>", re.I)
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\r\n]*)?\r\n")
TAG = re.compile(r"<[/!?A-Za-z][^<>]*>")
#: Media types that hold text; a response without a type counts as text unless it has a zero byte near its start.
TEXT_TYPE = re.compile(r"\s*(?:text/|application/(?:[\w.-]+\+)?(?:xml|json)\b)", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)


def plain_text(page: str) -> str:
    """The text of an HTML page, one line per block element, without scripts, styles and comments."""
    kept, at = [], 0
    while found := UNSHOWN.search(page, at):
        kept.append(page[at:found.start()])
        close = CLOSE[found[1] and found[1].lower()].search(page, found.end())
        if not close:
            at = len(page)
            break
        at = close.end() if found[1] is None else (page.find(">", close.end()) + 1 or len(page))
    kept.append(page[at:])
    text = html.unescape(TAG.sub("", LINE_END.sub("\n", "".join(kept))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def _headers(lines: list[bytes]) -> dict[str, str]:
    """Header fields by name as written; a repeated field is joined by commas."""
    found: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found[name.strip()] = f"{found[name.strip()]}, {value.strip()}" if name.strip() in found else value.strip()
    return found


def _digest(data: bytes) -> str:
    return "sha256:" + hashlib.sha256(data).hexdigest()


def _unchunked(data: bytes) -> bytes:
    """The content of a chunked body; archives that store it joined already leave no chunk sizes, and it stays as it is."""
    parts, at = [], 0
    while found := CHUNK_SIZE.match(data, at):
        size = int(found[1], 16)
        parts.append(data[found.end():found.end() + size])
        at = found.end() + size + 2
        if not size or at >= len(data):
            return b"".join(parts)
    return b"".join(parts) if parts else data


def _unpacked(data: bytes, coding: str) -> bytes | None:
    """The content behind one content coding, as far as it can be read; null for an unknown coding."""
    if coding in ("", "identity"):
        return data
    if coding in ("gzip", "x-gzip"):
        if not data.startswith(b"\x1f\x8b"):
            return data  # stored unpacked
        forms = (31,)
    elif coding == "deflate":
        forms = (15, -15)  # with and without the zlib header
    else:
        return None
    for form in forms:
        reader, parts = zlib.decompressobj(form), []
        try:
            for at in range(0, len(data), 1 << 16):  # a damaged end leaves what came before it
                parts.append(reader.decompress(data[at:at + (1 << 16)]))
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return b"" if coding != "deflate" else data


def content(payload: bytes, headers: dict[str, str]) -> bytes | None:
    """The page behind a response's transfer and content codings; null if one is unknown."""
    low = {k.lower(): v.lower() for k, v in headers.items()}
    if "chunked" in low.get("transfer-encoding", ""):
        payload = _unchunked(payload)
    for coding in reversed(low.get("content-encoding", "").split(",")):
        if payload is not None:
            payload = _unpacked(payload, coding.strip())
    return payload


def _written(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _decoded(body: bytes, kind: str) -> str:
    charset = CHARSET.search(kind) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(record: bytes | None) -> list[dict]:
    """The records derived from one archived record; see ``derived_records``."""
    if record is None:
        return [{"problem": "no record"}]
    head, blank, rest = record.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    source = _headers(lines[1:])
    low = {k.lower(): v for k, v in source.items()}
    if not blank or not lines[0].startswith(b"WARC/") or "warc-record-id" not in low:
        return [{"problem": "not a WARC record"}]
    if low.get("warc-type") != "response":
        return []
    size = low.get("content-length", "")
    block = rest[:int(size)] if size.isdigit() else rest.removesuffix(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n")
    status, *fields = http.split(b"\r\n")
    answered = _headers(fields)
    kind = next((v for k, v in answered.items() if k.lower() == "content-type"), "")
    body = content(payload, answered)
    has_text = body is not None and bool(TEXT_TYPE.match(kind) if kind else b"\0" not in body[:1024])
    page = _decoded(body, kind) if has_text else ""
    link = {
        "refers_to": low["warc-record-id"], "target_uri": low.get("warc-target-uri"), "warc_date": low.get("warc-date"),
        "source_payload_digest": low.get("warc-payload-digest") or _digest(payload),
        "source_block_digest": low.get("warc-block-digest") or _digest(block), "source_headers": list(source.items()),
    }
    facts = {"http-status": status.decode("latin-1"), "http-headers": answered, "payload-length": len(payload),
             "source-payload-digest": link["source_payload_digest"], "source-block-digest": link["source_block_digest"]}
    made_of = [("metadata", "application/json", json.dumps(facts, ensure_ascii=False, sort_keys=True).encode())]
    if has_text:
        made_of.append(("conversion", "text/plain; charset=utf-8", plain_text(page).encode("utf-8", "replace")))
    if body is None:
        link["problem"] = "unknown content encoding"
    out = []
    for kind, form, made in made_of:
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, link['refers_to'] + kind)}>"
        headers = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": link["refers_to"],
                   "WARC-Target-URI": link["target_uri"], "WARC-Date": link["warc_date"],
                   "WARC-Block-Digest": _digest(made), "Content-Type": form}
        out.append(link | {"record_id": name, "warc_type": kind, "block_digest": _digest(made), "record": _written(headers, made)})
    return out


def derived_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """One metadata record for each response record (binary column), and one conversion record for those that hold text.

    Chunked, gzip and deflate bodies are unpacked first.  Images and other
    binary types have no conversion record, nor have bodies in another coding,
    whose metadata row names the problem.

    Record ids follow from the source's id, so a repeated run or a task run
    again writes the same records.  Other record types derive nothing.  A null
    or unreadable record gives one row that only names the problem.  An empty
    page gives a conversion record with an empty text.  Declared digests are
    kept as they stand; missing ones are computed.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = [row for x in batch.column(0).slice(start, 500) for row in derive(x.as_py())]
                yield pa.RecordBatch.from_pylist(rows, DERIVED_ARROW)

    return records.select(record_column).mapInArrow(convert, DERIVED)
