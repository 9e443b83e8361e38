"""Derive linked metadata (WAT) and plain-text conversion (WET) records from web crawl responses.

Each response is processed within its input partition, so there is no shuffle. Derived record IDs are computed
deterministically from the source record, so a retried task produces byte-identical output.
"""

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesrefine.llm.markup import Page, parse_page
from salesrefine.llm.warc import iter_rows, rows_to_batches

# Payloads that decompress to more than this size are reported as a problem instead of converted.
MAX_UNPACKED_BYTES = 256 << 20
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
# Maps HTTP content encodings to the Arrow codecs that decompress them.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}

_TEXT_COLUMNS = "warc_type record_id refers_to target_uri warc_date block_digest source_payload_digest problem header"
_DERIVED_SCHEMA = pa.schema(
    {**dict.fromkeys(_TEXT_COLUMNS.split(), pa.string()), "block": pa.binary()}
)
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)


class _Headers:
    """A parsed start line and header fields. Repeated field names keep all their values in a list."""

    def __init__(self, text: str):
        self.first_line, *lines = re.sub(
            r"\n[ \t]+", " ", text.replace("\r\n", "\n")
        ).split("\n")
        values_by_name: dict[str, list[str]] = {}
        for name, colon, value in (line.partition(":") for line in lines):
            if colon:
                values_by_name.setdefault(name.strip(), []).append(value.strip())
        self.fields = {
            name: values[0] if len(values) == 1 else values
            for name, values in values_by_name.items()
        }
        self.get = {
            name.lower(): values[0] for name, values in reversed(values_by_name.items())
        }.get


def digest(content: bytes) -> str:
    """Return the base32 SHA-1 digest of ``content`` in the usual WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _is_digest_mismatch(expected_digest: str | None, content: bytes) -> bool:
    """Return whether a base16 or base32 digest fails to match the content. Unknown algorithms return False."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value != actual.hex() and value.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _decode_chunked(payload: bytes) -> bytes:
    """Decode a chunked payload. Unchunked input is returned as is, since some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while (chunk_header := _CHUNK_SIZE.match(payload, offset)) and (
        size := int(chunk_header[1], 16)
    ):
        offset = chunk_header.end() + size
        chunks.append(payload[chunk_header.end() : offset])
    return b"".join(chunks) if chunks or chunk_header else payload


def _decode_body(http_headers: _Headers, payload: bytes) -> bytes:
    """Decode the payload's transfer and content encodings. Raise ValueError if decoding fails."""
    body = (
        _decode_chunked(payload)
        if "chunked" in http_headers.get("transfer-encoding", "").lower()
        else payload
    )
    encoding = http_headers.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            stream = zlib.decompressobj(wbits)
            try:
                decompressed = stream.decompress(body, MAX_UNPACKED_BYTES)
            except zlib.error:
                continue
            if stream.eof:
                return decompressed
    if encoding in _ARROW_CODECS:
        with suppress(OSError), pa.CompressedInputStream(
            pa.BufferReader(body), _ARROW_CODECS[encoding]
        ) as stream:
            decompressed = bytearray()
            while len(decompressed) <= MAX_UNPACKED_BYTES:
                if not (chunk := stream.read(1 << 16)):
                    return bytes(decompressed)
                decompressed += chunk
    raise ValueError("undecodable payload")


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode the body with the header's charset, falling back to the page's declared charset and then UTF-8."""
    for source in (content_type.encode(), body[:1024]):
        if charset_match := _CHARSET.search(source):
            try:
                return body.decode(charset_match[1].decode(), "replace").removeprefix(
                    "\N{ZERO WIDTH NO-BREAK SPACE}"
                )
            except (LookupError, UnicodeError):
                continue
    return body.decode("utf-8-sig", "replace")


def _parse_response_page(http_headers: _Headers, payload: bytes) -> Page | None:
    """Parse an HTML or plain-text response. Return None for other content types."""
    content_type = http_headers.get("content-type", "text/html").lower()
    if "html" in content_type:
        return parse_page(
            _decode_text(_decode_body(http_headers, payload), content_type)
        )
    if content_type.startswith("text/plain"):
        return Page(
            None,
            _decode_text(_decode_body(http_headers, payload), content_type),
            [],
            [],
        )
    return None


def _build_wat_envelope(
    warc_headers: _Headers,
    http_headers: _Headers,
    page: Page | None,
    block: bytes,
    payload: bytes,
    payload_digest: str,
) -> dict:
    """Build a response's metadata envelope using WAT field names."""
    status_line = dict(
        zip(("Version", "Status", "Reason"), http_headers.first_line.split(None, 2))
    )
    response = {"Response-Message": status_line, "Headers": http_headers.fields}
    response |= {"Entity-Length": len(payload), "Entity-Digest": payload_digest}
    if page:
        response["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    payload_metadata = {
        "Actual-Content-Length": len(block),
        "Block-Digest": warc_headers.get("warc-block-digest") or digest(block),
    }
    payload_metadata["HTTP-Response-Metadata"] = response
    return {
        "Envelope": {
            "Format": "WARC",
            "WARC-Header-Metadata": warc_headers.fields,
            "Payload-Metadata": payload_metadata,
        }
    }


def _build_derived_records(warc_headers: _Headers, block: bytes) -> Iterator[tuple]:
    header_end = _HEADER_END.search(block) if block.startswith(b"HTTP/") else None
    http_headers, payload = (
        (
            _Headers(block[: header_end.start()].decode("latin-1")),
            block[header_end.end() :],
        )
        if header_end
        else (_Headers(""), block)
    )
    checks = {
        "wrong length": warc_headers.get("content-length", "").lstrip("0")
        != str(len(block)).lstrip("0"),
        "wrong block digest": _is_digest_mismatch(
            warc_headers.get("warc-block-digest"), block
        ),
        "wrong payload digest": _is_digest_mismatch(
            warc_headers.get("warc-payload-digest"), payload
        ),
        "not HTTP": header_end is None,
    }
    problem = next((name for name, failed in checks.items() if failed), None)
    try:
        page = None if problem else _parse_response_page(http_headers, payload)
    except ValueError as error:
        page, problem = None, str(error)

    source_id, uri, date = map(
        warc_headers.get, ("warc-record-id", "warc-target-uri", "warc-date")
    )
    payload_digest = warc_headers.get("warc-payload-digest") or digest(payload)
    envelope = _build_wat_envelope(
        warc_headers, http_headers, page, block, payload, payload_digest
    )
    contents = {
        "metadata": ("application/json", json.dumps(envelope, ensure_ascii=False))
    }
    if page:
        contents["conversion"] = ("text/plain; charset=utf-8", page.text)
    source_key = f"{source_id} {uri} {date} {payload_digest}"
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_key}').urn}>"
        for warc_type in contents
    }
    for warc_type, (content_type, text) in contents.items():
        content = text.encode("utf-8", "replace")
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": (
                record_ids.get("conversion") if warc_type == "metadata" else None
            ),
            "WARC-Target-URI": uri,
            "WARC-Date": date,
            "WARC-Block-Digest": digest(content),
            "Content-Type": content_type,
            "Content-Length": len(content),
        }
        header = "\r\n".join(
            [
                "WARC/1.1",
                *(
                    f"{name}: {value}"
                    for name, value in fields.items()
                    if value is not None
                ),
            ]
        )
        yield warc_type, record_ids[warc_type], source_id, uri, date, fields[
            "WARC-Block-Digest"
        ], payload_digest, problem, header, content


def _derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        (_Headers(header or ""), block or b"") for header, block in iter_rows(batches)
    )
    responses = (
        record
        for record in records
        if record[0].get("warc-type", "").lower() == "response"
    )
    return rows_to_batches(
        (row for response in responses for row in _build_derived_records(*response)),
        _DERIVED_SCHEMA,
    )


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for every response in ``records`` and a ``conversion`` record for text responses.

    Output rows have ``header`` and ``block``, ready for ``write_warc``, plus ``warc_type``, ``record_id``,
    ``target_uri``, ``warc_date`` and ``block_digest`` columns. ``refers_to`` and ``source_payload_digest``
    identify the source response, whose WARC and HTTP headers are all preserved in the metadata JSON.

    A response that is not HTTP, fails length or digest validation, or cannot be decompressed yields only a metadata
    record, with ``problem`` set. A null block is treated as empty. Records of other types or without a header are
    skipped, duplicate records produce duplicate rows, and other columns are ignored.
    """
    sanitized_records = records.select(
        F.make_valid_utf8(F.col("header").cast("string")), F.col("block").cast("binary")
    )
    return sanitized_records.toDF("header", "block").mapInArrow(
        _derive_batches, from_arrow_schema(_DERIVED_SCHEMA)
    )
