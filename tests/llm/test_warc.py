"""Test WARC reading, writing and derived records. All responses, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import time

import pyarrow as pa
import pytest

from salesrefine.llm import derivatives
from salesrefine.llm.derivatives import build_derivatives
from salesrefine.llm.markup import parse_page
from salesrefine.llm.warc import get_header_field, read_warc, write_warc
from tests.support import values

RECORD_SCHEMA = "header string, block binary"
HTML = (
    '<!DOCTYPE html><html><head><meta name="robots" content="a>b"><title>Caf&eacute;  menu</title>'
    '<style>p{}</style><script>var t="</p>";</script></head><body><!-- <p>hidden -->'
    "<p>Fish &amp; <b>chips</b>\n to go<br>1 < 2<P>See <a HREF='/more?a=1&amp;b=2'>the <i>rest</i></a>.<img src=a.png>"
)
EXPECTED_TEXT = "Café menu\nFish & chips to go\n1 < 2\nSee the rest."


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(name, block, kind="response", **fields):
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{name}>",
        "Content-Length": len(block),
        **fields,
    }
    fields |= {
        "WARC-Target-URI": f"http://example.org/{name}",
        "WARC-Date": "2024-05-01T10:00:00Z",
    }
    return (
        "\r\n".join(
            ["WARC/1.0", *(f"{field}: {value}" for field, value in fields.items())]
        ),
        block,
    )


def response(name, payload, *headers):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload
    return record(
        name,
        block,
        **{"WARC-Payload-Digest": sha1(payload), "WARC-Block-Digest": sha1(block)},
    )


def serialize_record(header, block):
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def collect_derived_records(spark, records):
    rows = build_derivatives(
        spark.createDataFrame(records, RECORD_SCHEMA).selectExpr("*", "1 AS problem")
    ).collect()
    return {(row.refers_to[10:-1], row.warc_type): row for row in rows}, len(rows)


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    cookies = ("Set-Cookie: a=1", "Set-Cookie: b=2")
    source = response(
        "page", HTML.encode(), "Content-Type: text/html;\r\n charset=utf-8", *cookies
    )
    derived, _ = collect_derived_records(spark, [source])
    metadata = derived["page", "metadata"]
    conversion = derived["page", "conversion"]
    assert conversion.block.decode() == EXPECTED_TEXT
    assert f"WARC-Concurrent-To: {conversion.record_id}" in metadata.header
    for row in (metadata, conversion):
        expected_headers = {
            f"WARC-Block-Digest: {sha1(row.block)}",
            f"Content-Length: {len(row.block)}",
        }
        assert expected_headers | {"WARC-Refers-To: <urn:test:page>"} < set(
            row.header.split("\r\n")
        )
        assert (row.target_uri, row.source_payload_digest) == (
            "http://example.org/page",
            sha1(HTML.encode()),
        )

    envelope = json.loads(metadata.block)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(
        line.split(": ") for line in source[0].split("\r\n")[1:]
    )
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html; charset=utf-8",
        "Set-Cookie": ["a=1", "b=2"],
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café menu", "Metas": [{"name": "robots", "content": "a>b"}]},
        "Links": [
            {"path": "A@/href", "url": "/more?a=1&b=2", "text": "the rest"},
            {"path": "IMG@/src", "url": "a.png", "text": ""},
        ],
    }
    assert collect_derived_records(spark, [source, source]) == (derived, 4)


@pytest.mark.parametrize(
    "encoding, codec", [("gzip", "gzip"), ("br", "brotli"), ("zstd", "zstd")]
)
def test_compressed_payload_is_converted_only_if_intact_and_within_size_limit(
    spark, monkeypatch, encoding, codec
):
    monkeypatch.setattr(derivatives, "MAX_UNPACKED_BYTES", 100_000)
    compressed, oversized = (
        pa.compress(HTML.encode() * copies, codec, asbytes=True)
        for copies in (1, 1_000)
    )
    payloads = {
        "whole": compressed,
        "cut": compressed[:-9],
        "huge": oversized,
        "junk": b"\xff" * 9,
    }
    derived, count = collect_derived_records(
        spark,
        [
            response(*entry, f"Content-Encoding: {encoding}")
            for entry in payloads.items()
        ],
    )
    assert (
        derived["whole", "conversion"].block.decode() == EXPECTED_TEXT
        and count == len(payloads) + 1
    )
    assert [derived[name, "metadata"].problem for name in payloads] == [
        None,
        *["undecodable payload"] * 3,
    ]


def test_decodes_payloads_and_reports_corrupt_records(spark):
    compressed = gzip.compress("<p>Grüße".encode())
    chunked = (
        b"5\r\n"
        + compressed[:5]
        + b"\r\n%x\r\n" % len(compressed[5:])
        + compressed[5:]
        + b"\r\n0\r\n\r\n"
    )
    header, block = response("altered", b"<p>one")
    derived, count = collect_derived_records(
        spark,
        [
            response(
                "packed",
                chunked,
                "Transfer-Encoding: chunked",
                "Content-Encoding: gzip",
            ),
            response(
                "latin",
                "<meta charset=iso-8859-1>Grüße".encode("latin-1"),
                "Content-Type: text/html;charset=x",
            ),
            response("plain", b"a <b>\n c", "Content-Type: text/plain"),
            response("empty", b""),
            response("image", b"\x89PNG", "Content-Type: image/png"),
            response("cut", compressed[:-9], "Content-Encoding: gzip"),
            (header, block.replace(b"one", b"two")),
            (record("null", b"")[0], None),
            record("request", b"GET / HTTP/1.1\r\n\r\n", kind="request"),
            (None, None),
        ],
    )
    texts = {
        name: row.block.decode()
        for (name, warc_type), row in derived.items()
        if warc_type == "conversion"
    }
    assert texts == {
        "packed": "Grüße",
        "latin": "Grüße",
        "plain": "a <b>\n c",
        "empty": "",
    }
    problems = {name: row.problem for (name, _), row in derived.items() if row.problem}
    assert problems == {
        "cut": "undecodable payload",
        "altered": "wrong block digest",
        "null": "not HTTP",
    }
    assert count == 8 + len(texts)
    assert collect_derived_records(spark, []) == ({}, 0)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_across_input_splits(spark, tmp_path, compression):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 40_000)
    records = [
        response(i, bytes(range(256)) * i + b"\r\n" * (i % 3)) for i in range(60)
    ]
    write_warc(
        session.createDataFrame([*records, (None, b"x")], RECORD_SCHEMA).coalesce(2),
        str(tmp_path / "a"),
        compression,
    )
    result_df = read_warc(session, str(tmp_path / "a"))
    assert sorted(values(result_df, "header", "block", "problem")) == sorted(
        (*item, None) for item in records
    )
    assert set(
        values(result_df, get_header_field("warc-date"), get_header_field("Date"))
    ) == {("2024-05-01T10:00:00Z", None)}


def test_derivatives_round_trip_when_partitioned_by_type(spark, tmp_path):
    derived_df = build_derivatives(
        spark.createDataFrame([response("page", HTML.encode())], RECORD_SCHEMA)
    )
    write_warc(derived_df, str(tmp_path / "a"), partition_by=["warc_type"])
    conversions_df = read_warc(spark, str(tmp_path / "a/warc_type=conversion"))
    assert values(conversions_df, get_header_field("WARC-Refers-To"), "block") == [
        ("<urn:test:page>", EXPECTED_TEXT.encode())
    ]
    assert values(
        read_warc(spark, str(tmp_path / "a")), get_header_field("WARC-Type")
    ) == ["conversion", "metadata"]


def test_reports_every_content_length_mismatch(spark, tmp_path):
    invalid_records = (
        record(i, b"x", **{"Content-Length": 10**6 if i % 9 else 10**12})
        for i in range(1_500)
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            serialize_record(*item) for item in [*invalid_records, record("last", b"x")]
        )
    )
    assert values(read_warc(spark, str(tmp_path)), "problem") == [
        None,
        *["wrong length"] * 1_500,
    ]


def test_preserves_nested_records_and_isolates_corrupt_records(spark, tmp_path):
    nested = response("nested", serialize_record(*record("inner", b"a")) * 2)
    bad_length_record = record("long", b"abc", **{"Content-Length": 150})
    members = [
        b"junk\n",
        *(
            serialize_record(*item)
            for item in (
                nested,
                bad_length_record,
                record("a", b"1"),
                record("b", b"2"),
            )
        ),
    ]
    members.append(serialize_record(*record("cut", b"x" * 9))[:-9])
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    result_df = read_warc(spark, str(tmp_path))
    assert values(result_df, get_header_field("WARC-Record-ID"), "problem") == [
        ("<urn:test:a>", None),
        ("<urn:test:b>", None),
        ("<urn:test:cut>", "wrong length"),
        ("<urn:test:long>", "wrong length"),
        ("<urn:test:nested>", None),
        (None, "no record header"),
    ]
    assert nested[1] in values(result_df, "block")


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<!--", "<script>", "<a href=x>y", "&#9", "9", "<p>"],
)
def test_unclosed_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    parse_page("&#" + piece * 100_000)
    assert time.process_time() - start_time < 10
