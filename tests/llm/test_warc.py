"""Test deriving, writing and reading WARC records. The records are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import http.client
import json
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from pathlib import Path

import pytest
import zstandard

from assaylake.llm import queries, warc
from tests.llm.texts import read_table_rows
from tests.support import collect_rows, settings

PAGE_HTML = '<title>Caf&eacute;</title><script src="a.js">x<y</script><p>Un <a href="/b?c&amp;d">lien</a><p>é'
RECORD_BOUNDARY = b"\r\n\r\nWARC/1.0\r\n"


def record(
    payload: bytes,
    *http_headers: str,
    kind: str = "response",
    stated: bytes | None = None,
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    warc_headers = [
        f"WARC-Type: {kind}",
        "WARC-Record-ID: <urn:test:1>",
        "WARC-Target-URI: http://example.com/",
        "WARC-Date: 2025-01-01T00:00:00Z",
        "X-Note: folded\r\n  line",
        f"WARC-Payload-Digest: {warc.digest(stated or payload)}",
        f"Content-Length: {len(block)}",
    ]
    return (
        "\r\n".join(["WARC/1.0", *warc_headers, "", ""]).encode() + block + b"\r\n\r\n"
    )


def collect_derived_records(table, *records) -> list[dict]:
    derived_df = warc.derive_records(
        table([(i, data) for i, data in enumerate(records)], "at int, record binary")
    )
    return sorted(
        derived_df.toArrow().to_pylist(), key=lambda row: (row["at"], row["warc_type"])
    )


def test_derives_conversion_and_metadata_records_referencing_the_response(table):
    payload = PAGE_HTML.encode("latin-1")
    response = record(
        payload,
        "Content-Type: text/html; charset=ISO-8859-1",
        "Set-Cookie: a",
        "Set-Cookie: b",
    )
    conversion, metadata, *duplicates = collect_derived_records(
        table, response, response
    )
    assert [row["record_id"] for row in duplicates] == [
        conversion["record_id"],
        metadata["record_id"],
    ]
    assert (
        conversion["block"] == "Café\nUn lien\né"
        and conversion["record_id"] != metadata["record_id"]
    )
    for row in (conversion, metadata):
        headers = warc.Message.parse(row["header"].encode()).by_name()
        block = row["block"].encode()
        assert (headers["warc-refers-to"], headers["warc-target-uri"]) == (
            "<urn:test:1>",
            "http://example.com/",
        )
        assert (headers["warc-block-digest"], headers["content-length"]) == (
            warc.digest(block),
            str(len(block)),
        )
        assert row["source_digest"] == warc.digest(payload)
    parsed_metadata = json.loads(metadata["block"])
    assert ["X-Note", "folded line"] in parsed_metadata["WARC-Headers"]
    assert parsed_metadata["HTTP-Headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
    ]
    assert parsed_metadata["HTML"]["Links"] == [
        {"tag": "script", "url": "a.js"},
        {"tag": "a", "url": "/b?c&d"},
    ]


def test_decodes_chunked_and_compressed_payloads(table):
    compressed = gzip.compress(b"plain <b>text")
    chunked = b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    headers = (
        "Content-Type: text/plain; charset=nonsense",
        "Content-Encoding: gzip",
        "Transfer-Encoding: chunked",
    )
    assert (
        collect_derived_records(table, record(chunked, *headers, stated=compressed))[0][
            "block"
        ]
        == "plain <b>text"
    )


def test_decodes_browser_supported_content_encodings_and_charsets(table):
    text = "“Café” for 5 €"
    responses = [
        record(zstandard.compress(text.encode()), "Content-Encoding: zstd"),
        record(zlib.compress(text.encode()), "Content-Encoding: deflate"),
        record(zlib.compress(text.encode(), wbits=-15), "Content-Encoding: deflate"),
        record(
            gzip.compress(zlib.compress(text.encode())),
            "Content-Encoding: deflate, gzip",
        ),
        record(text.encode("cp1252"), "Content-Type: text/html; charset=ISO-8859-1"),
        record(text.encode("utf-16"), "Content-Type: text/html; charset=utf-8"),
        record(text.encode("utf-8-sig"), "Content-Type: text/html; charset=latin1"),
    ]
    texts = [
        row["block"]
        for row in collect_derived_records(table, *responses)
        if row["warc_type"] == "conversion"
    ]
    assert texts == [text] * len(responses)


def test_corrupt_records_report_an_error_and_produce_no_conversion(table):
    cases = [
        (record(b"abc", stated=b"other"), "wrong payload digest"),
        (record(b"abcdefghij")[:-9], "wrong length"),
        (record(b"abc", "Content-Encoding: gzip"), "damaged compression"),
        (
            record(zstandard.compress(b"abc" * 99)[:-3], "Content-Encoding: zstd"),
            "compressed payload is cut",
        ),
        (
            record(gzip.compress(b"abc" * 99)[:-3], "Content-Encoding: gzip"),
            "compressed payload is cut",
        ),
        (record(b"abc", "Content-Encoding: br"), "unknown content encoding br"),
        (record(b"\xff\xd8", "Content-Type: image/jpeg"), None),
        (None, "not a record"),
        (b"\xff junk", "not a record"),
    ]
    rows = collect_derived_records(
        table, *(data for data, _ in cases), record(b"", kind="request")
    )
    assert [(row["warc_type"], row["problem"]) for row in rows] == [
        ("metadata", error) for _, error in cases
    ]


def test_converts_large_payload_and_decompression_limit_is_configurable(table):
    large_record = record(gzip.compress(b"x" * (65 << 20), 1), "Content-Encoding: gzip")
    conversions_df = warc.derive_records(
        table([(large_record,)], "record binary")
    ).filter("warc_type = 'conversion'")
    assert collect_rows(conversions_df.selectExpr("octet_length(block)")) == [
        (65 << 20,)
    ]
    small_df = table(
        [(record(zstandard.compress(b"x" * 101), "Content-Encoding: zstd"),)],
        "record binary",
    )
    assert collect_rows(warc.derive_records(small_df, 100), "problem") == [
        ("payload unpacks to over 100 bytes",)
    ]
    assert collect_rows(warc.derive_records(small_df, None), "problem") == [
        (None,),
        (None,),
    ]


class VisibleTextParser(HTMLParser):
    """Standard-library reference parser that extracts a page's links and its text with whitespace removed."""

    def __init__(self, html: str):
        super().__init__()
        self.text, self.links = "", []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.links += [value for name, value in attrs if name == "href" and value]

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.text += "".join(data.split())


def read_warc_with_stdlib(
    directory: Path,
) -> Iterator[tuple[http.client.HTTPMessage, bytes]]:
    for path in directory.glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                headers = http.client.parse_headers(stream)
                yield headers, stream.read(int(headers["Content-Length"]))
                assert stream.read(4) == b"\r\n\r\n"


def test_archive_query_matches_stdlib_parsers(spark, corpus_tables, tmp_path):
    pages = {
        f"<urn:test:{row['page_id']}>": row["html"]
        for row in read_table_rows(corpus_tables, "pages")
    }
    responses = (
        record(page.encode()).replace(b"<urn:test:1>", record_id.encode())
        for record_id, page in pages.items()
    )
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, responses)))
    derived_df = queries.archive_derivatives(spark, str(tmp_path / "crawl.warc.gz"))
    warc.write_archive(warc.to_warc_records(derived_df), str(tmp_path / "out"))
    actual = []
    for headers, block in read_warc_with_stdlib(tmp_path / "out"):
        actual.append((headers["WARC-Refers-To"], headers["WARC-Type"]))
        page = pages[headers["WARC-Refers-To"]]
        assert (
            base64.b32decode(headers["WARC-Block-Digest"][5:])
            == hashlib.sha1(block).digest()
        )
        if headers["WARC-Type"] == "conversion":
            assert "".join(block.decode().split()) == VisibleTextParser(page).text
        else:
            metadata = json.loads(block)
            assert [
                link["url"] for link in metadata["HTML"]["Links"]
            ] == VisibleTextParser(page).links
            assert (
                base64.b32decode(metadata["Payload-Digest"][5:])
                == hashlib.sha1(page.encode()).digest()
            )
    assert sorted(actual) == sorted(
        (record_id, warc_type)
        for record_id in pages
        for warc_type in ("conversion", "metadata")
    )


def test_handles_empty_and_long_payloads_column_name_collisions_and_empty_input(table):
    records_df = table(
        [(record(b""), 1, 2), (record(b"word " * 400_000), 1, 2)],
        "record binary, block int, row int",
    )
    lengths_df = (
        warc.derive_records(records_df)
        .filter("warc_type = 'conversion'")
        .selectExpr("length(block)", "row")
    )
    assert collect_rows(lengths_df) == [(0, 2), (1_999_999, 2)]
    assert warc.derive_records(records_df.limit(0)).isEmpty()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_write_read_round_trip_preserves_records(spark, table, tmp_path, compression):
    payloads = [
        b"",
        bytes(range(256)),
        b"a" + RECORD_BOUNDARY + b"b" + RECORD_BOUNDARY,
        b"\r\n\r\n",
        RECORD_BOUNDARY,
        b"last",
    ]
    records = [record(payload) for payload in payloads]
    records_df = table(
        [(data,) for data in [*records, None]], "record binary"
    ).coalesce(1)
    warc.write_archive(records_df, str(tmp_path / "out"), compression)
    (file_bytes,) = (path.read_bytes() for path in (tmp_path / "out").glob("part-*"))
    assert (
        gzip.decompress(file_bytes) if compression == "gzip" else file_bytes
    ) == b"".join(records)
    archive_df = warc.read_archive(spark, str(tmp_path / "out"))
    assert sorted(data for (data,) in collect_rows(archive_df, "record")) == sorted(
        records
    )


def test_writes_one_gzip_member_per_record(spark, table, tmp_path):
    records = [record(b"first"), record(b"x" * (1 << 24)), record(b"last")]
    records_df = table([(data,) for data in records], "record binary").coalesce(1)
    warc.write_archive(records_df, str(tmp_path / "out"))
    (remaining,), members = (
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    ), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == records
    assert [
        row.record for row in warc.read_archive(spark, str(tmp_path / "out")).collect()
    ] == records
    warc.write_archive(records_df.limit(0), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).isEmpty()


@pytest.mark.parametrize("lost_bytes", [50, 5_000])
def test_truncated_record_does_not_consume_subsequent_records(
    spark, tmp_path, lost_bytes
):
    truncated_record = record(b"x" * 6_000)[:-lost_bytes]
    intact_records = [record(b"one"), record(b"two")]
    (tmp_path / "a.warc").write_bytes(
        truncated_record + b"\r\n\r\n" + b"".join(intact_records)
    )
    assert [
        row.record
        for row in warc.read_archive(spark, str(tmp_path / "a.warc")).collect()
    ] == [truncated_record, *intact_records]


def test_reads_uncompressed_file_across_partitions_and_round_trips_derived_records(
    spark, table, tmp_path
):
    records = [record(b"page %d" % number) for number in range(40)]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        archive_df = warc.read_archive(spark, str(tmp_path / "a.warc"))
        assert sorted(data for (data,) in collect_rows(archive_df, "record")) == sorted(
            records
        )
    warc.write_archive(
        warc.to_warc_records(warc.derive_records(archive_df)), str(tmp_path / "out")
    )
    assert warc.read_archive(spark, str(tmp_path / "out")).count() == 80
