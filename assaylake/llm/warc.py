"""Read and write web archives (WARC, ISO 28500), and derive metadata and text records from responses.

A records DataFrame has one binary column, ``record``, holding the header, block and trailing CRLFs.
Each response produces a JSON ``metadata`` record and, for text payloads, a ``conversion`` record
with the plain text. Both reference the source record by id and by digest.
"""

import base64
import codecs
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.concurrency import parallel_for_each
from assaylake.functions.columns import column
from assaylake.llm.batches import (
    SLICE_BYTES,
    make_batch_function,
    map_bytes,
    unpack_row,
)
from assaylake.llm.markup import BLOCK_TAGS, attributes, normalize_text, tokens
from assaylake.sources.storage import Folder

# Default limit on decompressed payload size: half the maximum size of a Spark value.
MAX_DECODED_BYTES = 1 << 30
_COMPRESSED_CHUNK_BYTES = 1 << 12
_DOUBLE_CRLF = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]{1,40})""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets as Windows-1252, and pages that declare them rely on that.
_WINDOWS_1252_ALIASES = ("ascii", "iso8859-1")
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_LINE_BREAK_TAGS = BLOCK_TAGS | {f"/{tag}" for tag in BLOCK_TAGS} | {"br"}
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "!script": "src",
    "!iframe": "src",
}
# Source headers copied into a derived record's header. The metadata block contains the full set.
_INHERITED_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-Truncated")
_DERIVED_COLUMNS = "warc_type record_id refers_to target_uri warc_date block_digest source_digest problem header block".split()


class Message(NamedTuple):
    """A parsed WARC record or HTTP response: start line, header fields and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        head, *body = _BLANK_LINE.split(data, maxsplit=1)
        first_line, *lines = head.decode(errors="replace").split("\n")
        fields = []
        for line in lines:
            if line[:1] in (" ", "\t") and fields:
                fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields.append((name.strip(), value.strip()))
        return cls(first_line.strip(), fields, b"".join(body))

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Check ``data`` against a base32 or hex digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _parse_content_length(record: Message) -> int | None:
    length = record.by_name().get("content-length", "")
    return int(length) if length.isdecimal() and len(length) < 19 else None


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (match := _CHUNK_HEADER.match(body, offset)) and (size := int(match[1], 16)):
        offset = match.end() + size
        chunks.append(body[match.end() : offset])
    return b"".join(chunks) if chunks or match else body


def _decompress(payload: bytes, encoding: str, max_bytes: int | None) -> bytes:
    """Decompress the payload incrementally, so a decompression bomb is detected before it is fully expanded."""
    if encoding in ("", "identity"):
        return payload
    if encoding == "zstd":
        decompressor = zstandard.ZstdDecompressor().decompressobj()
    elif encoding in ("gzip", "x-gzip", "deflate"):
        # Many servers send raw deflate with no zlib header. A valid two-byte zlib header is a multiple of 31.
        is_raw_deflate = (
            encoding == "deflate"
            and int.from_bytes(payload[:2]) % 31
            and payload[:2] != b"\x1f\x8b"
        )
        decompressor = zlib.decompressobj(
            -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
        )
    else:
        raise ValueError(f"unknown content encoding {encoding}")
    decompressed = bytearray()
    try:
        for start in range(0, len(payload), _COMPRESSED_CHUNK_BYTES):
            decompressed += decompressor.decompress(
                payload[start : start + _COMPRESSED_CHUNK_BYTES]
            )
            if max_bytes is not None and len(decompressed) > max_bytes:
                raise ValueError(f"payload unpacks to over {max_bytes} bytes")
            if decompressor.eof:
                return bytes(decompressed)
    except (zlib.error, zstandard.ZstdError) as error:
        raise ValueError("damaged compression") from error
    raise ValueError("compressed payload is cut")


def _detect_charset(payload: bytes, content_type: str) -> str:
    """Detect the charset from the BOM, the HTTP header or the start of the page, in that order. Defaults to UTF-8."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if payload.startswith(bom):
            return charset
    declared = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        payload, 0, 1024
    )
    charset = codecs.lookup(declared[1].decode()).name if declared else "utf-8"
    return "cp1252" if charset in _WINDOWS_1252_ALIASES else charset


def _decode_payload(
    payload: bytes, headers: dict[str, str], max_bytes: int | None
) -> str:
    """Decode the payload to text. Raises ValueError if decompression fails or exceeds ``max_bytes``."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _decode_chunked(payload)
    for encoding in reversed(headers.get("content-encoding", "").lower().split(",")):
        payload = _decompress(payload, encoding.strip(), max_bytes)
    try:
        charset = _detect_charset(payload, headers.get("content-type", ""))
        return payload.decode(charset, "replace").encode(errors="replace").decode()
    except (LookupError, UnicodeError):
        return payload.decode(errors="replace")


def _parse_html(html: str) -> tuple[str, dict]:
    """Return the visible text, one line per block element, and a dict of the title, meta tags and links."""
    lines = []
    fragments = []
    metadata = {"Title": None, "Metas": [], "Links": []}
    for text, tag, raw_attrs, content in tokens(html):
        if text:
            fragments.append(text)
        if tag in _LINE_BREAK_TAGS:
            if fragments:
                lines.append(normalize_text("".join(fragments)))
                fragments = []
        elif tag in _LINK_ATTRIBUTES:
            if raw_attrs and (url := attributes(raw_attrs).get(_LINK_ATTRIBUTES[tag])):
                metadata["Links"].append({"tag": tag.lstrip("!"), "url": url})
        elif tag == "meta":
            metadata["Metas"].append(attributes(raw_attrs))
        elif tag == "!title" and metadata["Title"] is None:
            metadata["Title"] = normalize_text(content)
    return (
        "\n".join(
            filter(
                None, [metadata["Title"], *lines, normalize_text("".join(fragments))]
            )
        ),
        metadata,
    )


def _build_derived_record(
    warc_type: str,
    source_headers: dict[str, str],
    source_digest: str,
    problem: str | None,
    block: str,
) -> tuple:
    """Build one derived record. Its id depends only on its type and source, so reruns and task retries reproduce it."""
    data = block.encode()
    refers_to = source_headers.get("warc-record-id")
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {refers_to} {source_digest}').urn}>",
        "WARC-Refers-To": refers_to,
        **{name: source_headers.get(name.lower()) for name in _INHERITED_HEADERS},
        "WARC-Block-Digest": digest(data),
        "Content-Type": (
            "application/json"
            if warc_type == "metadata"
            else "text/plain; charset=utf-8"
        ),
        "Content-Length": len(data),
    }
    header_lines = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    column_values = [
        headers[f"WARC-{name}"]
        for name in ("Record-ID", "Refers-To", "Target-URI", "Date", "Block-Digest")
    ]
    return (
        warc_type,
        *column_values,
        source_digest,
        problem,
        "\r\n".join(["WARC/1.1", *header_lines, "", ""]),
        block,
    )


def _derive_from_response(data: bytes, max_decoded_bytes: int | None) -> list[tuple]:
    record = Message.parse(data)
    warc_headers = record.by_name()
    length = _parse_content_length(record)
    if not record.first_line.startswith("WARC/") or length is None:
        metadata = {"Problem": "not a record", "Length": len(data)}
        return [
            _build_derived_record(
                "metadata", {}, digest(data), metadata["Problem"], json.dumps(metadata)
            )
        ]
    if warc_headers.get("warc-type", "").lower() != "response":
        return []
    block = record.body[:length]
    response = (
        Message.parse(block) if block.startswith(b"HTTP/") else Message("", [], block)
    )
    http_headers = (
        response.by_name()
        if response.first_line
        else {"content-type": warc_headers.get("content-type", "")}
    )
    media_type = http_headers.get("content-type", "text/html").lower()
    problem, text, html_metadata = None, None, None
    if len(block) < length or record.body[length:].strip():
        problem = "wrong length"
    elif not _digest_matches(warc_headers.get("warc-block-digest"), block):
        problem = "wrong block digest"
    elif not any(
        _digest_matches(warc_headers.get("warc-payload-digest"), body)
        for body in _iter_payload_variants(response.body)
    ):
        problem = "wrong payload digest"
    elif media_type.startswith(("text/", "application/xhtml")):
        try:
            text = _decode_payload(response.body, http_headers, max_decoded_bytes)
            text, html_metadata = (
                _parse_html(text) if "html" in media_type else (text, None)
            )
        except ValueError as error:
            problem = str(error)
    source_digest = warc_headers.get("warc-payload-digest") or digest(response.body)
    metadata = {
        "WARC-Headers": record.fields,
        "HTTP-Status": response.first_line,
        "HTTP-Headers": response.fields,
        "Payload-Digest": source_digest,
        "Payload-Length": len(response.body),
        "HTML": html_metadata,
        "Problem": problem,
    }
    metadata_record = _build_derived_record(
        "metadata", warc_headers, source_digest, problem, json.dumps(metadata)
    )
    return (
        [metadata_record]
        if text is None
        else [
            metadata_record,
            _build_derived_record(
                "conversion", warc_headers, source_digest, None, text
            ),
        ]
    )


def _iter_payload_variants(body: bytes) -> Iterator[bytes]:
    """Yield the raw and the de-chunked body, since crawlers differ in which one the payload digest covers."""
    yield body
    yield _decode_chunked(body)


def derive_records(
    records: DataFrame, max_decoded_bytes: int | None = MAX_DECODED_BYTES
) -> DataFrame:
    """Explode each response into its metadata and conversion records, replacing the ``record`` column.

    Each row has the record's ``header`` and ``block``, plus its main header fields as columns. Requests
    and other record types produce no rows. A response that is truncated, fails digest validation, or
    decompresses to more than ``max_decoded_bytes`` produces only a metadata row with ``problem`` set,
    as do nulls and malformed records. Pass ``max_decoded_bytes=None`` to disable the decompression bomb
    limit. Duplicate records produce duplicate rows with the same ids.
    """
    row_schema = ", ".join(f"{name}: string" for name in _DERIVED_COLUMNS)
    derive_batch = make_batch_function(
        partial(_derive_from_response, max_decoded_bytes=max_decoded_bytes)
    )
    derived = F.inline(
        map_bytes(derive_batch, "record", f"array<struct<{row_schema}>>")
    )
    # Null out the source record so it is not copied into every derived row.
    passthrough = F.struct(
        F.lit(None).alias("record"), *map(column, records.drop("record").columns)
    )
    exploded = records.select(passthrough.alias("row"), derived)
    return unpack_row(exploded, **{name: name for name in _DERIVED_COLUMNS}).drop(
        "record"
    )


def to_warc_records(derived: DataFrame) -> DataFrame:
    """Serialize derived rows into a records DataFrame for ``write_archive``."""
    return derived.select(
        F.concat("header", "block", F.lit(_DOUBLE_CRLF.decode()))
        .cast("binary")
        .alias("record")
    )


def _gzip_member(record: bytes) -> bytes:
    """Gzip a record so that the output ends in a zero byte.

    A gzip member ends with the high byte of its uncompressed length, which is zero below 16 MiB.
    If it is not zero, an empty member is appended.
    """
    member = gzip.compress(record, 6, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def write_archive(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one ``.warc.gz`` file per partition to a new folder, or ``.warc`` files if ``compression`` is "none".

    Each record is a separate gzip member, so an index can reference it by offset. Null records are skipped.
    """
    if compression not in ("gzip", "none"):
        raise ValueError(
            f"an archive's compression is gzip or none, not {compression!r}"
        )
    output_records, last_byte, suffix = (
        records.filter("length(record) > 0"),
        "\n",
        ".warc",
    )
    if compression == "gzip":
        output_records = output_records.select(
            map_bytes(make_batch_function(_gzip_member), "record", "binary").alias(
                "record"
            )
        )
        last_byte, suffix = "\0", ".warc.gz"
    # The text writer commits safely on any file system. Strip the last byte, which it restores as the line separator.
    lines = output_records.selectExpr(
        "cast(substring(record, 1, length(record) - 1) AS string)"
    )
    lines.write.text(path, "none", lineSep=last_byte)
    folder = Folder(records.sparkSession, path)
    parallel_for_each(
        lambda name: folder.move(name, folder, name.removesuffix(".txt") + suffix),
        list(folder.names()),
    )


def _reassemble_records(fragments: Iterator[bytes]) -> Iterator[bytes]:
    """Reassemble records from the fragments of a file that was split on the record delimiter.

    A payload can also contain the delimiter, so fragments are merged when the result matches Content-Length
    exactly. Otherwise the record is treated as truncated, and the following fragments as separate records.
    """
    buffer = deque()

    def buffer_next() -> bool:
        if (fragment := next(fragments, None)) is not None:
            buffer.append(
                fragment
                if fragment.startswith(_VERSION_PREFIX)
                else _VERSION_PREFIX + fragment
            )
        return fragment is not None

    while buffer or buffer_next():
        record, num_fragments = Message.parse(buffer[0] + _DOUBLE_CRLF), 1
        missing_bytes = (
            (_parse_content_length(record) or 0) + len(_DOUBLE_CRLF) - len(record.body)
        )
        while missing_bytes > 0 and (num_fragments < len(buffer) or buffer_next()):
            missing_bytes -= len(_DOUBLE_CRLF) + len(buffer[num_fragments])
            num_fragments += 1
        # Only the last fragment of a file still has its trailing CRLFs.
        is_complete = (
            missing_bytes == 0
            or missing_bytes == -len(_DOUBLE_CRLF)
            and buffer[num_fragments - 1].endswith(_DOUBLE_CRLF)
        )
        parts = [buffer.popleft() for _ in range(num_fragments if is_complete else 1)]
        yield _DOUBLE_CRLF.join(parts) + (b"" if missing_bytes else _DOUBLE_CRLF)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``file`` and ``record`` columns, streaming one record at a time.

    Spark splits large uncompressed files across tasks. Truncated records are returned as is.
    """

    def reassemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fragments = (
            (file.as_py(), fragment.as_py())
            for batch in batches
            for file, fragment in zip(*batch.columns)
        )
        for file, file_fragments in groupby(fragments, itemgetter(0)):
            records, batch_bytes = [], 0
            for record in _reassemble_records(map(itemgetter(1), file_fragments)):
                if batch_bytes > SLICE_BYTES:
                    yield pa.record_batch(
                        {"file": [file] * len(records), "record": records}
                    )
                    records, batch_bytes = [], 0
                records.append(record)
                batch_bytes += len(record)
            yield pa.record_batch({"file": [file] * len(records), "record": records})

    fragments = spark.read.text(path, lineSep=(_DOUBLE_CRLF + _VERSION_PREFIX).decode())
    return fragments.selectExpr(
        "_metadata.file_path", "cast(value AS binary)"
    ).mapInArrow(reassemble_partition, "file string, record binary")
