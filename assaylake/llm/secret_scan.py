"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all detectors. Each detector's regex then runs only
at its keyword offsets, and a match is reported only if it passes validation, which for most token
formats means verifying the embedded checksum. Runtime is linear in the length of the text.
"""

import base64
import hashlib
import json
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.batches import make_batch_function, map_texts
from assaylake.llm.spans import SPANS_SCHEMA, Span, in_order, mask_spans

# Alphabets of the encodings used by the token formats, ordered by digit value.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(digit for digit in _BASE62 if digit not in "0OIl")
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator coefficients for the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Bare hex keys have no keyword, so lowercase hex digits are mapped to "#" and a run of "#" acts as the keyword.
_HEX_RUN_MARKER = "#" * 24
_HEX_MASK_TABLE = bytes(
    ord("#") if chr(byte) in "0123456789abcdef" else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of secret. ``pattern`` must match from the start of one of the lowercase ``keywords``."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    validate: Callable[[re.Match], bool]


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def _has_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], _BASE62)


def _has_valid_base58_checksum(match: re.Match) -> bool:
    data = _decode_base_n(match[0], _BASE58).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _has_valid_bech32_checksum(match: re.Match) -> bool:
    prefix, _, digits = match[0].lower().rpartition("1")
    if not set(digits) <= set(_BECH32):
        return False
    values = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(_BECH32.index, digits),
    ]
    checksum = 1
    for value in values:
        overflow = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient if overflow >> bit & 1 else 0
    return checksum == 1


def _has_valid_jwt_header(match: re.Match) -> bool:
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(match["header"] + "=="))
    except (ValueError, RecursionError):
        return False


def _has_valid_key_body(match: re.Match) -> bool:
    """Return whether the body is an OpenSSH key or a DER sequence whose declared length matches its actual length."""
    try:
        body = base64.b64decode(match["body"])
    except ValueError:
        return False
    if len(body) < 4 or body[0] != 0x30:
        return body.startswith(b"openssh-key-v1\0")
    length_bytes = body[1] & 0x7F if body[1] & 0x80 else 0
    declared_length = (
        int.from_bytes(body[2 : 2 + length_bytes]) if length_bytes else body[1]
    )
    return len(body) == 2 + length_bytes + declared_length


GENERIC_DETECTORS = (
    Detector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    Detector("access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    Detector(
        "hex",
        (_HEX_RUN_MARKER,),
        r"[0-9a-f]+",
        lambda match: len(match[0]) >= len(_HEX_RUN_MARKER),
    ),
)
_CRC_TOKEN = r"(?P<body>[0-9A-Za-z]{30})(?P<check>[0-9A-Za-z]{6})\b"
VALIDATED_DETECTORS = (
    Detector(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_" + _CRC_TOKEN,
        _has_valid_crc32,
    ),
    Detector("npm", ("npm_",), r"\bnpm_" + _CRC_TOKEN, _has_valid_crc32),
    Detector(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{_BASE58}]{{107}}\b",
        _has_valid_base58_checksum,
    ),
    Detector(
        "age",
        ("age-secret-key-1",),
        r"\bAGE-SECRET-KEY-1[0-9A-Z]{58}\b",
        _has_valid_bech32_checksum,
    ),
    Detector(
        "jwt",
        ("eyj",),
        r"(?<![\w-])(?P<header>eyJ[\w-]++)\.[\w-]++\.[\w-]{16,}",
        _has_valid_jwt_header,
    ),
    Detector(
        "pem",
        ("-----begin ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----(?P<body>[A-Za-z0-9+/=\s]++)-----END \1-----",
        _has_valid_key_body,
    ),
)
DETECTORS = GENERIC_DETECTORS + VALIDATED_DETECTORS


class Scanner:
    """Secret scanner that compiles detectors into one keyword automaton and an anchored regex per detector."""

    def __init__(self, detectors: Sequence[Detector] = DETECTORS):
        self._detectors = detectors
        self._patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        self._kinds = [detector.kind for detector in detectors]
        self._by_shape = [
            idx
            for idx, detector in enumerate(detectors)
            if _HEX_RUN_MARKER in detector.keywords
        ]
        self._automaton = ahocorasick.Automaton()
        for keyword in {
            keyword for detector in detectors for keyword in detector.keywords
        }:
            detector_indices = [
                idx
                for idx, detector in enumerate(detectors)
                if keyword in detector.keywords
            ]
            self._automaton.add_word(keyword, (len(keyword), detector_indices))
        self._automaton.make_automaton()

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        # Encoding one byte per code point preserves offsets and limits case folding to ASCII letters.
        ascii_bytes = text.encode("ascii", "replace")
        for last_offset, (length, detector_indices) in self._automaton.iter(
            ascii_bytes.lower().decode()
        ):
            yield from ((last_offset + 1 - length, idx) for idx in detector_indices)
        hex_mask = ascii_bytes.translate(_HEX_MASK_TABLE).decode() + " "
        end = 0
        while (start := hex_mask.find(_HEX_RUN_MARKER, end)) >= 0:
            yield from ((start, idx) for idx in self._by_shape)
            end = hex_mask.index(" ", start)

    def scan(self, text: str) -> list[Span]:
        """Return the leftmost non-overlapping matches of each kind. A match that fails validation is not rescanned."""
        spans = []
        last_match_ends = [0] * len(self._detectors)
        for start, idx in sorted(self._hits(text)):
            if start >= last_match_ends[idx] and (
                match := self._patterns[idx].match(text, start)
            ):
                last_match_ends[idx] = match.end()
                if self._detectors[idx].validate(match):
                    spans.append((self._kinds[idx], start, match.end()))
        return in_order(spans, self._kinds)


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a ``secrets`` column of spans sorted by start offset, then detector. Spans do not contain the secret value."""
    return docs.withColumn(
        "secrets",
        map_texts(make_batch_function(Scanner(detectors).scan), "text", SPANS_SCHEMA),
    )


def redact_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Replace each secret in ``text`` with a placeholder for its kind, such as ``[ACCESS]``. Nulls are preserved."""
    scanner = Scanner(detectors)
    redacted = map_texts(
        make_batch_function(lambda text: mask_spans(text, scanner.scan(text))),
        "text",
        "string",
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))
