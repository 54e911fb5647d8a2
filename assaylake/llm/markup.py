"""Tokenize HTML into tags and text in a single linear pass, tolerating malformed markup."""

import html
import re
from collections.abc import Iterator

# Block elements start a new text block. Void elements have no content and no end tag.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Unclosed constructs extend to the end of the page, as in a browser, which avoids backtracking.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|iframe|xmp)(?![^\s/>])({_ATTRIBUTES})>?"
    r"(.*?)(?:</\1(?![^\s/>])[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?|/[^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_NUMERIC_CHAR_REF = re.compile(r"(?<=&#)0*+([0-9]{1,8})[0-9]*+")


def tokens(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (preceding text, lowercase name, unparsed attributes, raw content) for each tag.

    End tag names start with ``/``. Comments, declarations and the end of the page have an empty name.
    Only raw text elements such as ``script`` and ``title``, which cannot contain tags, have raw content.
    Each is emitted as a single token whose name starts with ``!``.
    """
    parts = _MARKUP.split(page) + [None] * 5
    for text, raw_name, raw_attr_text, content, name, attr_text in zip(
        *[iter(parts)] * 6
    ):
        if raw_name:
            yield text, f"!{raw_name.lower()}", raw_attr_text, content
        else:
            yield text, (name or "").lower(), attr_text or "", ""


def attributes(attr_text: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(attr_text))
    return {
        name.lower(): unescape_html(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def unescape_html(text: str) -> str:
    """Decode HTML character references. Out-of-range numeric references become U+FFFD."""
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"\1", text) if "&#" in text else text)


def normalize_text(text: str) -> str:
    """Decode character references, trim the text and collapse each run of whitespace to one space."""
    return " ".join(unescape_html(text).split())
