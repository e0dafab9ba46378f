"""Detect a page's character encoding and decode its bytes."""

import codecs
import re
from collections.abc import Iterator

from pyspark.sql import Column

from rookmill.functions.rowwise import map_rows

BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}
LEGACY_ENCODING = "windows-1252"

# Also match comments, scripts and styles so that tag-like text inside them is skipped.
_META_TAG_PATTERN = re.compile(
    rb"""<!--.*?(?:-->|\Z) | <(script|style)\b.*?(?:</\1|\Z)
       | <meta[\s/]((?:"[^"<]*"|'[^'<]*'|[^>])*+)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(rb"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=["'\s]*([\w:.-]+)""")


def decode_page(body: Column | str) -> Column:
    """Decode bytes into a struct of ``encoding`` and ``decoded_html``, both null for null input."""

    def decode(raw: bytes | None) -> tuple:
        return (None, None) if raw is None else decode_body(raw)

    return map_rows(decode, body, "encoding string, decoded_html string")


def decode_body(body: bytes, header_charset: str | None = None) -> tuple[str, str]:
    """Return a page's encoding and text. Invalid bytes become U+FFFD; unknown charsets are skipped.

    A byte order mark takes precedence, then the HTTP header, then the first ``<meta>`` declaration.
    Without any of these, try UTF-8 and fall back to Windows-1252.
    """
    for bom, encoding in BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return encoding, body[len(bom) :].decode(encoding, errors="replace")
    for encoding in _iter_declared_encodings(body, header_charset):
        try:
            # Python also has codecs that aren't character sets and may produce lone surrogates.
            return encoding, body.decode(encoding, errors="replace").encode().decode()
        except (LookupError, ValueError):
            continue
    try:
        return "utf-8", body.decode()
    except UnicodeDecodeError:
        return LEGACY_ENCODING, body.decode(LEGACY_ENCODING, errors="replace")


def _iter_declared_encodings(body: bytes, header_charset: str | None) -> Iterator[str]:
    if header_charset:
        yield header_charset.lower()
    for tag in _META_TAG_PATTERN.finditer(body):
        attribute_pairs = _ATTRIBUTE_PATTERN.findall((tag[2] or b"").lower())
        attributes = {
            name: value.strip(b"\"' /") for name, value in reversed(attribute_pairs)
        }
        charset = attributes.get(b"charset")
        if not charset and attributes.get(b"http-equiv") == b"content-type":
            charset_match = _CHARSET_PATTERN.search(attributes.get(b"content", b""))
            charset = charset_match and charset_match[1]
        if charset:
            yield charset.decode("latin-1")
