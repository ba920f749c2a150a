"""Extract the text, title and links from an HTTP payload."""

import codecs
import re
from html import unescape

import pyarrow as pa

from tallyhouse.llm.warc.encodings import decode_payload

PAGE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "title": pa.string(),
        "links": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)

# HTML elements that begin a new line, and those whose content is not rendered.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
_HIDDEN_TAGS = "script|style|title|template|noscript|iframe"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
          |({_HIDDEN_TAGS})(?![^\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1\s*>|\Z)
          |/?([a-z][^\s/>]*+)({_ATTRIBUTES})>?
          |[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def read_page(payload: bytes, content_type: str, encodings: str) -> dict:
    """Parse a payload into a `PAGE_TYPE` dict, setting `problem` if some or all of the text was lost.

    `encodings` are listed in the order they were applied.
    """
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type and not media_type.startswith("text/") and "html" not in media_type:
        return {"problem": "not text"}
    try:
        content, is_intact = decode_payload(
            payload, re.findall(r"[\w-]+", encodings.lower())
        )
    except ValueError:
        return {"problem": "cannot be unpacked"}
    source = _decode_content(content, content_type)
    is_html = "html" in media_type or not media_type and source.lstrip().startswith("<")
    page = parse_html(source) if is_html else {"text": source}
    return page if is_intact else page | {"problem": "damaged payload"}


def parse_html(source: str) -> dict:
    """Extract the visible `text` (one line per block), the first `title` and the unresolved `links`."""
    leading_text, *parts = _MARKUP.split(source)
    blocks, titles, links = [[leading_text]], [], []
    for hidden_tag, content, tag, attributes, text in zip(*[iter(parts)] * 5):
        tag_name = (tag or hidden_tag or "").lower()
        if tag_name in _BLOCK_TAGS:
            blocks.append([])
        elif tag_name == "title" and hidden_tag:
            titles.append(_normalize_text(content))
        elif tag_name == "a" and (href := _HREF.search(attributes)):
            links.append(_unescape_html(href[href.lastindex]))
        if text:
            blocks[-1].append(text)
    lines = (_normalize_text("".join(block)) for block in blocks if block)
    return {
        "text": "\n".join(filter(None, lines)),
        "title": next(iter(titles), None),
        "links": links,
    }


def _normalize_text(text: str) -> str:
    return " ".join(_unescape_html(text).split())


def _unescape_html(text: str) -> str:
    # Python rejects integers with thousands of digits, which are not valid code points anyway.
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _decode_content(content: bytes, content_type: str) -> str:
    """Decode with the first usable charset from the byte order mark, header or page, falling back to UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declared_charsets = [
        name.decode()
        for name in _CHARSET.findall(content_type.encode() + b";" + content[:1024])
    ]
    for charset in bom_charsets + declared_charsets:
        try:
            # Browsers treat Latin-1 and ASCII as Windows-1252. Some codecs can produce lone surrogates.
            charset = (
                "cp1252"
                if codecs.lookup(charset).name in ("iso8859-1", "ascii")
                else charset
            )
            return content.decode(charset, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")
