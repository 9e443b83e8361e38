"""Extract the visible text, title, meta tags and links from HTML in one linear pass that accepts any input."""

import re
from html import unescape
from typing import NamedTuple

# Elements that start a new line of text.
BLOCK_ELEMENTS = frozenset("""
    address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul
    """.split())
# Maps each linking element to the attribute that holds its URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
# Each alternative consumes unclosed markup to the end of the page, so nothing is scanned twice.
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|title|noscript|template)(?![^\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1\s*>|\Z)
        | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# No code point needs this many digits, and Python raises an error when parsing very long integers.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class Page(NamedTuple):
    """Parsed page content. ``text`` has one line per block element, with whitespace collapsed."""

    title: str | None
    text: str
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def _unescape_html(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _normalize_text(text: str) -> str:
    return " ".join(_unescape_html(text).split())


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source))
    return {
        name.lower(): _unescape_html(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def parse_page(html: str) -> Page:
    """Parse an HTML page, skipping comments, scripts and styles. The title becomes the first line of text."""
    parts = _MARKUP.split(html)
    title = None
    lines = []
    line_parts = [parts[0]]
    metas = []
    links = []
    anchor_parts: list[str] | None = None
    for hidden_tag, content, tag, attributes, trailing_text in zip(
        *(parts[group::5] for group in range(1, 6))
    ):
        tag = (tag or hidden_tag or "").lower()
        if tag.lstrip("/") in BLOCK_ELEMENTS:
            if line_parts:
                lines.append(_normalize_text("".join(line_parts)))
                line_parts = []
        elif tag == "/a":
            anchor_parts = None
        elif tag in LINK_ATTRIBUTES:
            label_parts: list[str] = []
            anchor_parts = label_parts if tag == "a" else anchor_parts
            if url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[tag]):
                links.append(
                    (f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", url, label_parts)
                )
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag == "title" and title is None:
            title = _normalize_text(content or "")
        if trailing_text:
            line_parts.append(trailing_text)
            if anchor_parts is not None:
                anchor_parts.append(trailing_text)
    text = "\n".join(
        filter(None, [title, *lines, _normalize_text("".join(line_parts))])
    )
    link_records = [
        {"path": path, "url": url, "text": _normalize_text("".join(label_parts))}
        for path, url, label_parts in links
    ]
    return Page(title, text, metas, link_records)
