"""An HTML tokenizer that accepts any input and runs in linear time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = range(3)

MARKUP = re.compile(
    r"""
      <(?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*) (?P<attributes>(?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) >?
    | <!-- (?:-?> | .*?(?:--!?>|\Z))
    | <[!?/] [^>]* >?
    """,
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(
    r"""([^\s=/]+) (?:\s*=\s* ("[^"]*" | '[^']*' | \S*))?""", re.VERBOSE
)
# Raw text elements contain no body text, and only their own end tag counts as markup.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?=</{tag}[\s/>])|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}


def tokens(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield each token's type, its decoded text or lowercase tag name, and the raw attribute string for start tags."""
    position = 0
    while match := MARKUP.search(html, position):
        if match.start() > position:
            yield TEXT, _decode_entities(html[position : match.start()]), ""
        (slash, tag, raw_attributes), position = match.groups(""), match.end()
        if tag := tag.lower():
            yield END if slash else START, tag, raw_attributes
            if (
                not slash
                and raw_attributes.endswith("/")
                and raw_attributes[-2:-1] in " \t\r\n\"'"
            ):
                yield END, tag, ""
            elif not slash and tag in RAW_TEXT_END_PATTERNS:
                position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    yield TEXT, _decode_entities(html[position:]), ""


def parse_attributes(raw_attributes: str) -> Iterator[tuple[str, str]]:
    """Parse a raw attribute string into (lowercase name, unquoted value) pairs."""
    return (
        (name.lower(), value.strip("\"'"))
        for name, value in ATTRIBUTE.findall(raw_attributes)
    )


def _decode_entities(text: str) -> str:
    """Decode character references.

    Decimal references are truncated to eight significant digits because Python rejects very long integer strings.
    Eight digits already exceed the Unicode range, so the result is unaffected.
    """
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )
