"""A lenient HTML tokenizer that runs in linear time on any input."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

_MARKUP = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# End-tag patterns for raw text elements, whose content is neither markup nor body text.
_RAW_TEXT_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE | re.ASCII)
    for tag in "script style title textarea noscript noframes noembed iframe".split()
}


def tokens(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, lower-case name, end-tag flag, raw attributes) for each tag.

    Comments, declarations and the end of the page have the name "". The content of raw text
    elements such as ``<script>`` and ``<style>`` is skipped.
    """
    position = 0
    while match := _MARKUP.search(page, position):
        slash, name, raw_attrs = match.groups("")
        name = name.lower()
        yield page[position : match.start()], name, bool(slash), raw_attrs
        position = match.end()
        if name in _RAW_TEXT_END_TAGS and not slash and not raw_attrs.endswith("/"):
            position = _RAW_TEXT_END_TAGS[name].search(page, position).start()
    yield page[position:], "", False, ""


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Map lower-case attribute names to decoded values, keeping the first of any duplicates."""
    return {
        name.lower(): decode_references("".join(values))
        for name, *values in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def decode_references(text: str) -> str:
    """Decode HTML character references, including those with more digits than ``int`` accepts."""
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )
