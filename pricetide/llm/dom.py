"""Parse an HTML page into a tree of block elements and the text blocks they contain.

Siblings with the same role, such as the paragraphs of an article or the items of a menu, are merged
into one node, called a *branch*. A branch is identified by its path of tags, classes and ids, so
the same part of a site's template has the same path on every page.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from pricetide.llm.markup import parse_attributes, decode_references, tokens

# Branch categories inferred from the markup alone. FURNITURE means boilerplate.
UNMARKED, CONTENT, HEADER, FURNITURE = range(4)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}

# Block-level tags. For layout tags, siblings with the same label are distinguished by position.
_LAYOUT_TAGS = frozenset("div table td center".split())
_BLOCK_TAGS = (
    _LAYOUT_TAGS
    | PROSE_TAGS
    | frozenset(
        """address article aside caption dd details dialog dl dt fieldset figcaption figure footer form
    header hgroup legend li main menu nav ol section summary tbody tfoot th thead tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PAGE_TAGS = frozenset("html head body".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Tags, roles and class or id tokens that indicate boilerplate, headers and main content.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog disqus footer form menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies search
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_HEADER_NAMES = frozenset(("header", "masthead"))
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_INLINE_AD_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement sponsored".split()
)

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TOPIC_OR_STATE = re.compile(r"(?<!\S)(?:tag|category|has|with|no)[-_]\S*")
_DIGITS = re.compile(r"[0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class DomNode(NamedTuple):
    parent: int
    tag: str
    label: str
    mark: int
    position: int = 0


class TextBlock(NamedTuple):
    branch: int
    text: str
    link_chars: int


class Page:
    """A parsed page: ``branches`` (parents first, root at 0) and text ``blocks`` in page order."""

    def __init__(self, html: str):
        self.branches = [DomNode(-1, "", "", UNMARKED)]
        self.blocks: list[TextBlock] = []
        self._numbers: dict[DomNode, int] = {}
        self._siblings: Counter = Counter()
        self._open = [0]
        self._open_tags: Counter = Counter()
        self._runs: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._link_depth = 0
        self._muted_by = ""
        self._muted_nesting = 0
        self._muted_depth = 0
        for text, tag, is_end_tag, raw_attrs in tokens(html.removeprefix("\ufeff")):
            if text and not self._muted_by:
                self._runs.append(decode_references(text))
                self._link_chars += len(self._runs[-1]) * self._in_link
            if tag in _BLOCK_TAGS:
                self._end_block()
                if is_end_tag:
                    self._close(tag)
                else:
                    self._start(tag, raw_attrs)
            elif tag:
                self._inline(tag, is_end_tag, raw_attrs)
        self._end_block()

    def marks(self) -> list[int]:
        """Classify each branch as ``UNMARKED``, ``CONTENT`` or ``FURNITURE``, with inheritance.

        Wrappers are often named after elements next to the article, so one that contains
        ``<main>``, or the title and most of the text, is not treated as boilerplate. Headings in
        an article's own header count as content.
        """
        char_counts = [0] * len(self.branches)
        for block in self.blocks:
            char_counts[block.branch] += len(block.text)
        subtree_tags = [{branch.tag} & {"main", "h1"} for branch in self.branches]
        for index in range(len(self.branches) - 1, 0, -1):
            char_counts[self.branches[index].parent] += char_counts[index]
            subtree_tags[self.branches[index].parent] |= subtree_tags[index]

        marks = [UNMARKED]
        for index, (parent, tag, _, mark, _) in enumerate(self.branches[1:], 1):
            wraps_article = (
                "h1" in subtree_tags[index]
                and 3 * char_counts[index] > 2 * char_counts[0]
            )
            if mark >= HEADER and (wraps_article or "main" in subtree_tags[index]):
                mark = UNMARKED
            if mark == HEADER and marks[parent] == UNMARKED:
                mark = FURNITURE
            mark = max(mark, marks[parent])
            marks.append(CONTENT if mark == HEADER and tag in HEADINGS else mark)
        return [FURNITURE if mark == HEADER else mark for mark in marks]

    def twins(self) -> list[bool]:
        """Flag branches that merge several elements or have a sibling with the same structure."""
        child_labels = [set() for _ in self.branches]
        for branch in self.branches[1:]:
            child_labels[branch.parent].add(branch.label)
        signatures = [
            (b.parent, b.label, frozenset(labels))
            for b, labels in zip(self.branches, child_labels)
        ]
        signature_counts = Counter(signatures)
        return [
            (
                signature_counts[signature]
                if branch.position
                else self._siblings[signature[:2]]
            )
            > 1
            for branch, signature in zip(self.branches, signatures)
        ]

    def _end_block(self) -> None:
        if self._runs:
            text = " ".join("".join(self._runs).split())
            if text:
                self.blocks.append(
                    TextBlock(self._open[-1], text, min(self._link_chars, len(text)))
                )
            self._runs, self._link_chars = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        implied_ends = _IMPLIED_END_TAGS.get(tag, ())
        while (
            innermost := self.branches[self._open[-1]].tag
        ) == "p" or innermost in implied_ends:
            self._pop()
        parent = self._open[-1]
        label, names, hidden = _describe_element(tag, raw_attrs)
        self._siblings[parent, label] += 1
        position = self._siblings[parent, label] if tag in _LAYOUT_TAGS else 0
        branch = DomNode(
            parent,
            tag,
            label,
            FURNITURE if hidden else _classify_names(names),
            position,
        )
        index = self._numbers.setdefault(branch, len(self.branches))
        if index == len(self.branches):
            self.branches.append(branch)
        self._open.append(index)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in HEADINGS and self.branches[self._open[-1]].tag in HEADINGS:
            self._pop()
        elif self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        """Close the innermost block element, along with any unclosed link or control inside it."""
        tag = self.branches[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._in_link = False
        if len(self._open) < self._muted_depth:
            self._muted_by = ""
        return tag

    def _inline(self, tag: str, is_end_tag: bool, raw_attrs: str) -> None:
        if self._muted_by:
            if tag == self._muted_by:
                self._muted_nesting += -1 if is_end_tag else 1
                self._muted_by = tag if self._muted_nesting else ""
        elif tag == "br":
            self._runs.append(" ")
        elif tag == "hr":
            self._end_block()
        elif not is_end_tag and _is_excluded_inline(tag, raw_attrs):
            self._muted_by, self._muted_nesting, self._muted_depth = (
                tag,
                1,
                len(self._open),
            )
        elif tag == "a":
            self._in_link, self._link_depth = "href" in raw_attrs.lower(), len(
                self._open
            )


def _describe_element(tag: str, raw_attrs: str) -> tuple[str, set[str], bool]:
    """Return an element's label, the names used to classify it, and whether it is hidden."""
    if not raw_attrs:
        return tag, {tag}, False
    attrs = parse_attributes(raw_attrs)
    class_and_id = " ".join(
        [*sorted(attrs.get("class", "").split()), attrs.get("id", "")]
    )
    parts = _NAME_PARTS.findall(_TOPIC_OR_STATE.sub("", class_and_id))
    names = {tag, attrs.get("role", "").lower(), *(part.lower() for part in parts)}
    hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    # A heading's id is generated from its text, so it does not indicate its role in the page.
    return (
        f"{tag} {_DIGITS.sub('', class_and_id)}".strip(),
        {tag} if tag in HEADINGS else names,
        hidden,
    )


def _classify_names(names: set[str]) -> int:
    if names & _BOILERPLATE_NAMES:
        return FURNITURE
    if names & _HEADER_NAMES:
        return HEADER
    return CONTENT if names & _CONTENT_NAMES else UNMARKED


def _is_excluded_inline(tag: str, raw_attrs: str) -> bool:
    """Return whether to skip an inline element because it is a control, an ad or hidden."""
    if tag in _VOID_TAGS or tag in _PAGE_TAGS or raw_attrs.endswith("/"):
        return False
    _, names, hidden = _describe_element(tag, raw_attrs)
    return tag in _CONTROL_TAGS or hidden or bool(names & _INLINE_AD_NAMES)
