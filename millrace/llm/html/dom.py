"""Parse HTML into a tree of block elements, tolerating malformed markup as a browser would."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new text block. Custom elements (tags with a hyphen) also start one.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section "
    "summary table td th tr ul".split()
)
# Elements with no content, and elements whose content is not readable text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas object option select svg template video".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|iframe)(?![^\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>"
    r".*?(?:</\1(?![^\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits, and valid code points have at most seven.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class DomTree:
    """Block elements and text runs in document order. Node 0 is the root and its own parent.

    `names` holds each element's class, id, role and itemprop values. `link_chars` holds the number
    of characters in each text run that are inside links.
    """

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def add(
        self, parent: int, tag: str, names: str = "", text: str = "", link_len: int = 0
    ) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.link_chars.append(link_len)
        return len(self.tags) - 1


def parse(html: str) -> DomTree:
    """Parse any string into a `DomTree`, skipping scripts, styles, comments and hidden elements."""
    builder = _TreeBuilder()
    leading_text, *tokens = _MARKUP_RE.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.text(leading_text)
    for slash, tag, attributes, text in zip(
        *(tokens[offset::5] for offset in range(1, 5))
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_run()
    return builder.tree


class _TreeBuilder:
    def __init__(self):
        self.tree = DomTree()
        # Stack of open elements as (tag, node index). The index is None if the content is skipped.
        self._open: list[tuple[str, int | None]] = [("", self.tree.add(0, "html"))]
        self._open_count = Counter()
        self._run: list[str] = []
        self._run_parent = 0
        self._link_chars = 0
        self._in_link = False

    def text(self, raw: str) -> None:
        parent = self._open[-1][1]
        if parent is not None:
            text = (
                unescape(_OVERLONG_CHAR_REF_RE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._run.append(text)
            self._run_parent = parent
            self._link_chars += len(text.strip()) if self._in_link else 0

    def end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self.tree.add(
                    self._run_parent,
                    TEXT_TAG,
                    "",
                    text,
                    min(self._link_chars, len(text)),
                )
            self._run, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag == "hr":
            self.end_run()
        elif tag in BLOCK_TAGS or "-" in tag and not self._open_count["p"]:
            self._end_implied_by(tag)
            names, hidden = _parse_attributes(attributes)
            parent = self._open[-1][1]
            if hidden or parent is None:
                self._push(tag, None)
            else:
                self.end_run()
                self._push(tag, self.tree.add(parent, tag, names))
        elif tag not in VOID_TAGS and tag not in ("html", "body"):
            self._in_link |= tag == "a"
            skip = (
                tag in NON_TEXT_TAGS
                or self._open_count[tag]
                or _parse_attributes(attributes)[1]
            )
            if skip and not attributes.endswith("/"):
                self._push(tag, None)

    def end(self, tag: str) -> None:
        self._in_link &= tag not in ("a", "li", "td", "p")
        if tag in HEADING_TAGS and self._open[-1][0] in HEADING_TAGS:
            tag = self._open[-1][0]
        remaining = self._open_count[tag] - 1
        while self._open_count[tag] > remaining >= 0:
            closed_tag, node = self._open.pop()
            self._open_count[closed_tag] -= 1
            if node is not None:
                self.end_run()

    def _push(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._open_count[tag] += 1

    def _end_implied_by(self, tag: str) -> None:
        if self._open_count["p"]:
            self.end("p")
        if self._open[-1][0] in HEADING_TAGS and tag != "div":
            self.end(self._open[-1][0])
        if tag in IMPLIED_END_TAGS:
            targets, scopes = IMPLIED_END_TAGS[tag]
            if any(self._open_count[name] for name in targets):
                self._end_nearest(targets, scopes)

    def _end_nearest(self, targets: set[str], scopes: set[str]) -> None:
        nearest = next(
            tag for tag, _ in reversed(self._open) if tag in targets or tag in scopes
        )
        if nearest in targets:
            self.end(nearest)


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's joined class, id, role and itemprop values, and whether it is hidden."""
    if not attributes:
        return "", False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = [
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    ]
    hidden = (
        "hidden" in values
        or "style" in values
        and bool(_HIDDEN_STYLE_RE.search(values["style"]))
    )
    return " ".join(names), hidden
