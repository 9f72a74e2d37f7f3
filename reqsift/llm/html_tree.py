"""A lenient HTML parser that inserts implied tags and tracks element visibility."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

# Element categories, based on the HTML standard's parsing rules and default stylesheet.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea xmp iframe noembed noframes noscript".split()
)
_NON_RENDERED_TAGS = _RAW_TEXT_TAGS - {"textarea", "xmp"} | set(
    "template datalist rp audio video".split()
)
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li main menu nav ol p pre section summary table "
    "ul xmp".split()
)
CELL_TAGS = ("td", "th")
ROW_GROUP_TAGS = ("thead", "tbody", "tfoot")
_TABLE_TAGS = frozenset(
    (*CELL_TAGS, *ROW_GROUP_TAGS, "tr", "caption", "colgroup", "table")
)
_SCOPE_TAGS = ("table", *CELL_TAGS, "caption", "template", "button", "object")

# Start tag -> (open elements it implicitly closes, boundaries that prevent this if opened later).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu", *_SCOPE_TAGS)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", *_SCOPE_TAGS))),
    **dict.fromkeys(CELL_TAGS, ((*CELL_TAGS, "caption", "colgroup"), ("table",))),
    "tr": (("tr", "caption", "colgroup"), ("table",)),
    **dict.fromkeys(
        ROW_GROUP_TAGS, ((*ROW_GROUP_TAGS, "tr", "caption", "colgroup"), ("table",))
    ),
    "option": (("option",), ("select",)),
    "optgroup": (("optgroup", "option"), ("select",)),
    **dict.fromkeys(("rt", "rp"), (("rt", "rp"), ("ruby",))),
    "a": (("a",), _SCOPE_TAGS),
}

_TOKEN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I) for tag in _RAW_TEXT_TAGS}
_DISPLAY_NONE = re.compile(r"(?:^|;)\s*+display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*+visibility\s*:\s*(visible|hidden|collapse)", re.I)
_OVERLONG_REFERENCE = re.compile(r"&#\d{64,};?")


class Element:
    """An HTML element whose children are elements and visible text nodes."""

    def __init__(self, tag: str, attributes: dict[str, str], visible: bool) -> None:
        self.tag = tag
        self.attributes = attributes
        self.visible = visible
        self.children: list[Element | str] = []


def parse_visible_tree(markup: str) -> Element:
    """Parse a page and return its body, omitting elements and text a browser would not render."""
    tokens = list(_tokens(markup))
    sheets = (
        text for end_slash, tag, _, text in tokens if tag == "style" and not end_slash
    )
    builder = _TreeBuilder(
        {selector for sheet in sheets for selector in _hiding_selectors(sheet)}
    )
    for end_slash, tag, attributes, text in tokens:
        if end_slash:
            builder.end(tag)
        elif tag and tag not in _IMPLIED_TAGS:
            builder.start(tag, attributes)
        if text:
            builder.text(text)
    return builder.body


def _tokens(markup: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (end-tag slash, name, raw attributes, following text) for each tag."""
    position = 0
    end_slash = ""
    tag = ""
    attributes = ""
    while True:
        is_raw = tag in _RAW_TEXT_TAGS and not end_slash
        search_start = (
            _RAW_TEXT_END[tag].search(markup, position).start() if is_raw else position
        )
        token = _TOKEN.search(markup, search_start)
        yield end_slash, tag, attributes, markup[
            position : token.start() if token else None
        ]
        if not token:
            return
        position, (end_slash, tag, attributes) = token.end(), token.groups("")
        tag = tag.lower()


def _hiding_selectors(sheet: str) -> Iterator[str]:
    """Yield the selectors of a stylesheet's unconditional ``display: none`` rules."""
    depth, selectors = 0, ""
    tokens = re.split(r"([{}])", re.sub(r"/\*.*?(?:\*/|\Z)", "", sheet, flags=re.S))
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            depth = depth + 1
            selectors = text.rpartition(";")[2]
            continue
        if depth == 1 and _DISPLAY_NONE.search(text):
            yield from map(str.strip, selectors.split(","))
        depth = max(depth - 1, 0)


class _TreeBuilder:
    """Builds the tree with a stack of open elements, indexed by tag to avoid stack scans."""

    def __init__(self, hiding_selectors: set[str]) -> None:
        self.body = Element("body", {}, visible=True)
        self._hiding_selectors = hiding_selectors
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def text(self, text: str) -> None:
        if self._open[-1].visible:
            self._open[-1].children.append(
                html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
            )

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, ())
        if tag in CELL_TAGS and self._innermost(("tr",)) < self._innermost(("table",)):
            self.start("tr", "")
        pairs = reversed(_ATTRIBUTE.findall(raw_attrs))
        attributes = {name.lower(): "".join(value) for name, *value in pairs}
        parent = self._open[-1]
        visibility_match = _VISIBILITY.search(attributes.get("style", ""))
        visible = (
            visibility_match[1].lower() == "visible"
            if visibility_match
            else parent.visible
        )
        element = Element(tag, attributes, visible)
        if self._is_displayed(tag, attributes):
            parent.children.append(element)
        self_closing = raw_attrs.endswith("/") and (
            tag == "svg" or self._innermost(("svg", "math"))
        )
        if tag not in _VOID_TAGS and not self_closing:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def end(self, tag: str) -> None:
        boundaries = (
            ("table",)
            if tag in _TABLE_TAGS
            else _IMPLIED_END_TAGS.get(tag, ((), _SCOPE_TAGS))[1]
        )
        was_open = self._close(
            HEADING_TAGS if tag in HEADING_TAGS else (tag,), boundaries
        )
        if not was_open and tag in ("p", "br"):
            self._open[-1].children.append(Element(tag, {}, visible=True))

    def _is_displayed(self, tag: str, attributes: dict[str, str]) -> bool:
        classes = (f".{name}" for name in attributes.get("class", "").split())
        parent = self._open[-1]
        return not (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
            or (tag in ("desc", "defs", "metadata") and parent.tag == "svg")
            or _DISPLAY_NONE.search(attributes.get("style", ""))
            or not self._hiding_selectors.isdisjoint(
                (tag, f"#{attributes.get('id')}", *classes)
            )
        )

    def _innermost(self, tags: Iterable[str]) -> int:
        return max([self._depths[tag][-1] for tag in tags], default=0)

    def _close(self, tags: Iterable[str], boundaries: Iterable[str]) -> bool:
        """Close the innermost matching element and its descendants, if it is in scope."""
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(boundaries):
            return False
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        return True
