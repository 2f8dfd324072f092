"""Parse HTML into a tree of visible elements, inferring omitted tags."""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape

from corpuslens.llm.html_style import StyleSheet

# Elements nested deeper than this become siblings, as they do in browsers. No text is lost.
MAX_DEPTH = 128

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
BLOCKS = (HEADINGS | LISTS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li listing main nav p pre search section summary table "
    "xmp".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_NON_RENDERED_TAGS = (_RAW_TEXT - {"textarea", "xmp"}).union(
    "audio canvas datalist defs desc metadata rp template video".split()
)
_FOREIGN = frozenset({"math", "svg"})
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELLS | {"button", "caption", "marquee", "object"}

# Maps a start tag to the elements it implicitly closes and the scope boundaries of that search.
_IMPLIED_ENDS = {
    "li": ({"li"}, _SCOPE | LISTS),
    "a": ({"a"}, _SCOPE | BLOCKS),
    "option": ({"option"}, _SCOPE | {"select"}),
    "optgroup": ({"option", "optgroup"}, _SCOPE | {"select"}),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS, (_TABLE_PARTS, _TABLE_SCOPE)),
}

_SHOWS_TEXT = {"visible": True, "hidden": False, "collapse": False}

# Matches a tag, comment or declaration. Unterminated markup extends to the end of the page.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Used to truncate numeric character references: Python refuses to parse integers with thousands of
# digits, and values that large are not valid code points anyway.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element with its visible text nodes and child elements.

    Attributes:
        shows_text: False under ``visibility: hidden``, which a descendant may override.
        names: The simple CSS selectors (tag, id and classes) that match this element.
        style: The ``display``, ``visibility`` and ``white-space`` values, where declared.
    """

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    shows_text: bool = True
    children: list["Element | str"] = field(default_factory=list)
    names: frozenset[str] = frozenset()
    style: dict[str, str] = field(default_factory=dict)


def parse(page: str) -> tuple[Element, str | None]:
    """Parse a page into its body element and title. Accepts any string, however malformed."""
    tokens = list(_tokens(page))
    raw_texts = [
        (tag, content) for kind, tag, content in tokens if kind == "text" and tag
    ]
    builder = _TreeBuilder(
        StyleSheet("".join(css for tag, css in raw_texts if tag == "style"))
    )
    for kind, tag, content in tokens:
        if kind == "text":
            builder.text(content)
        elif kind == "start":
            builder.start(tag, content)
        else:
            builder.end(tag)
    return builder.stack[0], next(
        (text for tag, text in raw_texts if tag == "title"), None
    )


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(kind, tag, content)`` tokens, where kind is ``start``, ``end`` or ``text``.

    A start token's content is its attribute string. A text token's tag is the enclosing raw text
    element, if any.
    """
    pos = foreign_depth = 0
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            yield "text", "", _decode_entities(page[pos : markup.start()])
        pos, (is_end, tag, attributes) = markup.end(), markup.groups()
        if tag:
            yield "end" if is_end else "start", (tag := tag.lower()), attributes
            # Only foreign content (SVG, MathML) has self-closing tags and its own title elements.
            is_self_closing = attributes.endswith("/") and (
                foreign_depth or tag in _FOREIGN
            )
            if tag in _FOREIGN and not is_self_closing:
                foreign_depth = (
                    max(foreign_depth - 1, 0) if is_end else foreign_depth + 1
                )
            elif tag in _RAW_TEXT and not is_end and not is_self_closing:
                end_tag = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(
                    page, pos
                )
                content = page[pos : end_tag.start()]
                pos = end_tag.start()
                parent_tag = "" if foreign_depth and tag == "title" else tag
                yield "text", parent_tag, (
                    _decode_entities(content)
                    if tag in ("textarea", "title")
                    else content
                )
    yield "text", "", _decode_entities(page[pos:])


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


class _TreeBuilder:
    """Maintains the stack of open elements. Hidden ones are pushed but never added to the tree."""

    def __init__(self, stylesheet: StyleSheet) -> None:
        self.stack = [Element("body", names=frozenset({"html", "body"}))]
        self._open: Counter[str] = Counter()
        self._sheet = stylesheet

    def text(self, content: str) -> None:
        if self.stack[-1].shows_text and not self._is_folded(""):
            self.stack[-1].children.append(content)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        matches = reversed(_ATTRIBUTE.findall(raw_attributes))
        attributes = {name.lower(): "".join(values) for name, *values in matches}
        element = Element(tag, attributes, names=self._sheet.names(tag, attributes))
        # Elements allowed in <head> are already hidden, so one root represents all three tags.
        if tag in ("html", "head", "body"):
            self.stack[0].names |= element.names if tag != "head" else set()
            return
        if tag in _TABLE_PARTS and not self._open["table"]:
            return
        self._imply_tags(tag)
        if len(self.stack) >= MAX_DEPTH:
            self._close_from(MAX_DEPTH - 1)
        if element.names or "style" in attributes:
            path = [*(ancestor.names for ancestor in self.stack), element.names]
            element.style = self._sheet.style(
                path[:1] + path, attributes.get("style", "")
            )
        inherited_visibility = self.stack[-1].shows_text
        element.shows_text = _SHOWS_TEXT.get(
            element.style.get("visibility"), inherited_visibility
        )
        if not self._is_hidden(element) and not self._is_folded(tag):
            self.stack[-1].children.append(element)
        is_foreign = tag in _FOREIGN or self._open["math"] or self._open["svg"]
        if tag not in _VOID and not (is_foreign and raw_attributes.endswith("/")):
            self.stack.append(element)
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._open["p"]:
            self.start(tag)
        if tag in _TABLE_PARTS or tag in _TABLE_SCOPE:
            self._close({tag}, _TABLE_SCOPE if tag != "template" else ())
        elif tag in BLOCKS or tag in _SCOPE or tag in _NON_RENDERED_TAGS:
            self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE)
        elif not self._close({tag}, _SCOPE | BLOCKS):
            self._close_around_blocks(tag)

    def _imply_tags(self, tag: str) -> None:
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self._close(HEADINGS, _SCOPE)
        while tag in _IMPLIED_ENDS and self._close(*_IMPLIED_ENDS[tag]):
            pass
        if tag in CELLS and self._find({"tr"}, _TABLE_SCOPE) is None:
            self.start("tr")

    def _find(self, tags: Collection[str], boundaries: Collection[str]) -> int | None:
        """Return the depth of the innermost open element in scope that matches ``tags``, if any."""
        if any(self._open[tag] for tag in tags):
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth].tag in tags:
                    return depth
                if self.stack[depth].tag in boundaries:
                    break
        return None

    def _close(self, tags: Collection[str], boundaries: Collection[str]) -> bool:
        depth = self._find(tags, boundaries)
        if depth is not None:
            self._close_from(depth)
        return depth is not None

    def _close_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            self._open[self.stack.pop().tag] -= 1

    def _close_around_blocks(self, tag: str) -> None:
        """Close an inline element but leave its blocks open, as in ``<b><p>one</b> two</p>``."""
        if (depth := self._find({tag}, _SCOPE)) is not None:
            self._open[self.stack.pop(depth).tag] -= 1

    def _is_folded(self, tag: str) -> bool:
        parent = self.stack[-1]
        return (
            parent.tag == "details"
            and "open" not in parent.attributes
            and tag != "summary"
        )

    def _is_hidden(self, element: Element) -> bool:
        tag, attributes = element.tag, element.attributes
        if tag in _NON_RENDERED_TAGS or tag == "dialog" and "open" not in attributes:
            return True
        return (
            element.style.get("display", "none" if "hidden" in attributes else "")
            == "none"
        )
