"""Parse possibly malformed HTML into an element tree, inferring omitted tags."""

from __future__ import annotations

import re
from html import unescape

HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main menu nav ol p pre search section
    summary table ul xmp""".split()
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})

# Elements nested deeper than this are flattened into siblings, as in browsers, so no text is lost.
MAX_DEPTH = 100

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title xmp".split()
}
_TABLE_SCOPE = frozenset({"table", "template"})
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}
_DEFAULT_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"button", "caption", "object"}
_LIST_ITEM_SCOPE = _DEFAULT_SCOPE | (BLOCK_TAGS - {"address", "div", "p"})

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_SCOPE),
    "a": ({"a"}, _DEFAULT_SCOPE | BLOCK_TAGS),
    "option": ({"option"}, _DEFAULT_SCOPE | {"select"}),
    "optgroup": ({"option", "optgroup"}, _DEFAULT_SCOPE | {"select"}),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _DEFAULT_SCOPE | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, (_TABLE_PART_TAGS, _TABLE_SCOPE)),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


def parse_html(html: str) -> Element:
    """Parse a page and return its root element, whose only child is ``body``.

    Accepts any string: unmatched end tags are ignored and unclosed elements are closed implicitly.
    """
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.text(_decode_char_refs(html[pos : markup.start()]))
        pos = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        if is_end_tag:
            builder.end(tag.lower())
        elif tag := tag.lower():
            builder.start(tag, attributes)
            if tag in _RAW_TEXT_END and builder.tags[-1] == tag:
                end_match = _RAW_TEXT_END[tag].search(html, pos)
                content = html[pos : end_match.start()]
                pos = end_match.end()
                builder.text(
                    _decode_char_refs(content)
                    if tag in ("textarea", "title")
                    else content
                )
                builder.end(tag)
    builder.text(_decode_char_refs(html[pos:]))
    return builder.root


def _decode_char_refs(text: str) -> str:
    """Decode character references. Overlong numeric ones are truncated but remain out of range."""
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    pairs = reversed(_ATTRIBUTE.findall(source)) if source else ()
    return {name.lower(): "".join(value) for name, *value in pairs}


class _TreeBuilder:
    """Build the tree using a stack of ``open`` elements and their ``tags``.

    No ``head`` element is created, since none of its children are rendered.
    """

    def __init__(self) -> None:
        self.root = Element("html", {})
        body = Element("body", {})
        self.root.children.append(body)
        self.open, self.tags = [body], ["body"]

    def text(self, text: str) -> None:
        if text:
            self.open[-1].children.append(text)

    def start(self, tag: str, source: str) -> None:
        if tag in ("html", "body"):
            implied_element = self.root if tag == "html" else self.open[0]
            for name, value in _parse_attributes(source).items():
                implied_element.attributes.setdefault(name, value)
            return
        if tag == "head" or (
            tag in _TABLE_PART_TAGS and _TABLE_SCOPE.isdisjoint(self.tags)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close({"p"}, _DEFAULT_SCOPE)
        if tag in HEADING_TAGS and self.tags[-1] in HEADING_TAGS:
            self._close(HEADING_TAGS, _DEFAULT_SCOPE)
        if tag in CELL_TAGS and self._find({"tr"}, _TABLE_SCOPE) is None:
            self._add(Element("tr", {}))
        element = Element(tag, _parse_attributes(source))
        is_self_closing = source.endswith("/") and not {"svg", "math"}.isdisjoint(
            [tag, *self.tags]
        )
        self._add(element, stays_open=tag not in _VOID_TAGS and not is_self_closing)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, "")
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag == "template":
            self._close({tag}, frozenset())
        elif tag in BLOCK_TAGS:
            scope = _DEFAULT_SCOPE | {"ol", "ul"} if tag == "li" else _DEFAULT_SCOPE
            if (
                not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope)
                and tag == "p"
            ):
                self._add(Element("p", {}), stays_open=False)
        elif depth := self._find({tag}, _DEFAULT_SCOPE):
            # Close a misnested inline element, but keep any blocks inside it open.
            end = (
                len(self.open)
                if BLOCK_TAGS.isdisjoint(self.tags[depth:])
                else depth + 1
            )
            del self.open[depth:end], self.tags[depth:end]

    def _add(self, element: Element, stays_open: bool = True) -> None:
        if stays_open and len(self.open) >= MAX_DEPTH:
            del self.open[-1], self.tags[-1]
        self.open[-1].children.append(element)
        if stays_open:
            self.open.append(element)
            self.tags.append(element.tag)

    def _find(self, tags: set[str], scope: frozenset[str]) -> int | None:
        for depth in range(len(self.tags) - 1, 0, -1):
            if self.tags[depth] in tags:
                return depth
            if self.tags[depth] in scope:
                break
        return None

    def _close(self, tags: set[str], scope: frozenset[str]) -> bool:
        if depth := self._find(tags, scope):
            del self.open[depth:], self.tags[depth:]
        return depth is not None
