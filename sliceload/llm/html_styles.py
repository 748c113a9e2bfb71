"""Apply the rules in a page's embedded style sheets that affect text visibility and layout.

Supports tag, class and id selectors with descendant and child combinators. Other selectors are
ignored, as are rules that apply only to print or to specific screen sizes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from sliceload.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*+:\s*+([a-z-]+)(\s*+!\s*+important)?"
)
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?|<!--|-->""", re.DOTALL
)
_TEXT_UNTIL_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_COMPOUND_SELECTOR = re.compile(r"(?:\*|[\w-]++)?+(?:[.#][\w-]++)*+")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")
_SCREEN_MEDIA_QUERIES = frozenset({"", "all", "screen", "only screen"})

# The tag, ``.class`` and ``#id`` selectors for a single element.
SimpleSelectors = frozenset[str]


class _Rule(NamedTuple):
    """A CSS rule with a single parsed selector.

    ``ancestors`` is ordered from the ``subject`` outwards. Each entry has a flag that is true if
    it must match the direct parent (child combinator).
    """

    specificity: tuple[int, int, int]
    number: int
    subject: SimpleSelectors
    ancestors: list[tuple[SimpleSelectors, bool]]
    block: str

    def selects(self, path: list[SimpleSelectors]) -> bool:
        """Return whether the rule matches the last element of ``path``, which starts at the root."""
        depths = [len(path) - 1] if self.subject <= path[-1] else []
        for selectors, is_parent in self.ancestors:
            candidate_depths = (
                [d - 1 for d in depths if d]
                if is_parent
                else range(max(depths, default=0))
            )
            depths = [depth for depth in candidate_depths if selectors <= path[depth]]
        return bool(depths)


def parse_declarations(style: str) -> dict[str, str]:
    """Return each supported property's last ``!important`` value, or else its last value."""
    declarations = sorted(
        _DECLARATION.findall(style.lower()), key=lambda decl: bool(decl[2])
    )
    return {name: value for name, value, _ in declarations}


def apply_style_sheets(root: Element) -> None:
    """Prepend matching rules' declarations to each element's inline style, lowest priority first."""
    rules = defaultdict(list)
    blocks = (block for sheet in _iter_style_sheets(root) for block in _blocks(sheet))
    for source_order, (selectors, block) in enumerate(blocks):
        if _DECLARATION.search(block.lower()):
            for rule in filter(
                None,
                (_parse_rule(sel, source_order, block) for sel in selectors.split(",")),
            ):
                rules[min(rule.subject, default="*")].append(rule)
    if rules:
        _apply_cascade(root, [], rules)


def _child_elements(element: Element) -> list[Element]:
    return [child for child in element.children if isinstance(child, Element)]


def _iter_style_sheets(parent: Element) -> Iterator[str]:
    for child in _child_elements(parent):
        if child.tag == "style" and _matches_all_screens(
            child.attributes.get("media", "")
        ):
            yield "".join(child.children)
        elif child.tag != "template":
            yield from _iter_style_sheets(child)


def _matches_all_screens(media: str) -> bool:
    return any(
        query.strip() in _SCREEN_MEDIA_QUERIES for query in media.lower().split(",")
    )


def _blocks(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield each rule's selectors and declarations. An unclosed rule ends at the end of the sheet."""
    selectors, depth = "", 0
    for text, brace in _TEXT_UNTIL_BRACE.findall(_COMMENT_OR_STRING.sub(" ", sheet)):
        declarations, _, prelude = (
            text.rpartition(";") if brace == "{" else (text, "", "")
        )
        if depth == 1 and not selectors.startswith("@"):
            yield selectors, declarations
        if brace != "{":
            depth = max(depth - 1, 0)
        elif depth:
            depth += 1
        else:
            selectors = prelude.strip()
            is_screen_media = selectors.lower().startswith(
                "@media"
            ) and _matches_all_screens(selectors[6:])
            depth = 0 if is_screen_media else 1


def _parse_rule(selector: str, source_order: int, block: str) -> _Rule | None:
    compounds, all_names = [], []
    tokens = selector.replace(">", " > ").split()
    for token, next_token in zip(tokens, [*tokens[1:], ""], strict=False):
        if token == ">" and compounds and next_token not in (">", ""):
            continue
        if not _COMPOUND_SELECTOR.fullmatch(token):
            return None
        names = [
            name if name[0] in ".#" else name.lower()
            for name in _SIMPLE_SELECTOR.findall(token)
        ]
        compounds.append((frozenset(names), next_token == ">"))
        all_names += names
    if not compounds:
        return None
    n_ids, n_classes = (sum(name[0] == prefix for name in all_names) for prefix in "#.")
    return _Rule(
        (n_ids, n_classes, len(all_names)),
        source_order,
        compounds[-1][0],
        compounds[-2::-1],
        block,
    )


def _apply_cascade(
    element: Element, path: list[SimpleSelectors], rules: dict[str, list[_Rule]]
) -> None:
    attributes = element.attributes
    classes = (f".{name}" for name in attributes.get("class", "").split())
    path = [*path, frozenset([element.tag, f"#{attributes.get('id', '')}", *classes])]
    candidates = (rule for name in ("*", *path[-1]) for rule in rules.get(name, ()))
    if matching := [rule for rule in candidates if rule.selects(path)]:
        matching.sort(key=lambda rule: (rule.specificity, rule.number))
        blocks = [rule.block for rule in matching]
        attributes["style"] = ";".join([*blocks, attributes.get("style", "")])
    for child in _child_elements(element):
        _apply_cascade(child, path, rules)
