"""Parse and resolve the subset of CSS that controls text visibility and layout."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_NAME = re.compile(r"[.#]?[\w-]+")
_PLAIN_SELECTOR = re.compile(r"[\w\s.#>*-]+")


class _SelectorStep(NamedTuple):
    """A compound selector: its simple selectors and whether it follows a child combinator."""

    names: frozenset[str]
    is_child: bool


class StyleSheet:
    """CSS rules that use tag, class and id selectors with descendant or child combinators.

    Rules that depend on media queries, pseudo-classes such as ``:hover``, attribute selectors or
    sibling combinators are ignored.
    """

    def __init__(self, css: str) -> None:
        # The winning declaration per property, indexed by one simple selector from the rightmost
        # step, then by the full selector.
        self._rules: dict[str, dict[tuple[_SelectorStep, ...], dict[str, tuple]]] = (
            defaultdict(dict)
        )
        for source_order, (selector, body) in enumerate(_unconditional_rules(css)):
            if steps := _parse_selector(selector):
                prefixes = [name[0] for step in steps for name in step.names]
                priority = (
                    0,
                    prefixes.count("#"),
                    prefixes.count("."),
                    len(prefixes),
                    source_order,
                )
                key = min(steps[-1].names, default="*")
                _apply_cascade(
                    self._rules[key].setdefault(steps, {}),
                    _parse_declarations(body, priority),
                )

    def names(self, tag: str, attributes: Mapping[str, str]) -> frozenset[str]:
        """Return the simple selectors matching an element, or an empty set without any rules."""
        if not self._rules:
            return frozenset()
        classes = [f".{name}" for name in attributes.get("class", "").split()]
        return frozenset(["*", tag, f"#{attributes.get('id', '')}", *classes])

    def style(
        self, path: Sequence[frozenset[str]], inline_style: str
    ) -> dict[str, str]:
        """Resolve an element's properties from the matching rules and its ``style`` attribute.

        ``path`` holds the simple selectors of each element from the root down to this one.
        Precedence is ``!important``, then inline styles, then specificity, then source order.
        """
        cascaded: dict[str, tuple] = {}
        for name in path[-1]:
            for steps, declarations in self._rules.get(name, {}).items():
                if _matches_selector(steps, path):
                    _apply_cascade(cascaded, declarations.items())
        if inline_style:
            _apply_cascade(cascaded, _parse_declarations(inline_style, (1,)))
        return {name: declaration[-1] for name, declaration in cascaded.items()}


def _unconditional_rules(css: str) -> Iterator[tuple[str, str]]:
    prelude_stack = []
    for body, brace in re.findall(r"([^{}]*)([{}]|\Z)", _COMMENT.sub("", css)):
        if brace == "{":
            prelude_stack.append(body.rpartition(";")[2])
        elif prelude_stack:
            selectors = prelude_stack.pop().split(",")
            if not prelude_stack and _DECLARATION.search(body.lower()):
                yield from ((selector, body) for selector in selectors)


def _parse_selector(selector: str) -> tuple[_SelectorStep, ...]:
    tokens = (
        selector.replace(">", " > ").split()
        if _PLAIN_SELECTOR.fullmatch(selector)
        else []
    )
    steps = []
    for prev_token, token in zip(["", *tokens], tokens):
        if token != ">":
            names = (
                name if name[0] in ".#" else name.lower()
                for name in _NAME.findall(token)
            )
            steps.append(_SelectorStep(frozenset(names), prev_token == ">"))
    return tuple(steps)


def _matches_selector(
    steps: Sequence[_SelectorStep], path: Sequence[frozenset[str]]
) -> bool:
    depths: Sequence[int] = [len(path) - 1]
    for names, is_child in reversed(steps):
        if not (
            depths := [depth for depth in depths if depth >= 0 and names <= path[depth]]
        ):
            return False
        depths = [depth - 1 for depth in depths] if is_child else range(depths[-1])
    return True


def _parse_declarations(
    body: str, priority: tuple[int, ...]
) -> Iterator[tuple[str, tuple]]:
    for position, (name, value, important) in enumerate(
        _DECLARATION.findall(body.lower())
    ):
        yield name, (bool(important), priority, position, value)


def _apply_cascade(
    cascaded: dict[str, tuple], declarations: Iterable[tuple[str, tuple]]
) -> None:
    for name, declaration in declarations:
        cascaded[name] = max(declaration, cascaded.get(name, declaration))
