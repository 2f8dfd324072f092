"""Extract the visible text of web pages, laid out as a text browser would render it."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from corpuslens.llm.batches import make_text_udf
from corpuslens.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
)
from corpuslens.llm.rows import pack_rows, unpack_rows

_PREFORMATTED = frozenset("listing pre textarea xmp".split())
_MARGIN_TAGS = (
    HEADINGS
    | LISTS
    | _PREFORMATTED
    | {"blockquote", "dl", "figure", "hr", "p", "table"}
)
_BLOCK_LEVEL_TAGS = (
    BLOCKS | _MARGIN_TAGS | CELLS | {"caption", "legend", "option", "tr"}
)
_INDENTS = {"blockquote": "    ", "dd": "    "}

# CSS ``display`` and ``white-space`` values that override a tag's default behaviour.
_IS_BLOCK_BY_DISPLAY = {
    **dict.fromkeys(
        "block flex flow-root grid list-item table table-row".split(), True
    ),
    **dict.fromkeys("contents inline".split(), False),
}
_PRESERVES_WHITESPACE = {
    **dict.fromkeys("break-spaces pre pre-wrap".split(), True),
    **dict.fromkeys("normal nowrap".split(), False),
}

# These limits only affect padding. Cells that exceed them are rendered in full but not aligned.
_MAX_COLUMN_WIDTH, _ALIGNED_COLUMNS = 60, 32
_COLUMN_GAP = 2

_BREAKS = re.compile(r"[\t\n\f\r]")
_PAGE_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the ``title`` and all visible ``text`` of each page's ``html``, with no shuffle.

    Blocks start a new line; paragraphs, headings, lists and tables are surrounded by blank lines.
    List items get markers and hanging indents, and table cells are aligned in columns. Scripts,
    comments and content hidden by attributes or the page's own CSS are dropped; menus and footers
    are visible and are kept. CSS can also switch elements between block and inline, and preserve a
    block's whitespace. Malformed or truncated markup is parsed as a browser would parse it. A null
    or empty page yields empty text, and a page without a title yields a null title.
    """

    def render_batch(sources: pa.Array) -> pa.Array:
        return pa.array([render(source) for source in sources.to_pylist()], _PAGE_TYPE)

    rendered = pack_rows(
        pages, page=make_text_udf(render_batch, "title string, text string")("html")
    )
    return unpack_rows(rendered, title=col("page.title"), text=col("page.text"))


def render(page: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    body, title = parse(
        page.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    )
    return title and _collapse_spaces(title), "\n".join(
        _trim_blank_lines(_render_lines(body, False))
    )


class _LineBuilder:
    """Accumulates rendered lines, collapsing adjacent margins into one blank line."""

    def __init__(self, preformatted: bool) -> None:
        self.lines: list[str] = []
        self.preformatted = preformatted
        self._inline: list[str] = []

    def add(self, parent: Element, numbering: "_Numbering") -> None:
        for child in parent.children:
            if isinstance(child, str):
                self._inline.append(child)
            elif child.tag == "br":
                self.end_line(is_forced=True)
            elif _is_block(child):
                self._add_block(child, parent, numbering)
            else:
                self.add(child, numbering)

    def end_line(self, is_forced: bool = False) -> None:
        text, self._inline = "".join(self._inline), []
        text = text if self.preformatted else _collapse_spaces(text)
        if text or is_forced:
            self.lines += text.split("\n")

    def _add_block(
        self, block: Element, parent: Element, numbering: "_Numbering"
    ) -> None:
        self.end_line()
        default_preformatted = self.preformatted or block.tag in _PREFORMATTED
        preformatted = _PRESERVES_WHITESPACE.get(
            block.style.get("white-space"), default_preformatted
        )
        content = (_render_table if block.tag == "table" else _render_lines)(
            block, preformatted
        )
        lines = _trim_blank_lines(content)
        if prefix := (
            numbering.marker(block) if block.tag == "li" else _INDENTS.get(block.tag)
        ):
            continuation_lines = [
                line and " " * len(prefix) + line for line in lines[1:]
            ]
            lines = [prefix + line for line in lines[:1]] + continuation_lines
        has_margin = block.tag in _MARGIN_TAGS and not (
            block.tag in LISTS and parent.tag == "li"
        )
        # The outer margins of the first and last child collapse with the block's own margins.
        self._add_margin(has_margin or content[:1] == [""])
        self.lines += lines
        self._add_margin(has_margin or content[-1:] == [""])

    def _add_margin(self, has_margin: bool) -> None:
        if has_margin and self.lines[-1:] != [""]:
            self.lines.append("")


class _Numbering:
    """Generates the bullet or number markers for the items of a list."""

    def __init__(self, parent: Element) -> None:
        self._is_ordered = parent.tag == "ol"
        self._step = -1 if "reversed" in parent.attributes else 1
        items = (
            child for child in parent.children if getattr(child, "tag", "") == "li"
        )
        self._next = _parse_int_attribute(
            parent, "start", 1 if self._step > 0 else sum(1 for _ in items)
        )

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{number}. " if self._is_ordered else "- "


@dataclass(frozen=True)
class _Cell:
    column: int
    end: int
    lines: list[str]


def _is_block(element: Element) -> bool:
    is_block_tag = element.tag in _BLOCK_LEVEL_TAGS
    return element.tag == "table" or _IS_BLOCK_BY_DISPLAY.get(
        element.style.get("display"), is_block_tag
    )


def _render_lines(element: Element, preformatted: bool) -> list[str]:
    builder = _LineBuilder(preformatted)
    builder.add(element, _Numbering(element))
    builder.end_line()
    return builder.lines


def _trim_blank_lines(lines: list[str]) -> list[str]:
    nonblank_idx = [index for index, line in enumerate(lines) if line]
    return lines[nonblank_idx[0] : nonblank_idx[-1] + 1] if nonblank_idx else []


def _render_table(table: Element, preformatted: bool) -> list[str]:
    """Render the caption and any content outside the cells, then the rows in aligned columns."""
    non_cell_content = Element("div")
    rows = []
    rowspan_ends = {}
    for row_idx, row in enumerate(_iter_table_parts(table, {"tr"}, non_cell_content)):
        cells, column = [], 0
        for cell in _iter_table_parts(row, CELLS, non_cell_content):
            while column < _ALIGNED_COLUMNS and rowspan_ends.get(column, 0) > row_idx:
                column += 1
            end = min(
                column + max(_parse_int_attribute(cell, "colspan", 1), 1),
                _ALIGNED_COLUMNS,
            )
            rowspan_ends |= dict.fromkeys(
                range(column, end), row_idx + _parse_int_attribute(cell, "rowspan", 1)
            )
            cells.append(
                _Cell(column, end, _trim_blank_lines(_render_lines(cell, preformatted)))
            )
            column = end
        rows.append(cells)

    column_starts = [0] * (_ALIGNED_COLUMNS + 1)
    for cell in sorted(
        (cell for cells in rows for cell in cells), key=lambda cell: cell.end
    ):
        if cell.lines and cell.end > cell.column:
            width = min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
            min_start = column_starts[cell.column] + width + _COLUMN_GAP
            column_starts[cell.end :] = [
                max(start, min_start) for start in column_starts[cell.end :]
            ]
    row_lines = [line for row in rows for line in _render_row(row, column_starts)]
    return _trim_blank_lines(_render_lines(non_cell_content, preformatted)) + row_lines


def _iter_table_parts(
    parent: Element, tags: set[str] | frozenset[str], non_cell_content: Element
) -> Iterator[Element]:
    """Yield a table's rows or a row's cells, appending anything else to ``non_cell_content``."""
    for child in parent.children:
        tag = getattr(child, "tag", "")
        if tag in tags:
            yield child
        elif tag in ROW_GROUPS or tag == "form":
            yield from _iter_table_parts(child, tags, non_cell_content)
        else:
            non_cell_content.children.append(child)


def _render_row(cells: list[_Cell], column_starts: list[int]) -> list[str]:
    height = max((len(cell.lines) for cell in cells), default=0)
    parts = [[] for _ in range(height)]
    widths = [0] * height
    for cell in cells:
        for index, line in enumerate(cell.lines):
            if line:
                padding = max(
                    column_starts[cell.column] - widths[index],
                    _COLUMN_GAP * bool(parts[index]),
                )
                parts[index] += [" " * padding, line]
                widths[index] += padding + _display_width(line)
    return ["".join(line) for line in parts]


def _collapse_spaces(text: str) -> str:
    text = _BREAKS.sub(" ", text).strip(" ")
    return re.sub("  +", " ", text) if "  " in text else text


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        2 if east_asian_width(char) in "WF" else not combining(char) for char in text
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = element.attributes.get(attribute)
    return (
        int(match[0])
        if value and (match := re.match(r"\s*-?[0-9]{1,9}", value))
        else default
    )
