"""Extract raw chart items from saved HTML pages.

This is the only part of extraction that Spark cannot express, because pages are not XML. It only
extracts raw text: cleaning, fallbacks and validation are column expressions in `pages`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import chain
from xml.etree.ElementTree import Element, SubElement

import pyarrow as pa

from chartspark.sites import SPOTIFY

Item = dict[str, object]

# Selectors for each site's chart items and their fields.
BILLBOARD_ITEM = "div.o-chart-results-list-row-container"
BILLBOARD_FIELDS = {
    "rank": "span.c-label.a-font-primary-bold-l",
    "title": "h3.c-title",
    "artist": "span.c-label.a-no-trucate.a-font-primary-s",
}
BUGS_TABLE = "table.list.trackList"
BUGS_FIELDS = {
    "rank": "div.ranking > strong",
    "title": "p.title > a",
    "artist": "p.artist > a",
}
GENIE_DATE = ".//*[@id='inc_date']"
GENIE_BODY = ".//*[@id='body-content']/div[4]/div/table/tbody"
SPOTIFY_CHART = ".//div[@data-testid='charts-table']"
SPOTIFY_RANK_LABEL = "Current position"
SPOTIFY_TITLE_CLASS = "StyledTruncatedTitle"
SPOTIFY_CREDIT_CLASS = "StyledArtistsTruncatedDiv"

# A field is null if its element is missing, and empty if the element is empty.
ITEMS_TYPE = pa.list_(
    pa.struct(
        {
            "rank": pa.string(),
            "spare_rank": pa.string(),
            "title": pa.string(),
            "spare_title": pa.string(),
            "artists": pa.list_(pa.string()),
            "artist": pa.string(),
            "id_sources": pa.list_(pa.string()),
        }
    )
)

_MARKUP = re.compile(
    r"""(<(?:
        !--.*?(?:-->|\Z)                                            # a comment
      | ((?i:script|style))(?=[\s>]).*?(?:</(?i:\2)\s*>|\Z)         # code, which holds no elements
      | [/!?a-zA-Z][^>=]*+(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*+)*+>?   # a tag; quotes may hold a >
    ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
# Comments stay in the tree as empty nodes, since they separate the text on either side.
_COMMENT = "!"
_LEAF_TAGS = frozenset(
    "area base br col embed hr img input link meta script source style track wbr".split()
)
# Limits how many items are held as Python objects, regardless of the session's Arrow batch size.
_PAGE_BATCH_SIZE = 64


def _parse_tag(markup: str) -> tuple[str, dict[str, str] | None, bool]:
    """Return a tag's name, attributes (None for an end tag) and whether it can have children."""
    name_match = _TAG_NAME.match(markup)
    if not name_match:
        return _COMMENT, {}, False
    name = name_match[1].lower()
    if markup[1] == "/":
        return name, None, False
    pairs = _ATTRIBUTE.findall(markup, name_match.end())
    attributes = {key.lower(): unescape("".join(value)) for key, *value in pairs}
    is_self_closing = markup.endswith("/>") and not (
        pairs and pairs[-1][-1].endswith("/")
    )
    return name, attributes, name not in _LEAF_TAGS and not is_self_closing


def parse_html(html: str) -> Element:
    """Parse HTML into an element tree. Parsed tags are cached, as a page repeats a few dozen."""
    stack, tag_cache = [Element("#page")], {}
    tokens = _MARKUP.split(html)
    for markup, text in zip(tokens[1::3], tokens[3::3]):
        tag = tag_cache.get(markup) or tag_cache.setdefault(markup, _parse_tag(markup))
        name, attributes, can_have_children = tag
        if can_have_children:
            node = SubElement(stack[-1], name, attributes)
            stack.append(node)
            node.text = text and unescape(text)
            continue
        if attributes is not None:
            node = SubElement(stack[-1], name, attributes)
        elif stack[-1].tag == name or any(ancestor.tag == name for ancestor in stack):
            while (node := stack.pop()).tag != name:
                pass
        else:
            node = SubElement(stack[-1], _COMMENT)
        node.tail = text and unescape(text)
    return stack[0]


def _find_all(scope: Element | None, selector: str) -> Iterator[Element]:
    """Yield the descendants of `scope` that match `tag.class.class`, in document order."""
    tag, *classes = selector.split(".")
    for node in () if scope is None else scope.iter(tag or None):
        if node is not scope and set(classes).issubset(node.get("class", "").split()):
            yield node


def _find_first(scope: Element | None, selector: str) -> Element | None:
    """Return the first match of a `tag.class.class` or `parent > child` selector."""
    parent_selector, _, target_selector = selector.rpartition(" > ")
    if not parent_selector:
        return _first(_find_all(scope, target_selector))
    children = set(chain.from_iterable(_find_all(scope, parent_selector)))
    return _first(
        node for node in _find_all(scope, target_selector) if node in children
    )


def _first(nodes: Iterable[Element]) -> Element | None:
    return next(iter(nodes), None)


def _get_text(node: Element | None) -> str | None:
    return None if node is None else "".join(node.itertext())


def _extract_billboard_items(page: Element) -> list[Item]:
    return [
        {
            field: _get_text(_find_first(item, selector))
            for field, selector in BILLBOARD_FIELDS.items()
        }
        for item in _find_all(page, BILLBOARD_ITEM)
    ]


def _extract_bugs_items(page: Element) -> list[Item]:
    def extract_item(row: Element) -> Item:
        nodes = {
            field: _find_first(row, selector) for field, selector in BUGS_FIELDS.items()
        }
        handler = None if nodes["title"] is None else nodes["title"].get("onclick")
        return {
            "id_sources": [handler],
            **{field: _get_text(node) for field, node in nodes.items()},
        }

    rows = (
        row
        for table in _find_all(page, BUGS_TABLE)
        for row in table.iterfind(".//tbody//tr")
    )
    return [extract_item(row) for row in dict.fromkeys(rows)]


def _extract_genie_items(page: Element) -> list[Item] | None:
    def extract_item(row: Element) -> Item:
        info = _find_first(row, ".info")
        fields = {
            "artist": _get_text(_find_first(info, ".artist")),
            "id_sources": [row.get("songid")],
        }
        if (rank_node := _find_first(row, ".number")) is not None:
            direct_texts = (rank_node.text, *(child.tail for child in rank_node))
            fields["rank"] = next(filter(None, direct_texts), None)
        title = _find_first(info, ".title")
        if (age_badge := _find_first(title, "span")) is not None:
            age_badge.text, age_badge[:] = None, []
        return {**fields, "title": _get_text(title)}

    body = page.find(GENIE_BODY)
    if body is None or page.find(GENIE_DATE) is None:
        return None
    return [extract_item(row) for row in body.iter("tr")]


def _extract_spotify_items(page: Element) -> list[Item]:
    def extract_item(row: Element) -> Item:
        cells = list(row.iter("td"))
        if len(cells) < 3:
            return {}
        return {
            **_extract_position_fields(_first(cells[1].iter("div"))),
            **_extract_track_fields(row, cells[2]),
        }

    body = _find_first(_find_first(page.find(SPOTIFY_CHART), "table"), "tbody")
    return [extract_item(row) for row in _find_all(body, "tr")]


def _extract_position_fields(container: Element | None) -> Item:
    if container is None:
        return {}
    rank_spans = (
        span
        for span in container.iter("span")
        if span.get("aria-label") == SPOTIFY_RANK_LABEL
    )
    return {
        "rank": _get_text(_first(rank_spans)),
        "spare_rank": _get_text(container.find("span")),
    }


def _extract_track_fields(row: Element, cell: Element) -> Item:
    def find_by_class(tag: str, class_part: str) -> Element | None:
        return _first(
            node for node in cell.iter(tag) if class_part in node.get("class", "")
        )

    title_node = find_by_class("span", SPOTIFY_TITLE_CLASS)
    credit_node = find_by_class("div", SPOTIFY_CREDIT_CLASS)
    fields = {
        "title": _get_text(title_node),
        "id_sources": [link.get("href") for link in cell.iter("a")],
    }
    if title_node is None:
        text_divs = (div for div in cell.iter("div") if _get_text(div).strip())
        fields["spare_title"] = _get_text(_first(chain(cell.iter("strong"), text_divs)))
    if credit_node is not None:
        fields["artists"] = [
            _get_text(node)
            for node in credit_node.iter()
            if node.tag == "a"
            or (node.tag == "span" and _first(node.iter("a")) is None)
        ]
    else:
        fallback_title = (fields.get("spare_title") or "").strip()[
            : SPOTIFY.title_length
        ]
        fields["artist"] = _get_title_sibling_text(
            row, cell, fallback_title if title_node is None else title_node
        )
    return fields


def _get_title_sibling_text(
    row: Element, cell: Element, title: Element | str
) -> str | None:
    """Return the text of the sibling that follows the parent of `title`, a span or a text node."""
    stack: list[tuple[Element | None, Element | str]] = [(None, cell)]
    while stack:
        parent, node = stack.pop()
        if node == title:
            grandparent = _first(element for element in row.iter() if parent in element)
            next_siblings = grandparent[list(grandparent).index(parent) + 1 :]
            return _get_text(
                _first(sibling for sibling in next_siblings if sibling.tag != _COMMENT)
            )
        if not isinstance(node, str):
            content = [
                node.text,
                *chain.from_iterable((child, child.tail) for child in node),
            ]
            stack += [
                (node, part) for part in reversed(content) if part not in (None, "")
            ]
    return None


_ITEM_EXTRACTORS = {
    "billboard": _extract_billboard_items,
    "bugs": _extract_bugs_items,
    "genie": _extract_genie_items,
    "spotify": _extract_spotify_items,
}


def find_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `html` with `items`, which is null if parsing fails or required markup is missing."""
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGE_BATCH_SIZE):
            pages = batch.slice(start, _PAGE_BATCH_SIZE)
            items = [
                _extract_site_items(site, html.as_py()) if html.is_valid else None
                for site, html in zip(pages["site"].to_pylist(), pages["html"])
            ]
            yield pages.drop_columns("html").append_column(
                "items", pa.array(items, ITEMS_TYPE)
            )


def _extract_site_items(site: str, html: str) -> list[Item] | None:
    try:
        return _ITEM_EXTRACTORS[site](parse_html(html))
    except (ValueError, TypeError, LookupError, RecursionError):
        return None
