"""Turning landed HTML pages into rows of raw strings with positions.

Only the document walk runs in Python: each page is parsed with the standard
library's ``html.parser`` inside ``mapInPandas`` and yields label, value,
link or cell strings. Every business rule applied to those strings is a
Spark expression elsewhere. The module depends on the standard library and
pandas only and is shipped to Python workers by value, so workers need not
have the package installed.

Element matching follows the usual find/select conventions: searches are
recursive and in document order, so nested rows and tables count; a class
filter with spaces matches the whole class attribute, one without spaces
matches any class token; an element's text is all its descendant text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)

# Header of the payment-date column and the two rate columns of a cash-flow table.
PAYMENT_DATE_HEADER = "Ödeme Tarihi"
PERIODIC_RATE_HEADER = "Faiz Oranı - Dönemsel (%)"
ANNUAL_RATE_HEADER = "Faiz Oranı - Yıllık Basit (%)"

# Class attributes of a notice's label and value cells.
NOTICE_LABEL_CLASS = "bold font14"
NOTICE_VALUE_CLASS = "gwt-HTML control-label lineheight-32px"


class Node:
    """An element: tag name, attributes and children (nodes or text)."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []

    def iter(self, tag: str | None = None) -> Iterator[Node]:
        """Descendant elements in document order, optionally of one tag."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            if tag is None or node.tag == tag:
                yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find(self, tag: str, cls: str | None = None, attr: str | None = None) -> Node | None:
        for node in self.iter(tag):
            if (cls is None or node.has_class(cls)) and (attr is None or attr in node.attrs):
                return node
        return None

    def find_all(self, tag: str, cls: str | None = None) -> list[Node]:
        return [n for n in self.iter(tag) if cls is None or n.has_class(cls)]

    def has_class(self, cls: str) -> bool:
        tokens = (self.attrs.get("class") or "").split()
        if " " in cls:
            return " ".join(tokens) == " ".join(cls.split())
        return cls in tokens

    @property
    def text(self) -> str:
        parts: list[str] = []
        stack: list[Node | str] = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("[document]", {})
        self.open: list[Node] = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.open[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str) -> Node:
    """Parse a page into a tree of ``Node``; malformed markup never raises."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def strip(text: str | None) -> str | None:
    return None if text is None else text.strip()


# ------------------------------------------------------------ page walkers


def notice_fields(doc: Node) -> list[tuple[int, str, str | None]]:
    """(row_pos, label, value) for each ``tr`` holding a label cell.

    The label is the full text of the row's first label div; the value is the
    stripped text of its first value div, None when there is none. Rows
    without a label div are skipped; positions number the kept rows.
    """
    out = []
    for row in doc.iter("tr"):
        label = row.find("div", NOTICE_LABEL_CLASS)
        if label is None:
            continue
        value = row.find("div", NOTICE_VALUE_CLASS)
        out.append((len(out) + 1, label.text, None if value is None else value.text.strip()))
    return out


def cell_texts(part: Node) -> list[tuple[str, ...]]:
    """The stripped cell texts of every table row below an element."""
    return [tuple(cell.text.strip() for cell in row.find_all("td")) for row in part.find_all("tr")]


def cashflow_table(doc: Node, position: int) -> dict:
    """Rows of the ``position``-th table (1-based), keyed by its header cells.

    ``bad`` is set when there is no such table, no header row, no payment
    date header, or when the widest data row has another width than the
    header; no rows are returned then.
    """
    tables = doc.find_all("table")
    result = {"bad": True, "rows": [], "has_date": False, "has_periodic": False, "has_annual": False}
    if len(tables) < position:
        return result
    grid = cell_texts(tables[position - 1])
    if not grid:
        return result
    headers, *data = grid
    result["has_date"] = PAYMENT_DATE_HEADER in headers
    result["has_periodic"] = PERIODIC_RATE_HEADER in headers
    result["has_annual"] = ANNUAL_RATE_HEADER in headers
    if not result["has_date"] or (data and max(len(r) for r in data) != len(headers)):
        return result
    result["bad"] = False
    # Of equal headers the first one's cell counts: it is written last.
    result["rows"] = [dict(reversed([*zip(headers, cells)])) for cells in data]
    return result


def search_results(doc: Node) -> list[tuple[int, str, str]]:
    """(result_pos, link, title) per ``div.g``; positions count every result."""
    out = []
    for pos, result in enumerate(doc.find_all("div", "g"), start=1):
        link = result.find("a", attr="href")
        title = result.find("h3")
        if link is not None and title is not None:
            out.append((pos, link.attrs["href"], title.text))
    return out


def ipo_listing(doc: Node) -> list[tuple[int, bool, str | None, str | None]]:
    """(entry_pos, is_new, link, issuer) per ``article.index-list``."""
    out = []
    for pos, entry in enumerate(doc.find_all("article", "index-list"), start=1):
        link = entry.find("a", attr="href")
        title = entry.find("h3", "il-halka-arz-sirket")
        out.append(
            (
                pos,
                entry.find("div", "il-new") is not None,
                None if link is None else link.attrs["href"],
                None if title is None else title.text.strip(),
            )
        )
    return out


def ipo_fields(doc: Node) -> list[tuple[int | None, str | None, str | None]] | None:
    """(row_pos, label, value) per two-cell row of the first ``article.single-page``.

    None when the page has no such article; one all-None row when the
    article has no two-cell row.
    """
    article = doc.find("article", "single-page")
    if article is None:
        return None
    pairs = [cells for cells in cell_texts(article) if len(cells) == 2]
    return [(number, *pair) for number, pair in enumerate(pairs, start=1)] or [(None, None, None)]


# ------------------------------------------------ mapInPandas batch functions

NOTICE_PARSE_SCHEMA = (
    "disclosure_index bigint, issuer string, is_sukuk boolean, version string, part string, table_count int, row_pos int, label string, value string, "
    "cells map<string,string>, row_count int, bad boolean, has_date boolean, has_periodic boolean, "
    "has_annual boolean"
)
SEARCH_SCHEMA = "url string, version string, result_pos int, link string, title string"
LISTING_SCHEMA = "url string, entry_pos int, is_new boolean, link string, issuer string"
IPO_FIELDS_SCHEMA = "url string, row_pos int, label string, value string"


def _notice_rows(index, issuer, is_sukuk, version, html, schedule_tables, cash_position):
    doc = parse_html(html)
    table_count = len(doc.find_all("table"))
    base = {"disclosure_index": index, "issuer": issuer, "is_sukuk": is_sukuk, "version": version, "table_count": table_count}
    fields = notice_fields(doc) or [(None, None, None)]
    for pos, label, value in fields:
        yield {**base, "part": "field", "row_pos": pos, "label": label, "value": value}
    if table_count < schedule_tables:
        return
    cash = cashflow_table(doc, cash_position)
    flags = {k: cash[k] for k in ("bad", "has_date", "has_periodic", "has_annual")}
    n = len(cash["rows"])
    if not cash["rows"]:
        yield {**base, **flags, "part": "cash", "row_count": n}
    for pos, cells in enumerate(cash["rows"], start=1):
        yield {**base, **flags, "part": "cash", "row_pos": pos, "cells": cells, "row_count": n}


_NOTICE_COLUMNS = [f.split()[0] for f in NOTICE_PARSE_SCHEMA.split(", ")]


def notice_batches(schedule_tables: int, cash_position: int):
    """Batch function: (disclosure_index, issuer, is_sukuk, version, html) pages to
    field and cash-flow rows; all but the page itself is passed through."""

    def run(batches):
        for batch in batches:
            rows = []
            for index, issuer, is_sukuk, version, html in batch.itertuples(index=False):
                issuer = None if issuer is None or issuer != issuer else issuer
                for row in _notice_rows(int(index), issuer, bool(is_sukuk), version, html, schedule_tables, cash_position):
                    rows.append([row.get(c) for c in _NOTICE_COLUMNS])
            yield pd.DataFrame(rows, columns=_NOTICE_COLUMNS, dtype=object)

    return run


def search_batches(batches):
    """Batch function: (url, version, html) search pages to result rows."""
    for batch in batches:
        rows = [(url, version, *r) for url, version, html in batch.itertuples(index=False) for r in search_results(parse_html(html))]
        yield pd.DataFrame(rows, columns=["url", "version", "result_pos", "link", "title"], dtype=object)


def listing_batches(batches):
    """Batch function: (url, html) offering archive pages to entry rows."""
    for batch in batches:
        rows = [(url, *r) for url, html in zip(batch["url"], batch["html"]) for r in ipo_listing(parse_html(html))]
        yield pd.DataFrame(rows, columns=["url", "entry_pos", "is_new", "link", "issuer"], dtype=object)


def ipo_field_batches(batches):
    """Batch function: (url, html) company pages to offer-table rows."""
    for batch in batches:
        rows = []
        for url, html in zip(batch["url"], batch["html"]):
            found = ipo_fields(parse_html(html))
            rows.extend((url, *r) for r in found or ())
        yield pd.DataFrame(rows, columns=["url", "row_pos", "label", "value"], dtype=object)


def ipo_page_batches(batches):
    """Batch function: latest offering pages to one row each, with their listing entries or offer table."""
    for batch in batches:
        rows = []
        for url, kind, fetched_at, usable, html, checksum in batch.itertuples(index=False):
            doc = parse_html(html) if usable else None
            entries = [dict(zip(_ENTRY, row)) for row in ipo_listing(doc)] if doc and kind == "ipo_list" else None
            found = ipo_fields(doc) if doc and kind == "ipo_detail" else None
            fields = [dict(zip(_FIELD, row)) for row in found] if found is not None else None
            rows.append((url, kind, fetched_at, usable, checksum, entries, fields))
        yield pd.DataFrame(rows, columns=["url", "kind", "fetched_at", "usable", "checksum", "entries", "fields"])


_ENTRY = ("entry_pos", "is_new", "link", "issuer")
_FIELD = ("row_pos", "label", "value")

cloudpickle.register_pickle_by_value(sys.modules[__name__])
