"""Fetched web pages to element rows.

Executors tokenize each page with the standard library's ``html.parser`` and emit flat
rows; every selection rule (which anchors, which tables, which columns) is then a Spark
expression over those rows. The tree follows the markup as written: no implied elements
are added, an end tag closes the most recent open element of its name, and void elements
never nest.

* ``page_anchors``: one row per ``<a>`` with its attributes (common ones as columns, all of
  them as a map), absolute URL, and the index of the child node of the page's first
  ``<table>`` that contains it (text nodes count).
* ``page_table_rows``: the ``<tr>`` of tables (nested rows included, as a descendant search finds
  them), with the table's first ``<p>`` text and all its ``<th>`` texts. Where tags aren't closed,
  each row holds all cells after it and each cell all text after it. So the parser only notes where
  they begin and end, and texts are cut out for the rows that were asked for.

Pages are repartitioned by nothing: parsing is per row, so the scan's own partitions are
used, and each Arrow batch is parsed page by page.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import islice
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame

ANCHOR_SCHEMA = (
    "page_id bigint, position int, href string, url string, class_attr string, title_attr string, "
    "entity_type string, first_table_node int, attributes map<string,string>"
)
TABLE_ROW_SCHEMA = (
    "page_id bigint, table_no int, first_p string, headers array<string>, rows array<struct<tr_no:int,cells:array<string>>>"
)
# Table rows and characters of text that travel together.
ROWS_TOGETHER = 500
TEXT_TOGETHER = 4_000_000
PARTS_PER_BATCH = 20

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)


class _Span:
    """Where an element's text, header cells, rows and cells begin and end among those of its page."""

    __slots__ = ("tag", "begin", "end", "first_p")

    def __init__(self, tag: str, begin: tuple[int, int, int, int]):
        self.tag, self.begin, self.end = tag, begin, begin
        self.first_p: _Span | None = None

    @property
    def text(self) -> slice:
        return slice(self.begin[0], self.end[0])

    @property
    def heads(self) -> slice:
        return slice(self.begin[1], self.end[1])

    @property
    def rows(self) -> slice:
        return slice(self.begin[2], self.end[2])

    @property
    def cells(self) -> slice:
        return slice(self.begin[3], self.end[3])


class _PageParser(HTMLParser):
    """Collects anchors and table structure of one page in a single pass."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[_Span] = []
        self.anchors: list[tuple] = []
        self.tables: list[_Span] = []
        self.open_tables: list[_Span] = []
        self.first_table_depth: int | None = None
        self.first_table_done = False
        self.first_table_child = -1
        self.last_child_was_text = False
        self.texts: list[str] = []
        self.length = 0
        self.heads: list[_Span] = []
        self.rows: list[_Span] = []
        self.cells: list[_Span] = []

    def _sizes(self) -> tuple[int, int, int, int]:
        """Characters of text, header cells, rows and cells so far."""
        return self.length, len(self.heads), len(self.rows), len(self.cells)

    # --- structure of the first table -------------------------------------------------
    def _at_first_table_level(self) -> bool:
        return (
            self.first_table_depth is not None
            and not self.first_table_done
            and len(self.stack) == self.first_table_depth + 1
        )

    def _new_child(self, is_text: bool) -> None:
        if not self._at_first_table_level():
            return
        if is_text and self.last_child_was_text:
            return
        self.first_table_child += 1
        self.last_child_was_text = is_text

    def _inside_first_table_child(self) -> int | None:
        if self.first_table_depth is None or self.first_table_done:
            return None
        if len(self.stack) > self.first_table_depth + 1:
            return self.first_table_child
        return None

    # --- events ---------------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._new_child(False)
        if tag == "a":
            values: dict[str, str] = {}
            for k, v in attrs:
                values.setdefault(k, "" if v is None else v)
            self.anchors.append(
                (
                    values.get("href"),
                    values.get("class"),
                    values.get("title"),
                    values.get("data-entity-type"),
                    self._inside_first_table_child(),
                    values,
                )
            )
        if tag in VOID_ELEMENTS:
            return
        element = _Span(tag, self._sizes())
        if tag == "table":
            if self.first_table_depth is None:
                self.first_table_depth = len(self.stack)
            self.tables.append(element)
            self.open_tables.append(element)
        elif tag == "th":
            self.heads.append(element)
        elif tag == "tr":
            self.rows.append(element)
        elif tag == "td":
            self.cells.append(element)
        elif tag == "p":
            # Tables around one that has its first paragraph have theirs as well.
            for table in reversed(self.open_tables):
                if table.first_p is not None:
                    break
                table.first_p = element
        self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack and self.stack[-1].tag == tag:
            self._close(self.stack.pop())

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                return

    def handle_data(self, data):
        self._new_child(True)
        self.texts.append(data)
        self.length += len(data)

    def parse_marked_section(self, i, report=1):
        """A section with an unknown keyword is read as a comment."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_comment(self, data):
        self._new_child(False)

    def _close(self, element: _Span) -> None:
        element.end = self._sizes()
        if element.tag == "table":
            self.open_tables.pop()
            if self.first_table_depth is not None and len(self.stack) == self.first_table_depth:
                self.first_table_done = True

    def finish(self) -> None:
        self.close()
        while self.stack:
            self._close(self.stack.pop())


def parse_page(html: str | None) -> _PageParser:
    parser = _PageParser()
    parser.feed(html or "")
    parser.finish()
    return parser


def absolute_url(base: str | None, href: str | None) -> str | None:
    """The link's address seen from its page; null for a missing or malformed href."""
    try:
        return urljoin(base or "", href) if href is not None else None
    except ValueError:
        return None


def _anchor_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for page_id, base, html in zip(batch["page_id"], batch["url"], batch["html"]):
            for position, (href, cls, title, entity, node, attrs) in enumerate(parse_page(html).anchors):
                out.append((page_id, position, href, absolute_url(base, href), cls, title, entity, node, attrs))
        yield pd.DataFrame(
            out,
            columns=[
                "page_id", "position", "href", "url", "class_attr", "title_attr", "entity_type",
                "first_table_node", "attributes",
            ],
        ).astype({"first_table_node": "Int32", "position": "int32", "page_id": "int64"})


def table_rows(html: str | None, title: str, row_start: str) -> Iterator[tuple[int, str, list[str], list[dict]]]:
    """(table number, first paragraph, headers, some of its rows) of the tables and rows asked for."""
    page = parse_page(html)
    text = "".join(page.texts)
    starts = re.compile(row_start, re.IGNORECASE)
    wanted = [i for i, cell in enumerate(page.cells) if starts.match(text, cell.text.start, cell.text.stop)]
    for number, table in enumerate(page.tables):
        first_p = text[table.first_p.text] if table.first_p else None
        if first_p is None or title.lower() not in first_p.lower():
            continue
        headers = [text[head.text] for head in page.heads[table.heads]]
        rows, size = [], 0
        for tr_no, row in enumerate(page.rows[table.rows]):
            at = bisect_left(wanted, row.cells.start)
            if at == len(wanted) or wanted[at] >= row.cells.stop:
                continue
            # No header stands above further cells.
            cells = [text[cell.text] for cell in page.cells[row.cells.start : min(row.cells.stop, row.cells.start + max(1, len(headers)))]]
            rows.append({"tr_no": tr_no, "cells": cells})
            size += sum(map(len, cells))
            if len(rows) == ROWS_TOGETHER or size > TEXT_TOGETHER:
                yield number, first_p, headers, rows
                rows, size = [], 0
        if rows:
            yield number, first_p, headers, rows


def page_anchors(pages: DataFrame) -> DataFrame:
    """One row per anchor of every page, in document order, with its absolute URL."""
    return pages.select("page_id", "url", "html").mapInPandas(_anchor_batches, ANCHOR_SCHEMA)


def page_table_rows(pages: DataFrame, title: str, row_start: str) -> DataFrame:
    """Rows of the tables whose first paragraph contains the title, with that paragraph and all header texts.

    Only rows are given that have a cell whose text begins with the pattern ``row_start``; both tests
    ignore case. A row's cells end where the table's headers do. Large tables are spread over several rows of the result.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages_of_batch = zip(batch["page_id"], batch["html"])
            parts = ((page_id, *part) for page_id, html in pages_of_batch for part in table_rows(html, title, row_start))
            while out := list(islice(parts, PARTS_PER_BATCH)):
                yield pd.DataFrame(out, columns=["page_id", "table_no", "first_p", "headers", "rows"])

    return pages.select("page_id", "html").mapInPandas(run, TABLE_ROW_SCHEMA)
