"""Cells of a captioned HTML table, parsed on the executors.

Spark's ``xpath`` functions need well-formed XML, which ordinary HTML is
not, so each page is parsed with the standard library's HTML parser inside
``mapInPandas``.  Pages are independent, so the work spreads over all
partitions of the page table.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from reelstat.sources.executors import ship_package

TARGET_CLASS = "wikitable"
TARGET_CAPTION = "Highest-grossing films"

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}

CELLS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("table_found", T.BooleanType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []


class _TreeBuilder(HTMLParser):
    """A small element tree: end tags close the nearest open element of that name."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _iter(node, tag):
    """Descendant elements named ``tag`` in document order (iterative, so deep pages cannot overflow)."""
    stack = [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
            continue
        if isinstance(child, _Node):
            if child.tag == tag:
                yield child
            stack.append(iter(child.children))


def _texts(node):
    """Descendant text nodes in document order, skipping script and style contents."""
    stack = [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
            continue
        if isinstance(child, str):
            yield child
        elif child.tag not in ("script", "style"):
            stack.append(iter(child.children))


def node_text(node) -> str:
    """Text nodes, each stripped, empty ones dropped, joined by one space."""
    return " ".join(t.strip() for t in _texts(node) if t.strip())


def target_rows(html: str, css_class: str = TARGET_CLASS, caption: str = TARGET_CAPTION):
    """(found, rows): rows of the first table with the class and caption text, as cell texts."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    for table in _iter(builder.root, "table"):
        if css_class not in (table.attrs.get("class") or "").split():
            continue
        cap = next(_iter(table, "caption"), None)
        if cap is None or caption not in node_text(cap):
            continue
        rows = []
        for tr in _iter(table, "tr"):
            cells = [node_text(c) for c in tr.children if isinstance(c, _Node) and c.tag in ("th", "td")]
            rows.append(cells)
        return True, rows
    return False, []


def _parse_pages(batches, css_class: str, caption: str):
    for pdf in batches:
        out = {"page_id": [], "table_found": [], "row_no": [], "cells": []}
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            found, rows = target_rows(html, css_class, caption)
            out["page_id"].append(page_id)
            out["table_found"].append(found)
            out["row_no"].append(None)
            out["cells"].append(None)
            for i, cells in enumerate(rows, start=1):
                out["page_id"].append(page_id)
                out["table_found"].append(True)
                out["row_no"].append(i)
                out["cells"].append(cells)
        yield pd.DataFrame(out).astype({"row_no": "Int32"})


def parse_table_pages(pages: DataFrame, css_class: str = TARGET_CLASS, caption: str = TARGET_CAPTION) -> DataFrame:
    """Per page one marker row (row_no NULL, table_found) plus one row per table row."""
    ship_package()
    return pages.select("page_id", "html").mapInPandas(
        lambda it: _parse_pages(it, css_class, caption), CELLS_SCHEMA)


def html_table_cells(parsed: DataFrame) -> DataFrame:
    """One row per table row of each page's target table: page_id, row_no, cells."""
    return parsed.where(F.col("row_no").isNotNull()).select("page_id", "row_no", "cells")


def pages_with_table(parsed: DataFrame) -> DataFrame:
    """page_id and whether the page holds a target table."""
    return parsed.where(F.col("row_no").isNull()).select("page_id", "table_found")
