"""Table scan over stored HTML pages.

Pages are parsed on the executors with the standard library's tolerant
``html.parser`` inside ``mapInPandas``: each task parses the pages of its own
partition and emits one row per table row, so no page ever passes through the
driver.  Spark's ``xpath`` would reject real-world markup such as unclosed
``<br>`` tags, which is why this one step runs Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.session import ship_package
from votedelta.sources.schemas import TABLE_ROWS


class _TableRows(HTMLParser):
    """Collects (table_index, row_index, data_row_index, cells) per row.

    Tables are numbered in document order as they open; rows belong to the
    innermost open table.  Omitted end tags close cells and rows implicitly.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[tuple[int, int, int | None, list[str]]] = []
        self._tables: list[dict] = []
        self._count = 0

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag == "table":
            self._count += 1
            self._tables.append({"index": self._count, "rows": 0, "data_rows": 0,
                                 "row": None, "cell": None})
        elif not self._tables:
            return
        elif tag == "tr":
            self._close_row(self._tables[-1])
            self._tables[-1]["row"] = {"cells": [], "has_td": False}
        elif tag in ("td", "th"):
            table = self._tables[-1]
            self._close_cell(table)
            if table["row"] is None:
                table["row"] = {"cells": [], "has_td": False}
            table["cell"] = []
            if tag == "td":
                table["row"]["has_td"] = True

    def handle_endtag(self, tag: str) -> None:
        if not self._tables:
            return
        table = self._tables[-1]
        if tag in ("td", "th"):
            self._close_cell(table)
        elif tag == "tr":
            self._close_row(table)
        elif tag == "table":
            self._close_row(table)
            self._tables.pop()

    def handle_data(self, data: str) -> None:
        for table in self._tables:
            if table["cell"] is not None:
                table["cell"].append(data)

    def close(self) -> None:
        super().close()
        while self._tables:
            self._close_row(self._tables.pop())

    @staticmethod
    def _close_cell(table: dict) -> None:
        if table["cell"] is not None and table["row"] is not None:
            table["row"]["cells"].append("".join(table["cell"]).strip())
        table["cell"] = None

    def _close_row(self, table: dict) -> None:
        self._close_cell(table)
        row = table["row"]
        if row is None:
            return
        table["rows"] += 1
        data_index = None
        if row["has_td"]:
            table["data_rows"] += 1
            data_index = table["data_rows"]
        self.rows.append((table["index"], table["rows"], data_index, row["cells"]))
        table["row"] = None


def parse_table_rows(html: str | None) -> list[tuple[int, int, int | None, list[str]]]:
    """All table rows of one page; an empty list for a page without tables."""
    if not html:
        return []
    parser = _TableRows()
    parser.feed(html)
    parser.close()
    return parser.rows


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"page_id": [], "table_index": [], "row_index": [], "data_row_index": [], "cells": []}
        for page_id, html in zip(batch["page_id"], batch["html"]):
            for table_index, row_index, data_index, cells in parse_table_rows(html):
                out["page_id"].append(page_id)
                out["table_index"].append(table_index)
                out["row_index"].append(row_index)
                out["data_row_index"].append(data_index)
                out["cells"].append(cells)
        if not out["page_id"]:
            continue
        frame = pd.DataFrame(out)
        frame["data_row_index"] = frame["data_row_index"].astype("Int32")
        yield frame


def scan_table_rows(pages: DataFrame) -> DataFrame:
    """Rows of every table of every page: page_id, table_index, row_index,
    data_row_index (position among rows holding td cells, else NULL) and the
    trimmed, entity-decoded cell texts."""
    ship_package(pages.sparkSession)
    return pages.select("page_id", "html").mapInPandas(_scan, TABLE_ROWS)


def html_tables_extract(pages: DataFrame) -> DataFrame:
    """The general table scan: page_id, table_index, row_index, cells."""
    return scan_table_rows(pages).select("page_id", "table_index", "row_index", "cells")


def latest_page(pages: DataFrame) -> DataFrame:
    """One row: the page_id with the latest fetched_at (ties: larger id)."""
    return pages.agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
