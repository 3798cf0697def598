"""Score queries over the stored pages equal a plain-Python computation."""

import os
import re

import pyarrow.parquet as pq
import pytest

from votedelta import catalog
from votedelta.sources.html_tables import parse_table_rows

NUMBER = re.compile(r"-?(?:\d[\d,]*(?:\.\d+)?|\.\d+)")


def _number(text):
    if text is None:
        return None
    found = NUMBER.search(text.replace("−", "-"))
    return float(found.group(0).replace(",", "")) if found else None


def _pages(folder):
    return pq.read_table(os.path.join(folder, "score_pages.parquet")).to_pylist()


def _scores(pages):
    out = []
    for page in pages:
        for table_index, _, data_index, cells in parse_table_rows(page["html"]):
            if table_index != 2 or data_index is None:
                continue
            cell = (cells + [None] * 8)[:8]
            out.append((page["page_id"], data_index, cell[0], cell[1], cell[3],
                        _number(cell[4]), _number(cell[5]), _number(cell[7])))
    return out


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def test_legislator_scores(spark, folder):
    got = sorted((tuple(r) for r in catalog.legislator_scores(spark, folder).collect()), key=_key)
    assert got == sorted(_scores(_pages(folder)), key=_key)


def test_score_drift(spark, folder):
    pages = {p["page_id"]: p["fetched_at"] for p in _pages(folder)}
    groups = {}
    for page_id, row_index, member, _, district, score, _, _ in _scores(_pages(folder)):
        groups.setdefault((district, member), []).append((pages[page_id], page_id, row_index, score))
    want = []
    for (district, member), rows in groups.items():
        first = min(rows, key=lambda r: (r[0], -r[1], -r[2]))[3]
        last = max(rows, key=lambda r: (r[0], r[1], r[2]))[3]
        change = None if first is None or last is None else last - first
        want.append((district, member, first, last, change, len(rows)))
    got = [tuple(r) for r in catalog.score_drift(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)
