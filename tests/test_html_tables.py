"""The HTML table scan and score parsing on hand-written pages."""

from votedelta.plans import scores
from votedelta.sources import schemas
from votedelta.sources.html_tables import html_tables_extract, latest_page, parse_table_rows

# Made-up page for the test: member names and scores are invented.
PAGE = """<html><body><p>intro &amp; text</p>
<table><tr><th>A</th><th>B</th></tr><tr><td>1</td><td>2</td></tr></table>
<table class="scores"><thead><tr><th>Member</th><th>Last</th><th>Party</th><th>District</th>
<th>Score</th><th>Margin</th><th>Predicted</th><th>Plus-minus</th></tr></thead><tbody>
<tr><td> Ann O&#8217;Neil </td><td>O&#8217;Neil</td><td>D</td><td>AA-1</td><td>94.3%</td><td>+12.5</td><td>80%</td><td>−3.2</td></tr>
<tr><td>Bo <b>Bold</b></td><td>Bold</td><td>R</td><td>AA-AL</td><td>—</td><td>-1</td></tr>
<tr><td>Cy<br>Line<td>Line<td>R<td>BB-2<td>1,000.5%<td>.5<td>1<td>+0.5
</tbody></table>
<table><tr><td>outer<table><tr><td>inner</td></tr></table></td><td>after</td></tr></table>
</body></html>"""


def test_parse_rows_in_document_order():
    rows = parse_table_rows(PAGE)
    first = [r for r in rows if r[0] == 1]
    assert first == [(1, 1, None, ["A", "B"]), (1, 2, 1, ["1", "2"])]
    second = [r for r in rows if r[0] == 2]
    assert [r[1] for r in second] == [1, 2, 3, 4]
    assert second[1][3][0] == "Ann O’Neil"
    assert second[2][3][:2] == ["Bo Bold", "Bold"]
    assert second[3][3][0] == "CyLine" and len(second[3][3]) == 8
    nested = {r[0]: r[3] for r in rows if r[0] in (3, 4)}
    assert nested[4] == ["inner"]
    assert nested[3] == ["outerinner", "after"]
    assert parse_table_rows("<p>no tables</p>") == []
    assert parse_table_rows(None) == []


def test_table_scan_and_scores(spark):
    pages = spark.createDataFrame(
        [(7, "u1", None, PAGE), (8, "u2", None, "<p>none</p>")],
        "page_id long, url string, fetched_at timestamp_ntz, html string")
    assert html_tables_extract(pages).where("page_id = 8").count() == 0
    got = scores.legislator_scores(pages).orderBy("row_index").collect()
    assert [r["row_index"] for r in got] == [1, 2, 3]
    ann, bo, cy = got
    assert (ann["member"], ann["state_district"], ann["score"], ann["margin"], ann["plus_minus"]) == \
        ("Ann O’Neil", "AA-1", 94.3, 12.5, -3.2)
    assert (bo["score"], bo["margin"], bo["plus_minus"]) == (None, -1.0, None)
    assert (cy["score"], cy["margin"], cy["plus_minus"]) == (1000.5, 0.5, 0.5)


def test_latest_page_and_drift(spark):
    def page(score):
        return ("<table></table><table><tr><th>h</th></tr>"
                f"<tr><td>M</td><td>L</td><td>D</td><td>AA-1</td><td>{score}</td><td>0</td><td>0</td><td>0</td></tr></table>")
    pages = spark.createDataFrame(
        [(1, "u", "2018-09-01 00:00:00", page("10%")), (2, "u", "2018-09-03 00:00:00", page("30%")),
         (3, "u", "2018-09-03 00:00:00", page("35%")), (4, "u", "2018-09-02 00:00:00", page("—"))],
        "page_id long, url string, fetched_at string, html string"
    ).selectExpr("page_id", "url", "CAST(fetched_at AS TIMESTAMP_NTZ) AS fetched_at", "html")
    assert latest_page(pages).first()["page_id"] == 3
    drift = scores.score_drift(scores.legislator_scores(pages), pages).first()
    assert (drift["first_score"], drift["last_score"], drift["change"], drift["snapshots"]) == (10.0, 35.0, 25.0, 4)
    latest = scores.page_scores(pages).collect()
    assert [r["page_id"] for r in latest] == [3]
    assert schemas.SCORE_PAGES.fieldNames() == pages.columns
