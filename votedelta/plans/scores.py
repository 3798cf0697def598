"""Legislator scores scraped from stored pages, and their joins to ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.functions.sql import literal
from votedelta.functions.text import parse_number_sql
from votedelta.sources.html_tables import latest_page, scan_table_rows

SCORE_TABLE_INDEX = 2
# Cell positions of the member score table, in page order.
SCORE_CELLS = ("member", "member_last", "party", "state_district", "score", "margin",
               "predicted", "plus_minus")
SCORED_COLUMNS = ["state", "district", "state_district", "party", "vote_ratio", "member",
                  "member_last", "score", "margin", "plus_minus"]


def legislator_scores(pages: DataFrame, table_index: int = SCORE_TABLE_INDEX) -> DataFrame:
    """Typed member rows of one table per page; a short row gets NULL for
    its missing cells and a cell without a number parses to NULL."""
    rows = scan_table_rows(pages).where(
        f"table_index = {int(table_index)} AND data_row_index IS NOT NULL")

    def cell(name: str) -> str:
        return f"try_element_at(cells, {SCORE_CELLS.index(name) + 1})"

    return rows.selectExpr(
        "page_id",
        "data_row_index AS row_index",
        f"{cell('member')} AS member",
        f"{cell('member_last')} AS member_last",
        f"{cell('state_district')} AS state_district",
        f"{parse_number_sql(cell('score'))} AS score",
        f"{parse_number_sql(cell('margin'))} AS margin",
        f"{parse_number_sql(cell('plus_minus'))} AS plus_minus",
    )


def page_scores(pages: DataFrame, page_id: int | None = None, table_index: int = SCORE_TABLE_INDEX) -> DataFrame:
    """Scores of one snapshot, by default the latest; other pages are never parsed."""
    chosen = pages.join(F.broadcast(latest_page(pages)), "page_id", "left_semi") if page_id is None else pages.where(f"page_id = {int(page_id)}")
    return legislator_scores(chosen, table_index)


def score_drift(scores: DataFrame, pages: DataFrame) -> DataFrame:
    """Per member and district, the score of the earliest and latest snapshot
    listing them (ties: larger page_id, then larger row_index) and the change."""
    dated = scores.join(pages.select("page_id", "fetched_at"), "page_id", "inner")
    earliest = F.struct(F.col("fetched_at"), -F.col("page_id"), -F.col("row_index"))
    latest = F.struct(F.col("fetched_at"), F.col("page_id"), F.col("row_index"))
    return dated.groupBy("state_district", "member").agg(
        F.min_by("score", earliest).alias("first_score"),
        F.max_by("score", latest).alias("last_score"),
        F.count(F.lit(1)).cast("long").alias("snapshots"),
    ).select("state_district", "member", "first_score", "last_score",
             (F.col("last_score") - F.col("first_score")).alias("change"), "snapshots")


def member_score_history(scores: DataFrame, pages: DataFrame) -> DataFrame:
    """Each member's scores with the time from which and until which they held.

    A period is the longest run of consecutive snapshots with the same values;
    ``valid_to`` is the time of the first snapshot after it, NULL if there is none.
    A snapshot that does not list the member ends the period.  Of pages fetched at
    the same time the one with the largest id counts, and of a member's rows in a
    page the last.
    """
    # One small row per snapshot, whatever the number of members.
    snapshots = pages.groupBy("fetched_at").agg(F.max("page_id").alias("page_id")).selectExpr(
        "page_id", "fetched_at", "row_number() OVER (ORDER BY fetched_at) AS _n", "lead(fetched_at) OVER (ORDER BY fetched_at) AS _next")
    member, values = "PARTITION BY state_district, member", "struct(score, margin, plus_minus)"
    listed = scores.join(snapshots, "page_id").groupBy("state_district", "member", "_n", "fetched_at", "_next").agg(
        F.expr(f"max_by({values}, row_index)").alias("_values"))
    starts = listed.selectExpr("*", f"lag(_n) OVER ({member} ORDER BY _n) <=> _n - 1 AND lag(_values) OVER ({member} ORDER BY _n) <=> _values AS _same")
    runs = starts.selectExpr("*", f"count_if(NOT _same) OVER ({member} ORDER BY _n) AS _run")
    return runs.groupBy("state_district", "member", "_run").agg(
        F.first("_values").alias("_values"), F.min("fetched_at").alias("valid_from"), F.max_by("_next", "_n").alias("valid_to"),
        F.count(F.lit(1)).alias("snapshots")).selectExpr("state_district", "member", "_values.*", "valid_from", "valid_to", "snapshots")


def scored_ratios(contested: DataFrame, scores: DataFrame) -> DataFrame:
    """Contested-district ratios with each matching member's scores; a
    district with two members has two rows per party."""
    members = scores.selectExpr("state_district", "member", "member_last", "score", "margin", "plus_minus")
    return contested.join(members, "state_district", "inner").selectExpr(*SCORED_COLUMNS)


def party_ratio_range(scored: DataFrame, anchor_party: str = "R") -> DataFrame:
    """Highest and lowest ratio per (district, score) attached to the anchor
    party's rows only; each distinct score of a district repeats them.

    Equivalent to left-joining the per-(district, score) ranges back onto the
    anchor rows, but done with windows over the district, so the scored rows
    are computed once instead of once per join side.  The set gathered per
    district holds one range per distinct score there, which is bounded by
    the district's members.
    """
    by_score = "OVER (PARTITION BY state_district, plus_minus)"
    ranged = scored.selectExpr(
        "*",
        f"named_struct('plus_minus', CASE WHEN plus_minus = 0 THEN 0D ELSE plus_minus END, 'ratio_upper', max(vote_ratio) {by_score}, "
        f"'ratio_lower', min(vote_ratio) {by_score}) AS _range",
    ).selectExpr("*", "collect_set(_range) OVER (PARTITION BY state_district) AS _ranges")
    anchored = f"party = {literal(anchor_party)} AND state_district IS NOT NULL"
    return ranged.selectExpr(*SCORED_COLUMNS, f"explode_outer(CASE WHEN {anchored} THEN _ranges END) AS _match") \
        .selectExpr(*SCORED_COLUMNS, "_match.ratio_upper AS ratio_upper", "_match.ratio_lower AS ratio_lower")


def party_ratio_range_by_join(scored: DataFrame, anchor_party: str = "R") -> DataFrame:
    """The same rows as ``party_ratio_range`` by an explicit left join of the
    ranges; kept as the plain statement of the semantics."""
    ranges = scored.groupBy("state_district", "plus_minus").agg(
        F.max("vote_ratio").alias("ratio_upper"), F.min("vote_ratio").alias("ratio_lower")
    ).select(F.col("state_district").alias("_r_district"), "ratio_upper", "ratio_lower")
    joined = scored.join(
        ranges,
        (F.col("state_district") == F.col("_r_district")) & (F.col("party") == F.lit(anchor_party)),
        "left",
    )
    return joined.select(*SCORED_COLUMNS, "ratio_upper", "ratio_lower")


def ratios_with_gap(ranged: DataFrame, gaps: DataFrame, exclude_states: Sequence[str] = ()) -> DataFrame:
    """Ranged scored ratios, minus excluded states, with the ticket gap;
    tied leaders in a district repeat its rows."""
    rows = ranged
    if exclude_states:
        rows = rows.where(~F.coalesce(F.col("state").isin(list(exclude_states)), F.lit(False)))
    return rows.join(gaps, "state_district", "left").select(
        *SCORED_COLUMNS, "ratio_upper", "ratio_lower", "gap")
