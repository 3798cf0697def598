"""Conforming the later-year result feeds into one candidate table.

Each feed arrives in its own layout and carries one state (the hand-collected
feed carries several).  Each conform function keeps the House rows, codes the
party with the strict rules, and yields the canonical columns
``state, district, candidate, party, candidate_votes``.  Aggregating feeds
sum per (district, candidate, party) with partial aggregation before the
shuffle; the hand-collected feed is already one row per candidate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votedelta.functions.party import STRICT_RULES, party_code, party_code_sql
from votedelta.functions.sql import literal
from votedelta.functions.text import first_last_name, leading_digits, parse_count
from votedelta.operators.aggregates import skipping_sum, strict_sum
from votedelta.operators.replay import follow_leads

#: How missing counts enter a sum: ``strict_sum`` or ``skipping_sum``.
Total = Callable[[str], Column]

CANDIDATE_COLUMNS = ["state", "district", "candidate", "party", "candidate_votes"]
STAMPED_COLUMNS = ["year"] + CANDIDATE_COLUMNS

COUNTY_OFFICE = "US Representative"
# Regular expression: each dot matches any one character, as in the source.
POSITIONAL_OFFICE_PATTERN = "U.S. Representative"
FORMATTED_OFFICE = "Representative in Congress"


def _stamp_state(totals: DataFrame, state: str) -> DataFrame:
    return totals.selectExpr(f"{literal(state)} AS state", "district", "candidate", "party",
                             "candidate_votes")


def conform_county_feed(county_returns: DataFrame, state: str) -> DataFrame:
    """County layout: sum counties per candidate, skipping missing counts.

    The district is the jurisdiction text unchanged, so '01' and '1' stay
    different keys.
    """
    rows = county_returns.where(f"office_category = {literal(COUNTY_OFFICE)}").selectExpr(
        "jurisdiction_name AS district",
        "name_on_ballot AS candidate",
        f"{party_code_sql('political_party', STRICT_RULES)} AS party",
        "total_votes AS votes",
    )
    totals = rows.groupBy("district", "candidate", "party").agg(
        skipping_sum("votes").alias("candidate_votes"))
    return _stamp_state(totals, state)


def positional_house_rows(positional_returns: DataFrame) -> DataFrame:
    """House rows of the positional layout in canonical columns."""
    return positional_returns.where(f"office_name RLIKE {literal(POSITIONAL_OFFICE_PATTERN)}").selectExpr(
        "CAST(district AS STRING) AS district",
        "candidate",
        f"{party_code_sql('party_abbrev', STRICT_RULES)} AS party",
        "vote_subtotal AS votes",
    )


def conform_positional_feed(positional_returns: DataFrame, state: str, total: Total = strict_sum) -> DataFrame:
    """Positional layout: sums of every precinct row per candidate, strict by
    default, including repeated rows, unreported precincts and write-ins."""
    totals = positional_house_rows(positional_returns).groupBy("district", "candidate", "party").agg(
        total("votes").alias("candidate_votes"))
    return _stamp_state(totals, state)


def positional_totals_as_of(positional_returns: DataFrame, state: str, cutoff: str) -> DataFrame:
    """The positional totals as a snapshot at ``cutoff`` would show them:
    only precinct results posted at or before the cutoff count."""
    rows = positional_returns.where(F.col("reported_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    return conform_positional_feed(rows, state)


def district_lead_changes(positional_returns: DataFrame) -> DataFrame:
    """Each posting time at which a House district got a new leading candidate,
    with the leader's votes then and the margin to the next.

    A candidate leads with more votes than every other one once all rows of a
    moment are counted; while the top is tied, the last leader remains.
    Repeated rows count.
    """
    rows = positional_returns.where(f"office_name RLIKE {literal(POSITIONAL_OFFICE_PATTERN)}").selectExpr(
        "district", "reported_at AS changed_at", "candidate",
        f"{party_code_sql('party_abbrev', STRICT_RULES)} AS party", "vote_subtotal")
    return follow_leads(rows, "district", "changed_at", ["candidate", "party"], "vote_subtotal") \
        .withColumnRenamed("total", "candidate_votes")


def formatted_house_rows(formatted_returns: DataFrame) -> DataFrame:
    """House rows of the all-text layout in canonical columns."""
    return formatted_returns.where(F.col("office_name") == FORMATTED_OFFICE).select(
        leading_digits("district_name").alias("district"),
        first_last_name("candidate_name").alias("candidate"),
        party_code("party_name", STRICT_RULES).alias("party"),
        parse_count("votes").alias("votes"),
    )


def conform_formatted_feed(formatted_returns: DataFrame, state: str, total: Total = strict_sum) -> DataFrame:
    """Formatted layout: extract the district number, reorder 'LAST, FIRST'
    names, parse text counts, strict sums by default."""
    totals = formatted_house_rows(formatted_returns).groupBy("district", "candidate", "party").agg(
        total("votes").alias("candidate_votes"))
    return _stamp_state(totals, state)


def conform_candidate_feed(candidate_returns: DataFrame) -> DataFrame:
    """Hand-collected layout: code the party and drop rows without a count;
    one output row per input row."""
    return candidate_returns.where("votes IS NOT NULL").selectExpr(
        "state",
        "CAST(district AS STRING) AS district",
        "candidate",
        f"{party_code_sql('party', STRICT_RULES)} AS party",
        "votes AS candidate_votes",
    )


def combine_feeds(frames: list[DataFrame], year: int) -> DataFrame:
    """Append conformed feeds by column name and stamp the election year.

    Nothing is deduplicated: a state that arrives from two feeds keeps both
    sets of rows.
    """
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame)
    return combined.selectExpr(f"CAST({int(year)} AS INT) AS year", *CANDIDATE_COLUMNS)


def combine_later_year_feeds(county_returns: DataFrame, positional_returns: DataFrame,
                             formatted_returns: DataFrame, candidate_returns: DataFrame,
                             county_state: str, positional_state: str, formatted_state: str,
                             year: int = 2018, total: Total = strict_sum) -> DataFrame:
    """The four conformed later-year feeds as one year-stamped table.  ``total``
    sums the feeds whose sums are strict by default."""
    return combine_feeds([
        conform_county_feed(county_returns, county_state),
        conform_positional_feed(positional_returns, positional_state, total),
        conform_formatted_feed(formatted_returns, formatted_state, total),
        conform_candidate_feed(candidate_returns),
    ], year)
