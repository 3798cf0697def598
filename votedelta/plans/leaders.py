"""Rolling precinct returns up to each party's leading candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.functions.party import LOOSE_RULES, party_code_sql
from votedelta.functions.sql import literal
from votedelta.operators.aggregates import strict_sum
from votedelta.operators.windows import keep_top_with_ties

HOUSE_OFFICE = "US House"
LEADER_COLUMNS = ["year", "state", "district", "candidate", "party", "candidate_votes"]


def candidate_totals(precincts: DataFrame) -> DataFrame:
    """Strict vote totals per (year, state, district, candidate, party code),
    with party labels coded by the loose rules.  A NULL district is a group
    of its own, and repeated precinct rows each count."""
    return precincts.selectExpr(
        "year", "state", "district", "candidate_normalized AS candidate",
        f"{party_code_sql('party', LOOSE_RULES)} AS party", "votes",
    ).groupBy("year", "state", "district", "candidate", "party").agg(
        strict_sum("votes").alias("candidate_votes"))


def leaders_of(precincts: DataFrame) -> DataFrame:
    """Each party's leading candidates per (year, state, district), ties kept;
    a party group with any NULL total yields no rows."""
    totals = candidate_totals(precincts)
    return keep_top_with_ties(totals, ["year", "state", "district", "party"],
                              "candidate_votes").select(*LEADER_COLUMNS)


def leading_candidates(house_precincts: DataFrame, year: int = 2016,
                       office: str = HOUSE_OFFICE) -> DataFrame:
    """Leaders for one election year and office (matched exactly)."""
    rows = house_precincts.where(f"year = {int(year)} AND office = {literal(office)}")
    return leaders_of(rows)


def leaders_for_years(house_precincts: DataFrame, years: Sequence[int],
                      office: str = HOUSE_OFFICE) -> DataFrame:
    """Leaders for several years from a single scan of the archive."""
    rows = house_precincts.where(F.col("year").isin(list(years)) & (F.col("office") == office))
    return leaders_of(rows)


def leaders_all_years(house_precincts: DataFrame, office: str = HOUSE_OFFICE) -> DataFrame:
    """Leaders for every year present in the archive at once."""
    return leaders_of(house_precincts.where(F.col("office") == office))
