"""Vote ratios between two elections per state and per district.

The ratio of a group is its later-year total over its earlier-year total,
rounded half to even to two decimals exactly on the integer totals.  Totals
are strict (NULL if any count is NULL), and only groups present in both years
get a ratio.  Both years' totals come from one conditional aggregate, so the
panel is shuffled once and combined map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votedelta.functions.party import LOOSE_RULES, party_code_sql
from votedelta.functions.ratio import (
    percent_label,
    ratio_from_hundredths,
    ratio_hundredths,
    ratio_hundredths_sql,
)
from votedelta.functions.sql import literal
from votedelta.operators.aggregates import strict_sum
from votedelta.operators.reshape import nest_sorted
from votedelta.operators.windows import keep_top_with_ties
from votedelta.plans.leaders import HOUSE_OFFICE, leaders_all_years
from votedelta.plans.panel import attach_state_codes, two_period_panel

MAJOR_PARTIES = ("D", "R")


def _period_totals(panel: DataFrame, keys: Sequence[str], earlier_year: int, later_year: int) -> DataFrame:
    """Per group with rows in both years: each year's strict total."""
    def rows(year: int) -> str:
        return f"count(CASE WHEN year = {int(year)} THEN 1 END)"

    def total(year: int) -> str:
        filled = f"count(CASE WHEN year = {int(year)} THEN candidate_votes END)"
        summed = f"sum(CASE WHEN year = {int(year)} THEN candidate_votes END)"
        return f"CASE WHEN {rows(year)} = {filled} THEN {summed} END"

    return panel.where(f"year IN ({int(earlier_year)}, {int(later_year)})").groupBy(*keys).agg(
        F.expr(f"{rows(earlier_year)} > 0 AND {rows(later_year)} > 0").alias("_both"),
        F.expr(total(earlier_year)).alias("_earlier"),
        F.expr(total(later_year)).alias("_later"),
    ).where("_both")


def state_ratio_without_each_district(panel: DataFrame, earlier_year: int = 2016,
                                      later_year: int = 2018) -> DataFrame:
    """Per state, major party and district: the state's vote ratio, the
    ratio recomputed without that district, and the shift the district
    makes (state ratio minus the ratio without it).

    Only states with rows in both years appear, as in the state ratio.  The
    remainder follows the same rules as a state total: strict sums, and a
    ratio only when rows of both years remain.  Each district is removed by
    subtraction: one aggregate per district gives each year's rows, filled
    counts and sum, and the state totals are window sums over those few
    district rows, so the panel is shuffled once and no district is paired
    with another.
    """
    years = {"_e": int(earlier_year), "_l": int(later_year)}
    parts = []
    for tag, year in years.items():
        parts += [F.expr(f"count(CASE WHEN year = {year} THEN 1 END)").alias(f"{tag}_rows"),
                  F.expr(f"count(CASE WHEN year = {year} THEN candidate_votes END)").alias(f"{tag}_filled"),
                  F.expr(f"coalesce(sum(CASE WHEN year = {year} THEN candidate_votes END), 0L)").alias(f"{tag}_sum")]
    districts = panel.where(
        f"year IN ({years['_e']}, {years['_l']}) AND party <> 'O'"
    ).groupBy("state", "party", "state_district", "district").agg(*parts)
    over = "OVER (PARTITION BY state, party)"
    totals = districts.selectExpr("*", *[f"sum({tag}_{part}) {over} AS {tag}_{part}_t"
                                         for tag in years for part in ("rows", "filled", "sum")])

    def total(tag: str, minus: bool) -> str:
        rows, filled, summed = (f"{tag}_{p}_t" + (f" - {tag}_{p}" if minus else "")
                                for p in ("rows", "filled", "sum"))
        return f"CASE WHEN {rows} > 0 AND {rows} = {filled} THEN {summed} END"

    def present(minus: bool) -> str:
        return " AND ".join(f"{tag}_rows_t" + (f" - {tag}_rows" if minus else "") + " > 0" for tag in years)

    full = f"CASE WHEN {present(False)} THEN {ratio_hundredths_sql(total('_l', False), total('_e', False))} END"
    rest = f"CASE WHEN {present(True)} THEN {ratio_hundredths_sql(total('_l', True), total('_e', True))} END"
    return totals.where(present(False)).selectExpr(
        "state", "party", "state_district", "district",
        f"{full} AS _full", f"{rest} AS _rest",
    ).selectExpr(
        "state", "party", "state_district", "district",
        "CAST(_full AS DOUBLE) / 100 AS vote_ratio",
        "CAST(_rest AS DOUBLE) / 100 AS ratio_without",
        "CAST(_full - _rest AS DOUBLE) / 100 AS shift",
    )


def district_ratio_leaders_both_years(earlier_leaders: DataFrame, later_candidates: DataFrame,
                                      state_codes: DataFrame, earlier_year: int = 2016,
                                      later_year: int = 2018) -> DataFrame:
    """District ratios with both periods cut to each party's leaders.

    The later-year table lists every candidate, so a party that ran several
    candidates in a district would otherwise set its whole later vote
    against one earlier leader; here the later year keeps its leaders too
    (ties kept), which makes districts and states comparable.
    """
    later_leaders = keep_top_with_ties(
        later_candidates.groupBy("year", "state", "district", "candidate", "party").agg(
            strict_sum("candidate_votes").alias("candidate_votes")),
        ["year", "state", "district", "party"], "candidate_votes")
    return district_vote_ratio(two_period_panel(earlier_leaders, later_leaders, state_codes),
                               earlier_year, later_year)


def state_party_year_totals(panel: DataFrame) -> DataFrame:
    """Strict vote totals per (state, party code, year) of the panel."""
    return panel.groupBy("state", "party", "year").agg(strict_sum("candidate_votes").alias("party_votes"))


def state_vote_ratio(panel: DataFrame, earlier_year: int = 2016, later_year: int = 2018,
                     exclude_districts: Sequence[str] = ()) -> DataFrame:
    """Per state and major party: later / earlier total with a percent label.

    ``exclude_districts`` lists 'XX-district' keys whose rows are left out of
    the state totals (for example redistricted or mistyped districts).
    """
    if exclude_districts:
        panel = panel.where(~F.coalesce(F.col("state_district").isin(list(exclude_districts)), F.lit(False)))
    totals = _period_totals(panel, ["state", "party"], earlier_year, later_year)
    cents = ratio_hundredths("_later", "_earlier")
    return totals.where(F.col("party") != "O").select(
        "state", "party",
        ratio_from_hundredths(cents).alias("vote_ratio"),
        percent_label(cents).alias("label"),
    )


def uncontested_districts(house_precincts: DataFrame, state_codes: DataFrame, year: int = 2016,
                          office: str = HOUSE_OFFICE) -> DataFrame:
    """Keys of districts whose precinct rows name no Democrat or no Republican."""
    rows = attach_state_codes(house_precincts.where(f"year = {int(year)} AND office = {literal(office)}"), state_codes)
    parties = rows.selectExpr("state_district", f"{party_code_sql('party', LOOSE_RULES)} AS party").groupBy("state_district").agg(
        F.expr("bool_or(party = 'D') AND bool_or(party = 'R')").alias("contested"))
    return parties.where("NOT contested").select("state_district")


def state_ratio_with_exclusions(panel: DataFrame, excluded: DataFrame, earlier_year: int = 2016,
                                later_year: int = 2018) -> DataFrame:
    """State vote ratios over the districts that ``excluded`` (state_district)
    does not list; both years leave them out."""
    return state_vote_ratio(panel.join(excluded, "state_district", "left_anti"), earlier_year, later_year)


def district_vote_ratio(panel: DataFrame, earlier_year: int = 2016, later_year: int = 2018) -> DataFrame:
    """Per district and party code (minor parties kept): later / earlier.

    Districts match as text, so '01' and '1' never pair; a NULL district is a
    group of its own keyed 'XX-NA'.
    """
    totals = _period_totals(panel, ["state", "district", "state_district", "party"],
                            earlier_year, later_year)
    cents = ratio_hundredths("_later", "_earlier")
    return totals.select("state", "district", "state_district", "party",
                         ratio_from_hundredths(cents).alias("vote_ratio"))


def contested_districts(district_ratios: DataFrame, exclude_states: Sequence[str] = (),
                        exclude_districts: Sequence[str] = ()) -> DataFrame:
    """Districts both major parties contested in both years, after exclusions,
    with a percent label and the district number for ordering."""
    rows = district_ratios.where(F.col("party") != "O")
    if exclude_states:
        rows = rows.where(~F.coalesce(F.col("state").isin(list(exclude_states)), F.lit(False)))
    if exclude_districts:
        rows = rows.where(~F.coalesce(F.col("state_district").isin(list(exclude_districts)), F.lit(False)))
    over = "OVER (PARTITION BY state_district)"
    both = (f"count(1) {over} = 2 AND count(CASE WHEN party = 'D' THEN 1 END) {over} = 1 "
            f"AND count(CASE WHEN party = 'R' THEN 1 END) {over} = 1")
    return rows.selectExpr("*", f"{both} AS _both").where("_both").selectExpr(
        "state", "district", "state_district", "party", "vote_ratio",
        "try_cast(district AS INT) AS district_number",
        "concat(CAST(CAST(bround(vote_ratio * 100, 0) AS BIGINT) AS STRING), '%') AS label",
    )


def district_ordering(contested: DataFrame) -> DataFrame:
    """Each state's districts in numeric order, so district 10 follows 9;
    districts without a number share one rank after all numbered ones."""
    districts = contested.select("state", "district", "district_number").distinct()
    w = Window.partitionBy("state").orderBy(F.col("district_number").asc_nulls_last())
    return districts.withColumn("district_rank", F.dense_rank().over(w).cast("int"))


def nested_district_ratios(contested: DataFrame) -> DataFrame:
    """One row per state with its contested-district ratios as an ordered
    list (district number ascending, NULL last, then district and party)."""
    return nest_sorted(
        contested, ["state"],
        [F.col("district_number").isNull(), F.col("district_number"), F.col("district"),
         F.col("party"), F.col("vote_ratio"), F.col("label")],
        ["district_number", "district", "party", "vote_ratio", "label"], "districts")


def states_at_or_above_parity(state_ratios: DataFrame) -> DataFrame:
    """How many states' Democratic totals matched or beat the earlier year,
    out of the states with a ratio."""
    d = state_ratios.where(F.col("party") == "D")
    return d.agg(
        F.count(F.when(F.col("vote_ratio") >= 1.0, 1)).cast("long").alias("states_at_parity"),
        F.count("vote_ratio").cast("long").alias("states_with_ratio"),
    )


def earlier_period_state_ratios(leaders: DataFrame, state_codes: DataFrame,
                                first_year: int = 2014, second_year: int = 2016) -> DataFrame:
    """State ratios between two archive years with both periods cut to party
    leaders (``leaders`` holds both years' leaders)."""
    panel = attach_state_codes(leaders.where(F.col("year").isin(first_year, second_year)), state_codes)
    return state_vote_ratio(panel, first_year, second_year)


def consecutive_period_district_ratios(house_precincts: DataFrame, state_codes: DataFrame,
                                       office: str = "US House") -> DataFrame:
    """District ratios for every pair of consecutive election years.

    Leaders for all years come from one pass; per (state, district, party)
    the next available year is found with a window over that small group and
    kept only when it is the archive's next election year.
    """
    leaders = leaders_all_years(house_precincts, office)
    totals = leaders.groupBy("state", "district", "party", "year").agg(
        strict_sum("candidate_votes").alias("total"))
    years = house_precincts.where(F.col("office") == office).select("year").distinct()
    # An unpartitioned window, but over the distinct election years only (one
    # row per year after a map-side distinct), so its single task stays tiny.
    next_year = years.withColumn(
        "to_year", F.lead("year").over(Window.orderBy("year"))).where(F.col("to_year").isNotNull())
    w = Window.partitionBy("state", "district", "party").orderBy("year")
    paired = (totals.withColumn("_next_year", F.lead("year").over(w))
              .withColumn("_next_total", F.lead("total").over(w))
              .join(next_year, "year", "inner")
              .where(F.col("_next_year") == F.col("to_year")))
    cents = ratio_hundredths("_next_total", "total")
    keyed = attach_state_codes(paired, state_codes)
    return keyed.select(
        F.col("year").alias("from_year"), "to_year", "state", "district", "state_district", "party",
        ratio_from_hundredths(cents).alias("vote_ratio"))


def contest_coverage_report(panel: DataFrame, earlier_year: int = 2016,
                            later_year: int = 2018) -> DataFrame:
    """Per district of the panel in the two years: whether each major party
    has rows in each year, whether the district is therefore contested, and
    the missing party-year cells (such as 'R 2016'), to size what the
    contested-district filter drops.  One conditional aggregate, combined
    map-side, so a single shuffle by district.
    """
    cells = [(p, int(y), tag) for p in MAJOR_PARTIES for y, tag in ((earlier_year, "earlier"),
                                                                   (later_year, "later"))]
    flags = [F.expr(f"count(CASE WHEN party = '{p}' AND year = {y} THEN 1 END) > 0").alias(f"{p.lower()}_{tag}")
             for p, y, tag in cells]
    report = panel.where(f"year IN ({int(earlier_year)}, {int(later_year)})").groupBy(
        "state", "district", "state_district").agg(*flags)
    names = [f"{p.lower()}_{tag}" for p, _, tag in cells]
    missing = F.filter(F.array(*[F.when(~F.col(n), F.lit(f"{p} {y}")) for n, (p, y, _) in zip(names, cells)]),
                       lambda c: c.isNotNull())
    return report.select("state", "district", "state_district", *names,
                         F.expr(" AND ".join(names)).alias("contested"), missing.alias("missing"))


def two_party_swing(panel: DataFrame, earlier_year: int = 2016, later_year: int = 2018) -> DataFrame:
    """Per district, the Democratic share of the two-party vote in each year
    and its change (later minus earlier).

    Only districts with D and R rows in both years appear.  A share is NULL
    when either party's total is NULL or both are zero.  One conditional
    aggregate over the panel, so a single shuffle by district.
    """
    def total(party: str, year: int) -> str:
        hit = f"party = '{party}' AND year = {int(year)}"
        return (f"CASE WHEN count(CASE WHEN {hit} THEN 1 END) = count(CASE WHEN {hit} THEN candidate_votes END)"
                f" THEN sum(CASE WHEN {hit} THEN candidate_votes END) END")

    def present(party: str, year: int) -> str:
        return f"count(CASE WHEN party = '{party}' AND year = {int(year)} THEN 1 END) > 0"

    both = " AND ".join(present(p, y) for p in MAJOR_PARTIES for y in (earlier_year, later_year))
    totals = panel.groupBy("state", "district", "state_district").agg(
        F.expr(both).alias("_complete"),
        F.expr(total("D", earlier_year)).alias("_d0"), F.expr(total("R", earlier_year)).alias("_r0"),
        F.expr(total("D", later_year)).alias("_d1"), F.expr(total("R", later_year)).alias("_r1"),
    ).where("_complete")
    return totals.selectExpr(
        "state", "district", "state_district",
        "try_divide(CAST(_d0 AS DOUBLE), CAST(_d0 + _r0 AS DOUBLE)) AS earlier_d_share",
        "try_divide(CAST(_d1 AS DOUBLE), CAST(_d1 + _r1 AS DOUBLE)) AS later_d_share",
    ).selectExpr("*", "later_d_share - earlier_d_share AS swing")


def state_total_vote_ratio(panel: DataFrame, earlier_year: int = 2016, later_year: int = 2018) -> DataFrame:
    """Per state, later / earlier House vote total over all party codes, with
    a percent label; the earlier year counts party leaders only, as in the
    panel."""
    totals = _period_totals(panel, ["state"], earlier_year, later_year)
    cents = ratio_hundredths("_later", "_earlier")
    return totals.select(
        "state",
        F.col("_earlier").alias("earlier_votes"),
        F.col("_later").alias("later_votes"),
        ratio_from_hundredths(cents).alias("vote_ratio"),
        percent_label(cents).alias("label"),
    )
