"""The two-period candidate panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.functions.text import district_key_sql

PANEL_COLUMNS = ["year", "state", "district", "candidate", "party", "candidate_votes",
                 "state_abbrev", "state_district"]


def attach_state_codes(rows: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Inner-join the postal code on the exact state name and build the
    'XX-district' key; states unknown to the lookup are dropped."""
    codes = state_codes.select("state", "state_abbrev")
    return rows.join(codes, "state", "inner").selectExpr(
        "*", f"{district_key_sql('state_abbrev', 'district')} AS state_district")


def two_period_panel(earlier_leaders: DataFrame, later_candidates: DataFrame,
                     state_codes: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    """Earlier-year leaders of the chosen states stacked on every later-year
    candidate row, with postal codes and district keys.

    The state list filters only the earlier rows; by default it is every
    state in the lookup, which the inner join applies anyway.  The filter is
    pushed through the leader window and aggregate down to the scan.
    """
    earlier = earlier_leaders
    if states is not None:
        earlier = earlier.where(F.col("state").isin(list(states)))
    rows = earlier.selectExpr(*PANEL_COLUMNS[:6]).unionByName(later_candidates.selectExpr(*PANEL_COLUMNS[:6]))
    return attach_state_codes(rows, state_codes).selectExpr(*PANEL_COLUMNS)
