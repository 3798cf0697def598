"""Exact two-decimal ratios of integer totals and their percent labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from votedelta.functions.sql import ident


def ratio_hundredths_sql(a: str, b: str) -> str:
    """SQL text of ``ratio_hundredths`` for the SQL expressions ``a``, ``b``."""
    num = f"(CAST({a} AS BIGINT) * 100 * (CASE WHEN CAST({b} AS BIGINT) < 0 THEN -1 ELSE 1 END))"
    den = f"abs(CAST({b} AS BIGINT))"
    rem = f"pmod({num}, {den})"
    quo = f"(({num} - {rem}) div {den})"
    bump = f"(CASE WHEN {rem} * 2 > {den} OR ({rem} * 2 = {den} AND pmod({quo}, 2) = 1) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN CAST({b} AS BIGINT) <> 0 THEN {quo} + {bump} END)"


def ratio_hundredths(numerator: str, denominator: str) -> Column:
    """round(numerator / denominator, 2) * 100 as an exact BIGINT, for two
    integer columns given by name.

    Rounds half to even on the integers themselves, so no binary floating
    point error decides a tie: with q = floor(100a / b) and r = 100a mod b,
    add one when 2r > b, or when 2r = b and q is odd.  NULL when either total
    is NULL or the denominator is zero.
    """
    return F.expr(ratio_hundredths_sql(ident(numerator), ident(denominator)))


def ratio_from_hundredths(hundredths: Column) -> Column:
    """Hundredths back to the ratio as a double (118 -> 1.18)."""
    return hundredths.cast("double") / F.lit(100.0)


def percent_label(hundredths: Column) -> Column:
    """'118%' from 118 hundredths; NULL stays NULL."""
    return F.concat(hundredths.cast("string"), F.lit("%"))


def whole_percent_label(value: Column) -> Column:
    """A value rounded half to even to a whole number, written with '%'."""
    return F.concat(F.bround(value, 0).cast("long").cast("string"), F.lit("%"))
