"""NULL-aware sums.

Two conventions occur in election feeds and both are kept distinct: a strict
sum is NULL as soon as one count is missing, a skipping sum ignores missing
counts and gives 0 for a group with none.  Both are plain partial-aggregatable
aggregates, so Spark combines them map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from votedelta.functions.sql import ident


def strict_sum(value: Column | str) -> Column:
    """Sum that is NULL when any value in the group is NULL."""
    if isinstance(value, str):
        v = ident(value)
        return F.expr(f"CASE WHEN count({v}) = count(1) THEN sum({v}) END")
    v = value
    return F.when(F.count(v) == F.count(F.lit(1)), F.sum(v))


def skipping_sum(value: Column | str) -> Column:
    """Sum that skips NULL values; 0 when all are NULL."""
    if isinstance(value, str):
        return F.expr(f"coalesce(sum({ident(value)}), CAST(0 AS BIGINT))")
    return F.coalesce(F.sum(value), F.lit(0).cast("long"))
