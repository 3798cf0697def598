"""Nesting and pivoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_sorted(df: DataFrame, keys: Sequence[str], sort_by: Sequence[Column],
                payload: Sequence[str], name: str) -> DataFrame:
    """One row per group holding its rows as an ordered array of structs.

    ``sort_by`` expressions lead each element while sorting and are dropped
    afterwards, so the order is explicit and independent of partitioning.
    Only for groups known to be small (such as a state's districts).
    """
    sort_fields = [c.alias(f"_s{i}") for i, c in enumerate(sort_by)]
    element = F.struct(F.struct(*sort_fields).alias("_k"),
                       F.struct(*[F.col(p) for p in payload]).alias("_v"))
    return df.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(element)), lambda e: e["_v"]).alias(name)
    )


def pivot_unique(df: DataFrame, keys: Sequence[str], pivot: str, values: dict[str, str],
                 value: str) -> DataFrame:
    """One row per key with one column per pivot value.

    ``values`` maps each pivot value to its output column.  The pivot values
    are passed in, so no extra job discovers them.  A repeated (key, pivot)
    cell makes the query fail rather than silently aggregating.
    """
    aggs = []
    for pivot_value, column in values.items():
        hit = F.col(pivot) == F.lit(pivot_value)
        cells = F.count(F.when(hit, F.lit(1)))
        aggs.append(F.when(cells > 1, F.raise_error(
            F.concat(F.lit(f"repeated cell for {pivot}="), F.lit(pivot_value))
        ).cast("double")).otherwise(F.max(F.when(hit, F.col(value)))).alias(column))
    return df.groupBy(*keys).agg(*aggs)
