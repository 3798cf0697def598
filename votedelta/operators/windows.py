"""Grouped filters expressed as window functions over whole partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from votedelta.functions.sql import ident
from votedelta.functions.sql import keys as key_list


def keep_top_with_ties(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group, ties kept.

    A group holding any NULL value yields no rows, as comparing with an
    unknown maximum is unknown.  The window partitions by ``keys``, which
    after a candidate-level aggregate are small groups.
    """
    over = f"OVER (PARTITION BY {key_list(keys)})"
    v = ident(value)
    return (
        df.selectExpr("*", f"max({v}) {over} AS _top", f"count({v}) {over} = count(1) {over} AS _filled")
        .where(f"_filled AND {v} = _top")
        .drop("_top", "_filled")
    )


def keep_groups_of_size(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Rows of groups that hold exactly ``size`` rows."""
    return (df.selectExpr("*", f"count(1) OVER (PARTITION BY {key_list(keys)}) AS _size")
            .where(f"_size = {int(size)}").drop("_size"))
