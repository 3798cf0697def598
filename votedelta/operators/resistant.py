"""Straight lines that single wrong values cannot move.

Rows near the line count by the square of their distance and those beyond 1.35
scales by the distance alone, so a mistyped value pulls no harder the more wrong
it is.  Line and scale are found together, as the one minimum of

    sum over rows of  s + s * H((y - a - b * x) / s),
    H(z) = z**2 for |z| <= 1.35, and 2.7 * |z| - 1.8225 beyond.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.session import materialize

NEAR = 1.35
TOLERANCE = 1e-13
ROUNDS = 60

# Per group and trial line: what the next trial lines are computed from.  r is a
# row's distance from the line, w its weight in a weighted least-squares step.
_SUMS = {
    "cost": f"sum(s + if(near, r * r / s, {2 * NEAR}D * abs(r) - {NEAR ** 2}D * s))",
    "n": "count(1)", "far": "count_if(not near)",
    "n_near": "count_if(near)", "x_near": "sum(if(near, x, 0D))", "xx_near": "sum(if(near, x * x, 0D))",
    "r_near": "sum(if(near, r, 0D))", "rx_near": "sum(if(near, r * x, 0D))", "rr_near": "sum(if(near, r * r, 0D))",
    "side": "sum(if(near, 0D, sign(r)))", "x_side": "sum(if(near, 0D, sign(r) * x))",
    "w": "sum(w)", "wx": "sum(w * x)", "wxx": "sum(w * x * x)", "wr": "sum(w * r)", "wrx": "sum(w * r * x)",
}


class Line(NamedTuple):
    a: float
    b: float
    s: float


def next_lines(line: Line, t, floor: float) -> list[Line]:
    """Trial lines from the sums ``t`` of ``line``: the minimum if the same rows stay
    near, two points on the way there, and a weighted least-squares step, which
    never makes the cost larger, with three scales."""
    near = np.array([[t.n_near, t.x_near], [t.x_near, t.xx_near]], float)
    inverse = np.linalg.pinv(near, rcond=1e-12, hermitian=True)
    fixed, per_scale = inverse @ [t.r_near, t.rx_near], NEAR * inverse @ [t.side, t.x_side]
    room = t.n - NEAR ** 2 * t.far - per_scale @ near @ per_scale
    s = max(floor, np.sqrt(max(0.0, t.rr_near - fixed @ near @ fixed) / room)) if room > 0 else floor
    step = np.array([*(fixed + s * per_scale), s - line.s])
    direct = [Line(*(np.array(line) + part * step).tolist()) for part in (1, 0.5, 0.1)]
    move = np.linalg.pinv(np.array([[t.w, t.wx], [t.wx, t.wxx]], float), rcond=1e-15, hermitian=True) @ [t.wr, t.wrx]
    scale = max(floor, float(np.sqrt((t.rr_near + t.far * (NEAR * line.s) ** 2) / t.n)))
    return direct + [Line(line.a + float(move[0]), line.b + float(move[1]), s) for s in (scale, 3 * scale, max(floor, scale / 10))]


def resistant_fit(df: DataFrame, keys: Sequence[str], y: str, x: str) -> DataFrame:
    """``intercept``, ``slope``, ``scale`` and ``rows`` of each group's line.

    Rows whose x or y is NULL, NaN or infinite are skipped, and groups without
    others have no row.  With constant x the slope is NULL and the intercept a
    resistant mean.  Where at least half of a group's rows lie on one line, the scale can be 0.

    Each round tries several lines per group in one aggregate over all rows; only
    its sums, one row per group and line, reach the driver.
    """
    finite = " AND ".join(f"abs({c}) < double('inf')" for c in "yx")
    rows = materialize(df.selectExpr(*keys, f"double({y}) AS y", f"double({x}) AS x").where(finite))
    # Distances are taken from the middle of each group, to keep all digits.
    groups = rows.groupBy(*keys).agg(
        F.expr("percentile_approx(y, 0.5)").alias("_my"), F.expr("percentile_approx(x, 0.5)").alias("_mx"),
        F.expr("if(min(x) < max(x), stddev_pop(x), 0D)").alias("_dx"), F.expr("stddev_pop(y)").alias("_dy"), F.count(F.lit(1)).alias("rows")).collect()
    spark = df.sparkSession
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    places = [tuple(g[k] for k in keys) for g in groups]
    floors = [max(1e-11 * g._dy, 1e-300) for g in groups]
    trials = {i: [Line(0.0, 0.0, max(g._dy, floors[i]))] for i, g in enumerate(groups)}
    best: dict[int, tuple[float, Line]] = {}
    same = " AND ".join(f"{k} <=> _{k}" for k in keys)
    for _ in range(ROUNDS):
        if not trials:
            break
        tried = [(*places[i], i, j, groups[i]._my, groups[i]._mx, groups[i]._dx or 1.0, *line) for i, lines in trials.items() for j, line in enumerate(lines)]
        lines = spark.createDataFrame(tried, ", ".join(f"_{part}" for part in kind.split(", ")) + ", i int, j int, my double, mx double, dx double, a double, b double, s double")
        sums = rows.join(F.broadcast(lines), F.expr(same)).selectExpr("i", "j", "s", "(x - mx) / dx AS x", "y - my - a - b * (x - mx) / dx AS r").selectExpr(
            "*", f"abs(r) <= {NEAR} * s AS near", f"1 / greatest(abs(r), {NEAR} * s) AS w").groupBy("i", "j").agg(*(F.expr(e).alias(k) for k, e in _SUMS.items())).collect()
        following = {}
        for i in trials:
            t = min((t for t in sums if t.i == i), key=lambda t: t.cost)
            before = best.get(i, (float("inf"), None))[0]
            if t.cost < before:
                best[i] = t.cost, trials[i][t.j]
            if t.cost < before * (1 - TOLERANCE):
                following[i] = next_lines(trials[i][t.j], t, floors[i])
        trials = following
    found = []
    for i, g in enumerate(groups):
        line, varies = best[i][1], g._dx > 0
        slope = line.b / g._dx if varies else None
        found.append((*places[i], g._my + line.a - (slope * g._mx if varies else 0.0), slope, line.s if line.s > 2 * floors[i] else 0.0, g.rows))
    return spark.createDataFrame(found, f"{kind}, intercept double, slope double, scale double, rows long")
