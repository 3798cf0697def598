"""Grouped simple least squares (y = a + b x) as distributed aggregates.

Groups are never collected: each group's sufficient statistics (count, means
and centred sums of squares and products) come from Spark's ``regr_*``
aggregates, which merge partial states across tasks.  Coefficients, standard
errors, t statistics, p-values and confidence bands are then column
expressions over one row per group.

Pairs with a NULL x or y are skipped.  When x is constant the slope is NULL
and the intercept is the mean of y; inference columns are NULL when there are
no more than two pairs, x is constant or the standard error is zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votedelta.functions.stats import t_quantile, t_two_sided_p

INTERCEPT_TERM = "(Intercept)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(c: Column) -> Column:
    """NaN and infinities become NULL so they are skipped, not propagated."""
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def fit_statistics(df: DataFrame, keys: Sequence[str], y: Column | str, x: Column | str) -> DataFrame:
    """One row per group with the fit's sufficient statistics and estimates.

    Columns: keys, n, mean_x, mean_y, sxx, sxy, syy, min_x, max_x, slope,
    intercept, df_resid, s2.
    """
    yy, xx = _finite(_col(y)), _finite(_col(x))
    both = yy.isNotNull() & xx.isNotNull()
    stats = df.groupBy(*keys).agg(
        F.regr_count(yy, xx).cast("long").alias("n"),
        F.regr_avgx(yy, xx).alias("mean_x"),
        F.regr_avgy(yy, xx).alias("mean_y"),
        F.regr_sxx(yy, xx).alias("sxx"),
        F.regr_sxy(yy, xx).alias("sxy"),
        F.regr_syy(yy, xx).alias("syy"),
        F.min(F.when(both, xx)).alias("min_x"),
        F.max(F.when(both, xx)).alias("max_x"),
    )
    return with_estimates(stats)


def with_estimates(stats: DataFrame) -> DataFrame:
    """Slope, intercept, residual degrees of freedom and residual variance
    from the columns n, mean_x, mean_y, sxx, sxy and syy of each row."""
    varying = F.col("sxx") > 0
    slope = F.when(varying, F.col("sxy") / F.col("sxx"))
    return (
        stats.withColumn("slope", slope)
        .withColumn("intercept", F.when(varying, F.col("mean_y") - F.col("slope") * F.col("mean_x"))
                    .otherwise(F.col("mean_y")))
        .withColumn("df_resid", F.col("n") - 2)
        .withColumn("s2", F.when(varying & (F.col("n") > 2),
                                 F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"),
                                            F.lit(0.0)) / F.col("df_resid")))
    )


def leave_one_out_statistics(df: DataFrame, keys: Sequence[str], left_out: str,
                             y: Column | str, x: Column | str) -> DataFrame:
    """Per group of ``keys`` and each value of ``left_out`` in it, the fit's
    statistics over the group's pairs outside that value.

    No value is paired with the others' rows: one aggregate gives each
    (keys, left_out) cell its count, means and centred sums.  Each value's fit
    then merges the group's other cells around their own mean, so an outlier
    that is left out leaves no rounding error behind.  A group's cells stand in
    one array; there are as many as it has values.  x counts as constant if the
    smallest and largest that remain are equal.  Cells without pairs are not
    reported.

    Columns: keys, left_out, n, mean_x, mean_y, sxx, sxy, syy, slope,
    intercept, df_resid, s2 (over the remaining pairs; n may be 0), and
    full_intercept, full_slope of the fit over all of the group's pairs.
    """
    cells = fit_statistics(df, [*keys, left_out], y, x).where(F.col("n") > 0).select(
        *keys, left_out, "n", "mean_x", "mean_y", "sxx", "sxy", "syy", "min_x", "max_x")
    group = Window.partitionBy(*keys)
    n_t = F.sum("n").over(group)
    with_means = cells.select(
        "*", n_t.alias("_n_t"),
        F.collect_list(F.struct(F.col(left_out).alias("k"), "n", "mean_x", "mean_y", "sxx", "sxy", "syy", "min_x", "max_x"))
        .over(group).alias("_cells"),
        (F.sum(F.col("n") * F.col("mean_x")).over(group) / n_t).alias("_mx_t"),
        (F.sum(F.col("n") * F.col("mean_y")).over(group) / n_t).alias("_my_t"))
    dx, dy = F.col("mean_x") - F.col("_mx_t"), F.col("mean_y") - F.col("_my_t")
    with_totals = with_means.select(
        "*",
        F.sum(F.col("sxx") + F.col("n") * dx * dx).over(group).alias("_sxx_t"),
        F.sum(F.col("sxy") + F.col("n") * dx * dy).over(group).alias("_sxy_t"),
        F.sum(F.col("syy") + F.col("n") * dy * dy).over(group).alias("_syy_t"))
    others = with_totals.withColumn("_rest", F.filter("_cells", lambda c: ~c["k"].eqNullSafe(F.col(left_out))))

    def merged(value) -> Column:
        return F.aggregate("_rest", F.lit(0.0), lambda total, c: total + value(c))

    n_c = F.col("_n_t") - F.col("n")
    others = others.withColumn("_mx", F.when(n_c > 0, merged(lambda c: c["n"] * c["mean_x"]) / n_c)) \
        .withColumn("_my", F.when(n_c > 0, merged(lambda c: c["n"] * c["mean_y"]) / n_c))
    x_off, y_off = (lambda c: c["mean_x"] - F.col("_mx")), (lambda c: c["mean_y"] - F.col("_my"))
    constant = F.array_min(F.transform("_rest", lambda c: c["min_x"])) == F.array_max(F.transform("_rest", lambda c: c["max_x"]))
    sxx_c = F.when(constant, F.lit(0.0)).otherwise(merged(lambda c: c["sxx"] + c["n"] * x_off(c) * x_off(c)))
    full_varying = F.col("_sxx_t") > 0
    full_slope = F.when(full_varying, F.col("_sxy_t") / F.col("_sxx_t"))
    rest = others.select(
        *keys, left_out,
        F.when(full_varying, F.col("_my_t") - full_slope * F.col("_mx_t"))
        .otherwise(F.col("_my_t")).alias("full_intercept"),
        full_slope.alias("full_slope"),
        n_c.cast("long").alias("n"),
        F.col("_mx").alias("mean_x"), F.col("_my").alias("mean_y"),
        F.when(n_c > 0, sxx_c).alias("sxx"),
        F.when(n_c > 0, merged(lambda c: c["sxy"] + c["n"] * x_off(c) * y_off(c))).alias("sxy"),
        F.when(n_c > 0, merged(lambda c: c["syy"] + c["n"] * y_off(c) * y_off(c))).alias("syy"),
    )
    return with_estimates(rest)


def coefficient_table(stats: DataFrame, keys: Sequence[str], x_term: str) -> DataFrame:
    """Two rows per group, terms '(Intercept)' and ``x_term``: estimate,
    std_error, statistic and two-sided p_value."""
    s2, n, sxx, mx = F.col("s2"), F.col("n"), F.col("sxx"), F.col("mean_x")
    se_intercept = F.sqrt(s2 * (F.lit(1.0) / n + mx * mx / sxx))
    se_slope = F.sqrt(s2 / sxx)

    def term(name: str, estimate: Column, se: Column) -> Column:
        usable = se > 0
        stat = F.when(usable, estimate / se)
        return F.struct(
            F.lit(name).alias("term"),
            estimate.alias("estimate"),
            F.when(usable, se).alias("std_error"),
            stat.alias("statistic"),
            F.when(usable, t_two_sided_p(stat, F.col("df_resid"))).alias("p_value"),
        )

    rows = F.array(term(INTERCEPT_TERM, F.col("intercept"), se_intercept),
                   term(x_term, F.col("slope"), se_slope))
    return stats.select(*keys, F.inline(rows))


def fit_bands(stats: DataFrame, keys: Sequence[str], points: int = 80, level: float = 0.95) -> DataFrame:
    """Fitted line and confidence band at ``points`` evenly spaced x values
    from the group's smallest to largest x, for groups with at least three
    pairs and a varying x."""
    usable = stats.where((F.col("n") >= 3) & (F.col("sxx") > 0))
    with_t = usable.withColumn("_t", t_quantile(0.5 + level / 2.0, F.col("df_resid")))
    step = (F.col("max_x") - F.col("min_x")) / F.lit(float(points - 1))
    x_k = F.col("min_x") + F.col("point").cast("double") * step
    se = F.sqrt(F.col("s2") * (F.lit(1.0) / F.col("n")
                               + (F.col("x") - F.col("mean_x")) * (F.col("x") - F.col("mean_x")) / F.col("sxx")))
    return (
        with_t.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("x", x_k)
        .withColumn("fit", F.col("intercept") + F.col("slope") * F.col("x"))
        .withColumn("std_error", se)
        .select(*keys, "point", "x", "fit", "std_error",
                (F.col("fit") - F.col("_t") * F.col("std_error")).alias("band_lower"),
                (F.col("fit") + F.col("_t") * F.col("std_error")).alias("band_upper"))
    )


def two_predictor_table(df: DataFrame, keys: Sequence[str], y: str, x: str, z: str) -> DataFrame:
    """Coefficient table of y = a + b x + c z per group: terms '(Intercept)', ``x``
    and ``z``, over the rows that have all three values.

    One aggregate gives each group's means and centred cross products; the normal
    equations are then solved on one row per group.  A constant predictor, or a
    ``z`` that is a linear function of ``x``, is left out and its row is NULL.
    Inference columns are NULL without residuals or degrees of freedom.
    """
    values = {name: _finite(F.col(name)) for name in (y, x, z)}
    rows = df.select(*keys, *(v.alias(f"_{k}") for k, v in zip("yxz", values.values()))).where("_y IS NOT NULL AND _x IS NOT NULL AND _z IS NOT NULL")
    pairs = ("yy", "xx", "zz", "xy", "zy", "xz")
    sums = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *(F.avg(f"_{k}").alias(f"m{k}") for k in "yxz"),
        *(F.expr(f"covar_pop(_{a}, _{b}) * count(1)").alias(f"s{a}{b}") for a, b in pairs),
        F.expr("min(_x) < max(_x)").alias("use_x"), F.expr("min(_z) < max(_z)").alias("vary_z"))
    # Rounding leaves about 1e-16 of the product where the predictors are collinear.
    solved = sums.selectExpr("*", "vary_z AND NOT (use_x AND sxx * szz - sxz * sxz <= 1e-12 * sxx * szz) AS use_z").selectExpr(
        "*", "use_x AND use_z AS both", "n - 1 - int(use_x) - int(use_z) AS df").selectExpr(
        "*", "CASE WHEN both THEN sxx * szz - sxz * sxz END AS det").selectExpr(
        "*",
        # The inverse of the cross products, by predictor.
        "CASE WHEN both THEN szz / det WHEN use_x THEN 1 / sxx ELSE 0D END AS ixx",
        "CASE WHEN both THEN sxx / det WHEN use_z THEN 1 / szz ELSE 0D END AS izz",
        "CASE WHEN both THEN -sxz / det ELSE 0D END AS ixz").selectExpr(
        "*", "ixx * sxy + ixz * szy AS b", "ixz * sxy + izz * szy AS c").selectExpr(
        "*", "syy - b * sxy - c * szy AS rss").selectExpr(
        "*", "CASE WHEN df > 0 AND rss > 1e-12 * syy THEN rss / df END AS s2")

    def term(name: str, used: str, estimate: str, variance: str) -> Column:
        value, se = F.expr(f"CASE WHEN {used} THEN {estimate} END"), F.expr(f"CASE WHEN {used} THEN sqrt(s2 * ({variance})) END")
        return F.struct(F.lit(name).alias("term"), value.alias("estimate"), se.alias("std_error"), (value / se).alias("statistic"),
                        t_two_sided_p(value / se, F.when(se.isNotNull(), F.col("df"))).alias("p_value"))

    return solved.select(*keys, F.inline(F.array(
        term(INTERCEPT_TERM, "true", "my - b * mx - c * mz", "1D / n + mx * mx * ixx + mz * mz * izz + 2 * mx * mz * ixz"),
        term(x, "use_x", "b", "ixx"), term(z, "use_z", "c", "izz"))))


#: Cumulative probabilities of a Poisson distribution with mean 1, from 0 on.
_POISSON = [exp(-1) * sum(1 / factorial(i) for i in range(k + 1)) for k in range(12)]


def bootstrap_intervals(df: DataFrame, keys: Sequence[str], unit: str, y: str, x: str, replicates: int = 2000,
                        level: float = 0.95) -> DataFrame:
    """Estimates of y = a + b x per group, with the interval that ``level`` of the
    coefficients over resampled units fall into; terms '(Intercept)' and 'slope'.

    A unit's rows are drawn together, a Poisson distributed number of times.  That
    number comes from a hash of unit and replicate, so any run gives the same
    intervals.  Rows are summed per unit once, and only these sums are repeated.
    Groups with constant x are left out, as are replicates with constant x.
    """
    values = df.select(*keys, F.col(unit).alias("_unit"), _finite(F.col(y)).alias("_y"), _finite(F.col(x)).alias("_x")).where("_y IS NOT NULL AND _x IS NOT NULL")
    full = fit_statistics(values, keys, "_y", "_x").where("sxx > 0 AND min_x < max_x").select(*keys, "mean_x", "mean_y", "intercept", "slope")
    # Sums around the group's means, to keep all digits.
    sums = values.groupBy(*keys, "_unit").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_x").alias("ux"), F.avg("_y").alias("uy"), F.expr("covar_pop(_x, _x) * count(1)").alias("uxx"),
        F.expr("covar_pop(_x, _y) * count(1)").alias("uxy"), F.min("_x").alias("low"), F.max("_x").alias("high")).join(F.broadcast(full), list(keys)).selectExpr(
        *keys, "_unit", "mean_x", "mean_y", "low", "high", "n", "n * (ux - mean_x) AS sx", "n * (uy - mean_y) AS sy",
        "uxx + n * (ux - mean_x) * (ux - mean_x) AS sxx", "uxy + n * (ux - mean_x) * (uy - mean_y) AS sxy")
    chance = "shiftrightunsigned(xxhash64(_unit, _replicate), 11) / 9007199254740992D"
    times = " + ".join(f"int({chance} >= {p!r}D)" for p in _POISSON)
    drawn = sums.selectExpr("*", f"explode(sequence(1, {int(replicates)})) AS _replicate").selectExpr("*", f"{times} AS w").where("w > 0")
    fits = drawn.groupBy(*keys, "_replicate").agg(
        *(F.sum(F.expr(f"w * {c}")).alias(c) for c in ("n", "sx", "sy", "sxx", "sxy")), F.expr("min(low) < max(high)").alias("varies"),
        F.first("mean_x").alias("mean_x"), F.first("mean_y").alias("mean_y")).where("varies").selectExpr(
        *keys, "mean_x", "mean_y", "sx / n AS mx", "sy / n AS my", "(sxy - sx * sy / n) / (sxx - sx * sx / n) AS b").selectExpr(
        *keys, "b", "mean_y + my - b * (mean_x + mx) AS a")
    tail = (1 - level) / 2
    spread = fits.groupBy(*keys).agg(*(F.expr(f"percentile({c}, array({tail}, {1 - tail}))").alias(f"_{c}") for c in "ab"))
    return full.join(spread, list(keys)).selectExpr(*keys, f"""inline(array(
        struct('{INTERCEPT_TERM}' AS term, intercept AS estimate, _a[0] AS lower, _a[1] AS upper), struct('slope' AS term, slope AS estimate, _b[0] AS lower, _b[1] AS upper)))""")
