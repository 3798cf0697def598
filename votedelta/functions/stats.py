"""Student's t probabilities as JVM-side expressions.

Both use the regularised incomplete beta function of Apache Commons Math,
which ships with Spark, through ``try_reflect``; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); NULL when any argument is NULL."""
    value = F.call_function("try_reflect", F.lit(_BETA_CLASS), F.lit("regularizedBeta"),
                            x.cast("double"), a.cast("double"), b.cast("double"))
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), value.cast("double"))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom:
    I_{df/(df+t^2)}(df/2, 1/2)."""
    dfd = df.cast("double")
    return regularized_beta(dfd / (dfd + t * t), dfd / 2.0, F.lit(0.5))


def t_quantile(p: float, df: Column, iterations: int = 200) -> Column:
    """The ``p`` quantile (p > 0.5) of Student's t with ``df`` degrees of freedom.

    Bisection on x = df / (df + t^2), which lies between 0 and 1 for every t,
    so no quantile is too large; the halvings go beyond double precision.
    """
    if not 0.5 < p < 1.0:
        raise ValueError("p must lie between 0.5 and 1")
    tail = 2.0 * (1.0 - p)
    dfd = df.cast("double")

    def step(acc: Column, _: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2.0
        prob = regularized_beta(mid, dfd / 2.0, F.lit(0.5))
        return F.when(prob < F.lit(tail), F.struct(mid.alias("lo"), acc["hi"].alias("hi"))) \
            .otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step)
    x = (found["lo"] + found["hi"]) / 2.0
    return F.when(dfd >= 1, F.sqrt(dfd * (1.0 - x) / x))
