"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, equal for nodes that ``edges`` (a, b) connect.

    In each round every node joins the neighbour, or itself, that comes first in
    an order drawn anew, and edges within merged nodes vanish.  The number of
    nodes with edges falls by a constant factor in every round.
    """
    edges = stored(edges.where("a <> b").distinct())
    both = edges.selectExpr("a as node").union(edges.selectExpr("b")).distinct()
    roots, turn = both.withColumn("root", F.col("node")), 0
    while not edges.isEmpty():
        near = edges.union(edges.selectExpr("b", "a")).groupBy("a").agg(
            F.expr(f"min(struct(xxhash64(b, {turn}) as place, b))").alias("first"))
        step = stored(near.selectExpr("a as root", f"if(first.place < xxhash64(a, {turn}), first.b, a) as next"))
        edges = stored(edges.join(step.toDF("a", "next_a"), "a").join(step.toDF("b", "next_b"), "b")
                       .selectExpr("next_a as a", "next_b as b").where("a <> b").distinct())
        roots = stored(roots.join(step, "root", "left").selectExpr("node", "coalesce(next, root) as root"))
        turn += 1
    return roots
