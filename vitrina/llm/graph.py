"""Connected components of a large graph with plain joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for links (a, b).

    Every round points each node at its smallest neighbour's smallest
    neighbour and draws the links anew between those, until none is left.
    Nothing is collected, and hot nodes only take part in minima and in joins
    that Spark can split.
    """
    edges = staged(links.filter("a <> b").select("a", "b").distinct(), "edges")
    member = staged(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .select("node", F.col("node").alias("component")), "members")
    while edges.head() is not None:
        both = edges.union(edges.select("b", "a"))
        low = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low")), "low")
        jump = low.join(low.select(F.col("node").alias("low"), F.col("low").alias("target")), "low")
        jump = staged(jump.select("node", "target"), "jump")

        def moved(df: DataFrame, column: str, jump: DataFrame = jump) -> DataFrame:
            to = jump.select(F.col("node").alias(column), F.col("target").alias("_to"))
            return (df.join(to, column, "left").withColumn(column, F.coalesce("_to", column))
                    .drop("_to").select(*df.columns))

        member = staged(moved(member, "component"), "members")
        edges = staged(moved(moved(edges, "a"), "b").filter("a <> b")
                       .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    return member
