"""Connected components of a large graph, by hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (one node of its component) for every linked node.

    ``links`` has columns ``a`` and ``b``; order, repeats and self-links don't
    matter. In each round every node hooks to its smallest neighbour if that is
    smaller, hooks are followed to their end by doubling, and only the links
    between different ends remain. Every link moves a node, so few rounds do.
    """
    edges = stored(links.filter("a != b").distinct(), "links")
    roots = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = stored(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("up")), "hooks")
        moved = True
        while moved:
            above = hooks.select(F.col("a").alias("up"), F.col("up").alias("top"))
            hooks = stored(hooks.join(above, "up").select("a", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")), "hooks")
            moved = not hooks.filter("moved").isEmpty()
        to = lambda name: hooks.select(F.col("a").alias(name), F.col("up").alias(f"{name}_up"))
        roots = stored(
            roots.join(to("root"), "root", "left").select("node", F.coalesce("root_up", "root").alias("root")), "roots"
        )
        edges = stored(
            edges.join(to("a"), "a").join(to("b"), "b").filter("a_up != b_up")
            .select(F.least("a_up", "b_up").alias("a"), F.greatest("a_up", "b_up").alias("b")).distinct(),
            "links",
        )
    return roots
