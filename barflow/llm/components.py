"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    With ``larger_only`` a node hands over its larger neighbours, else the
    smaller ones and itself. Alternating the two keeps components intact and
    turns each into a star around its smallest node.
    """
    if larger_only:
        around = links.union(links.select("b", "a"))
        least = around.groupBy("a").agg(F.min("b").alias("low"))
        least = least.select("a", F.least("a", "low").alias("low"))
        moved = around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), "low")
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        moved = down.join(least, "a").select(F.col("b").alias("a"), "low").union(least)
    return moved.filter("a <> low").select("a", F.col("low").alias("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, root).

    ``links`` has columns a and b; each pair counts in both directions. Nodes
    without a link to another one are left out, as are links with a null.
    Every round is checkpointed, so the plan stays short and a lost executor
    costs one round at most.
    """
    links = links.select("a", "b").dropna().filter("a <> b").distinct()
    before = None
    while True:
        links = _star(_star(links, larger_only=True), larger_only=False).checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
