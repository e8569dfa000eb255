"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orbis.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: (node, root), roots left out.

    ``links`` has the long columns ``a`` and ``b``; nulls and loops are ignored.
    Each round ties every node's larger neighbours to its smallest one, then
    its smaller neighbours likewise, until only stars are left.  The links stay
    distributed; a count and a checksum reach the driver.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = saved(links.where("a <> b").select(larger, smaller).distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark

        both = links.union(links.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("lowest"))
        links = both.join(lowest, both["a"] == lowest["node"]).where("b > a").select(F.col("b").alias("a"),
                                                                                     F.col("lowest").alias("b"))
        links = links.where("a <> b").distinct()
        lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("lowest"))
        tied = links.join(lowest, links["a"] == lowest["node"]).where("b <> lowest").select("b", "lowest")
        links = saved(tied.union(lowest.select("node", "lowest")).toDF("a", "b").distinct(), "links")
