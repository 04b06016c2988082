"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.llm.common import gathered, staged


def pointed(links: DataFrame, to: DataFrame) -> DataFrame:
    """Links ``a`` - ``b`` with ``to``, a stored table of the ``least`` neighbour of each node.

    As that table isn't aggregated in the same plan, Spark can split a node that most links touch."""
    return links.join(to, "a")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for links ``a`` - ``b``.

    Each round points the neighbours of every node at the smallest of them,
    first the larger neighbours and then the smaller ones, until every
    component is a star around its smallest node.  Minima are taken before
    the shuffle."""
    pairs = staged(gathered(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                            .distinct()), "links")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = staged(gathered(both.groupBy("a").agg(F.min("b").alias("least"))
                                .select("a", F.least("a", "least").alias("least"))), "least")
        larger = staged(gathered(pointed(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("least").alias("b"))
                                 .where("a != b").distinct()), "links")
        least = staged(gathered(larger.groupBy("a").agg(F.min("b").alias("least"))), "least")
        pairs = staged(gathered(pointed(larger, least).select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("p"))
            .select("p.*").where("a != b").distinct()), "links")
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
