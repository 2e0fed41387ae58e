"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwarehouse.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Each step hangs every id's neighbours on the smallest one it knows, first the
    larger neighbours, then the smaller ones, until only stars are left. The steps
    are joins and aggregations, and their number grows with the logarithm of the
    longest chain. Links are stored between the steps.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.where("a <> b").select(larger, smaller).distinct(), "links")
    before = None
    while (now := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        moved = hung.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(moved.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
