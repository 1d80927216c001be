"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import saved


def connected(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: node, component.

    ``links`` has two columns of comparable ids. Every round first ties each node's larger
    neighbours, then its smaller ones, to the smallest of them, until only stars are left; the
    rounds grow with the logarithm of the longest chain. Nothing but a checksum reaches the
    driver, and no node's neighbours are gathered in one place.
    """
    a, b = links.columns
    edges = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where("u != v").distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = saved(edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .where("u != v").union(least).distinct())
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
