"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for undirected ``links`` (``a``, ``b``).

    Each round hangs the neighbours of every node under its smallest neighbour, first the larger ones and
    then the smaller ones, until only stars are left; the number of rounds grows with the logarithm of a
    component's size. Nodes without a link to another node do not appear.
    """
    work_root(links.sparkSession)
    stars = links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    state = None
    while (now := _fingerprint(stars)) != state:
        state = now
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = both.join(lowest, "node").where("root > node").select(
            F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), "low")
        stars = lowest.union(smaller).toDF("node", "root").distinct().checkpoint()
    return stars.union(stars.select("root", "root")).distinct().toDF("node", "component")


def _fingerprint(stars: DataFrame):
    return stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
