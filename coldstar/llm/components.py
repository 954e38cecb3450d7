"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstar.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (a, b): its ``node`` and the smallest node it is connected with, ``component``.

    Large-star and small-star steps in turn: each node points its larger
    neighbours, then itself and its smaller ones, to the smallest it knows.
    The table never grows beyond the links and settles after a number of turns
    that is logarithmic in practice.  The links of a node with very many
    neighbours meet in one partition of a join, two numbers each, which
    adaptive execution splits once it is large.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = large.where("node <> to").distinct()
        lower = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(lower, "node").select(F.explode(F.array("to", "node")).alias("node"), F.col("least").alias("to"))
        edges = stored(small.where("node <> to").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == mark:
            break
        mark = now
    labelled = edges.groupBy("node").agg(F.min("to").alias("component"))
    return labelled.unionByName(labelled.select(F.col("component").alias("node"), "component").distinct())
