"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round points every node's larger neighbours at its smallest one and then
    does the same among smaller neighbours, until nothing changes; the number of
    rounds grows with the logarithm of the longest path.  Rounds are stored, so
    a lost executor costs no earlier round.  Both steps group by node with
    partial minima and join by node, which also spreads a node with very many
    neighbours.
    """
    pairs = lambda a, b: F.struct(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    links = stored(edges.where("a <> b").select(pairs("a", "b").alias("e")).select("e.*").distinct(), "edges")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        larger = both.where("to > node").join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").select(F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"), F.col("least").alias("to"))
        links = stored(smaller.where("node <> to").distinct(), "edges")
        # Sums of hashes tell whether the edges are those of the last round.
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("to", "node"))).first())
        if now == before:
            break
        before = now
    return links.select("node", F.col("to").alias("component")).unionByName(links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
