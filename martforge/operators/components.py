"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that can be reached from it.

    ``links`` has two long columns, ``a`` and ``b``; order, repeats, self-links and nulls do not
    matter. Returns ``node, root``, one row per node that has a link to another node.

    Large-star and small-star steps alternate until no link changes. Each step replaces a node's
    links by links to its smallest neighbour, so the number of links never grows, and long
    chains shrink by a constant factor each time. Minima are aggregated before the shuffle and
    joined back, so a node with very many links never has to be gathered in one task.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _digest(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(lowest, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*")
            .where("u <> v")
            .distinct()
        )
        edges = small.checkpoint()
        before, state = state, _digest(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _digest(edges: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(xxhash64(v, u, 1))")).first())
