"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genesieve.session import materialize, scratch_path


def _stored(edges: DataFrame) -> DataFrame:
    path = scratch_path(edges.sparkSession, "edges")
    return edges.persist(StorageLevel.MEMORY_AND_DISK) if path is None else materialize(edges, path)


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())


def component_stars(edges: DataFrame) -> DataFrame:
    """One edge (a, b) from each linked node to the smallest node that it can reach; smallest nodes have none.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014) until nothing changes. Both link a
    node's neighbours to the smallest of them, which takes few rounds even for long chains and never gathers a node's
    neighbours in one place. Each round is written to the session's shared checkpoint folder."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = _stored(edges)
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _stored(small.unionByName(least.withColumnRenamed("m", "b")).distinct())
    return edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id reachable from each node: (id, label). nodes: (id); edges: (a, b)."""
    stars = component_stars(edges).withColumnRenamed("a", "id")
    return nodes.join(stars, "id", "left").select("id", F.coalesce("b", "id").alias("label"))
