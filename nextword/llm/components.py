"""Connected components of a link table, by repeated star contractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Up to so many links, a few MB, are contracted in one partition, which needs no shuffle.
FEW_LINKS = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``).

    The component is the smallest node reachable. Each round hangs every node
    on the smallest of its neighbours and is stored, also halfway, so the work is a few
    joins per round and the rounds grow with the logarithm of the longest
    chain. The smallest neighbours are aggregated before they are joined
    back, so a node with very many links is split over tasks. Of at most ``FEW_LINKS``
    links a round is two small tasks, not a dozen shuffles into nearly empty
    partitions. Links with a null end and links of a node to itself are left out.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.where("u <> v").distinct()
    before = None
    while True:
        edges = materialize(edges, "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        few = state[0] <= FEW_LINKS
        edges = edges.coalesce(1) if few else edges
        if state == before or not state[0]:
            break
        before = state
        stars = materialize(_large_star(edges), "large-stars")
        edges = _small_star(stars.coalesce(1) if few else stars).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _links(*ends: tuple[str, str]) -> Column:
    """A row ``u, v`` for each pair of columns."""
    return F.inline(F.array(*(F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in ends)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.select(_links(("u", "v"), ("v", "u")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    hung = edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u")
    return hung.select(F.col("w").alias("u"), F.col("m").alias("v")).where("u <> v")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").select(_links(("u", "m"), ("v", "m"))).where("u <> v")
