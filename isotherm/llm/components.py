"""Connected components of a distributed graph, by alternating star operations.

Each step hangs nodes onto smaller neighbours until every component is a star
around its smallest node. The number of steps grows with the logarithm of the
graph's size. A large graph is spread over all executors at every step; a graph of
few links would only scatter them over many nearly empty files, and stays together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.session import cut_lineage

# Links of two 8-byte ids that one task goes through in a moment.
FEW_LINKS = 200_000


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct edges, written down, and a fingerprint that tells whether a step changed them."""
    kept = cut_lineage(edges.distinct())
    mark = tuple(kept.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
    return (kept.coalesce(1) if mark[0] <= FEW_LINKS else kept), mark


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link to another.

    Links may repeat, point either way or lead from a node to itself; NULL ends are ignored.
    """
    edges, mark = _stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    )
    while mark[0]:
        turned = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
        both = edges.select(F.inline(F.array(F.struct("node", "other"), turned)))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = cut_lineage(large.distinct())
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        hung = small.union(least.select("node", F.col("least").alias("other")))
        edges, new_mark = _stored(hung.coalesce(1) if mark[0] <= FEW_LINKS else hung)
        if new_mark == mark:
            break
        mark = new_mark
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).union(roots)
