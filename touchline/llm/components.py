"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type, in any order
    and with repeats; rows with a NULL end or equal ends link nothing. Returns
    ``node`` and ``root`` for every linked node that is not itself the smallest
    of its component, so an empty result means that nothing is linked.

    Alternating star contraction: every round points the larger neighbours of a
    node, then its smaller ones, at the smallest neighbour. Only minima and
    distinct rows are shuffled, never a whole neighbourhood, and the rounds grow
    with the logarithm of the longest chain. Each round is checkpointed.
    """
    a, b = F.col("a"), F.col("b")
    stars = cut_lineage(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    )
    before = None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == before or mark[0] == 0:
            return stars
        before = mark
        both = stars.union(stars.select("root", "node")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
        large = both.join(lowest, "node").where(F.col("near") > F.col("node")).select("near", "low").toDF("node", "root")
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where(F.col("root") != F.col("low")).select("root", "low")
        stars = cut_lineage(small.union(lowest).toDF("node", "root").distinct())
