"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.llm.common import scratch


def _closest(links: DataFrame) -> DataFrame:
    """The smallest end met by each ``u``, ``u`` itself included."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def linked_groups(links: DataFrame, a: str, b: str, max_rounds: int = 100) -> DataFrame:
    """Return ``node, component`` for every node of the links ``a - b``.

    ``component`` is the smallest node reachable.  Repeated links, loops and
    either direction are allowed; links with a null end are ignored.  Every
    round joins nodes to the smallest neighbour seen, so the number of rounds
    grows with the logarithm of the longest chain.  Each step is written, which
    keeps the plan short and lets adaptive execution split the nodes that have
    very many links.
    """
    keep = scratch(links.sparkSession, "linked-groups")
    e = links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
    e = keep(e.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct(), "links")
    before = None
    for i in range(max_rounds):
        # Large star: larger neighbours move to the smallest neighbour.
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = keep(_closest(both), f"large-{i}")
        moved = both.where("v > u").join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        e = keep(moved.where("u != v").distinct(), f"moved-{i}")
        # Small star: smaller neighbours and the node itself do the same.
        m = keep(_closest(e), f"small-{i}")
        moved = e.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            m.select("u", F.col("m").alias("v")))
        e = keep(moved.where("u != v").distinct(), f"links-{i}")
        state = e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
