"""PageRank over a weighted directed graph, as repeated DataFrame joins.

Each step spreads every node's rank over its out-edges in proportion to
their weights; rank held by nodes without out-edges is spread evenly, as is
the teleport share. Ranks stay a distributed table; the only values the
driver sees per step are two sums. The rank table is checkpointed every few
steps to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 200,
    checkpoint_every: int = 5,
) -> DataFrame:
    """``nodes(id)``, ``edges(src, dst, weight)`` -> ``(id, rank)``, ranks summing to 1."""
    # Written first: both are used several times, and may be costly to work out.
    nodes, edges = nodes.checkpoint(), edges.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    norm = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("_w")).alias("_p"))
        .checkpoint()
    )
    ranks = nodes.select(F.col("id"), F.lit(1.0 / n).alias("rank"))
    cached: list[DataFrame] = []
    for step in range(1, max_iter + 1):
        spread = (
            norm.join(ranks.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("_p")).alias("_in"))
        )
        moved = ranks.join(spread, "id", "left").select(
            "id", "rank", (damping * F.coalesce("_in", F.lit(0.0))).alias("_r")
        ).cache()
        cached.append(moved)
        kept = moved.agg(F.sum("_r")).first()[0] or 0.0
        new = moved.select(
            "id", (F.col("_r") + (1.0 - kept) / n).alias("rank"), F.col("rank").alias("_old")
        )
        if step % checkpoint_every and step != max_iter:
            ranks = new.select("id", "rank")
            continue
        new = new.checkpoint()
        for df in cached:
            df.unpersist()
        cached = []
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = new.select("id", "rank")
        if delta is not None and delta < tol:
            break
    for df in cached:
        df.unpersist()
    return ranks
