"""PageRank over a weighted directed graph held as DataFrames.

Edges are aggregated first, so the graph is bounded by distinct (source,
target) pairs.  The rank vector has one row per node; its size is checked and
it is broadcast into each iteration.  Every few iterations the ranks are
checkpointed into the shared folder, which cuts the lineage and gives the
convergence test one small action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.config import ensure_checkpoint_dir
from ridelake.operators.bounded import bounded_rows


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    check_every: int = 10,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Ranks (node, rank, out_weight, in_weight) summing to one.

    ``r(v) = (1 - d)/N + d * (sum over u of r(u) * w(u, v) / W(u) + dangling / N)``
    where ``dangling`` is the rank held by nodes without out-edges.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    w = edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.sum(weight).alias("w"))
    out_w = w.groupBy("u").agg(F.sum("w").alias("out_w"))
    in_w = w.groupBy("v").agg(F.sum("w").alias("in_w"))
    nodes = w.select(F.col("u").alias("node")).union(w.select(F.col("v").alias("node"))).distinct()
    node_table = (
        nodes.join(out_w.withColumnRenamed("u", "node"), "node", "left")
        .join(in_w.withColumnRenamed("v", "node"), "node", "left")
        .select("node", F.coalesce("out_w", F.lit(0)).alias("out_w"), F.coalesce("in_w", F.lit(0)).alias("in_w"))
    )
    local_nodes = bounded_rows(node_table, max_broadcast_rows)
    small = local_nodes is not None
    if not small:
        # Past the bound the rank vector is joined by a shuffle each iteration.
        local_nodes = node_table.checkpoint(eager=True)
    n = local_nodes.count()
    if n == 0:
        return local_nodes.select("node", F.lit(0.0).alias("rank"), "out_w", "in_w")
    # A node without out-edges spreads its rank evenly over all nodes.  That
    # only adds the same amount to every start value, which scales all ranks
    # alike, so it is left out here and the ranks are scaled to one at the end.
    transitions = (
        w.join(out_w, "u").select("u", "v", (F.col("w") / F.col("out_w")).alias("p")).checkpoint(eager=True)
    )
    node_ids = local_nodes.select("node")
    state = local_nodes.select("node", F.lit(1.0 / n).alias("rank"))
    previous = None
    for i in range(1, max_iter + 1):
        r = state.select(F.col("node").alias("u"), "rank")
        r = F.broadcast(r) if small else r
        flow = transitions.join(r, "u").groupBy("v").agg(F.sum(F.col("p") * F.col("rank")).alias("flow"))
        state = node_ids.join(flow.withColumnRenamed("v", "node"), "node", "left").select(
            "node", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("flow", F.lit(0.0))).alias("rank")
        )
        if i % check_every == 0:
            state = state.checkpoint(eager=True)
            if previous is not None:
                delta = (
                    state.join(previous.select("node", F.col("rank").alias("old")), "node")
                    .agg(F.sum(F.abs(F.col("rank") - F.col("old"))))
                    .first()[0]
                )
                if delta is not None and delta < tol:
                    break
            previous = state
    else:
        raise RuntimeError(f"ranks still change after {max_iter} iterations; raise max_iter or tol")
    total = state.agg(F.sum("rank")).first()[0]
    return state.select("node", (F.col("rank") / total).alias("rank")).join(F.broadcast(local_nodes) if small else local_nodes, "node")
