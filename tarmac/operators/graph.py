"""Graph operators over an edge DataFrame with columns ``src`` and ``dst``.

They are written as iterative DataFrame jobs in the style of GraphFrames:
each round is a join of the current state with the edge list followed by an
aggregation, and the state is written
as a reliable checkpoint every few rounds so that plans stay short and a
lost executor never forces a recomputation from the raw input. The number of
rounds depends on the graph's shape (its diameter, or the convergence of
PageRank), never on the size of the input the edges came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sinks.files import checkpointed as _checkpoint


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    Each round a node takes the smallest label among itself and its
    neighbours, and then the label of that label's node. The second step
    lets labels skip ahead, so a long chain needs about the logarithm of its
    length in rounds. It ends when a round changes nothing. Returns ``node,
    component``.
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = _checkpoint(both.distinct())
    labels = _checkpoint(links.select(F.col("src").alias("node")).distinct().select("node", F.col("node").alias("component")))
    while True:
        offered = (
            links.join(labels, F.col("src") == F.col("node"))
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("component").alias("offer"))
        )
        nearer = _checkpoint(labels.join(offered, "node").select("node", F.least("component", "offer").alias("near"), "component"))
        ahead = nearer.select(F.col("node").alias("near"), F.col("near").alias("ahead"))
        updated = _checkpoint(nearer.join(ahead, "near").select("node", F.col("ahead").alias("new"), "component"))
        changed = updated.where("new < component").limit(1).count()
        labels = updated.select("node", F.col("new").alias("component"))
        if not changed:
            return labels


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 2000,
    rounds_per_check: int = 20,
) -> DataFrame:
    """PageRank with teleport ``1 - damping`` and dangling mass spread evenly.

    r(v) = (1 - d)/N + d * (sum over u->v of r(u)/outdeg(u) + D/N), where D
    is the rank held by nodes without outgoing edges; ranks sum to 1.

    Because dangling mass goes to the same uniform distribution as the
    teleport, r is proportional to the solution x of the linear system
    x = (1 - d)/N + d * P^T x, with P the transition matrix whose rows for
    dangling nodes are zero (a standard result on PageRank as a linear
    system). Iterating that system needs no global sum per round, so each
    round is one join with the legs and one aggregation; the
    result is normalised once at the end. Iteration stops when the largest
    relative change over ``rounds_per_check`` rounds is below ``tol``.
    Returns ``node, rank``.
    """
    links = _checkpoint(edges.select("src", "dst").distinct())
    outdeg = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("outdeg"))
    nodes = _nodes(links).join(outdeg, "node", "left").select(
        "node", F.coalesce("outdeg", F.lit(0)).cast("long").alias("outdeg")
    )
    nodes = _checkpoint(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    legs = links.select(F.col("src").alias("__src"), F.col("dst").alias("__dst"))
    x = _checkpoint(nodes.withColumn("x", F.lit(1.0 / n)))

    def step(state: DataFrame) -> DataFrame:
        # One pass over the previous state: every node keeps a zero-valued row
        # of its own (so nodes without incoming legs survive) and sends
        # x/outdeg along each outgoing leg.
        joined = state.join(legs, F.col("node") == F.col("__src"), "left")
        pieces = joined.select(
            F.explode(
                F.array(
                    F.struct(F.col("node").alias("node"), F.lit(0.0).alias("c"), F.col("outdeg").alias("outdeg")),
                    F.struct(
                        F.col("__dst").alias("node"),
                        F.when(F.col("outdeg") > 0, F.col("x") / F.col("outdeg")).alias("c"),
                        F.lit(None).cast("long").alias("outdeg"),
                    ),
                )
            ).alias("p")
        ).select("p.*")
        summed = pieces.where(F.col("node").isNotNull()).groupBy("node").agg(
            F.sum("c").alias("c"), F.max("outdeg").alias("outdeg")
        )
        return summed.select("node", "outdeg", (F.lit(base) + F.lit(damping) * F.col("c")).alias("x"))

    for _ in range(0, max_rounds, rounds_per_check):
        state = x
        for _ in range(rounds_per_check):
            state = step(state)
        state = _checkpoint(state)
        delta = (
            state.join(x.select("node", F.col("x").alias("__old")), "node")
            .agg(F.max(F.abs(F.col("x") - F.col("__old")) / F.col("x")).alias("delta"))
            .first()["delta"]
        )
        x = state
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes after {max_rounds} rounds")
    total = x.agg(F.sum("x").alias("s")).first()["s"]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def paths_up_to(edges: DataFrame, max_hops: int, sources: DataFrame | None = None) -> DataFrame:
    """Pairs (src, dst) joined by a directed path, with the fewest hops (1..max_hops).

    Breadth-first, level by level: each level extends only the pairs first
    reached at the previous level, and pairs already reached are dropped, so
    the state never exceeds one row per reachable pair. ``sources`` (a
    ``src`` column) restricts the starting nodes.
    """
    links = _checkpoint(edges.select("src", "dst").distinct())
    start = links if sources is None else links.join(sources.select("src").distinct(), "src", "left_semi")
    frontier = _checkpoint(start.select("src", "dst", F.lit(1).alias("hops")))
    reached = frontier
    for hop in range(2, max_hops + 1):
        step = (
            frontier.select("src", F.col("dst").alias("mid"))
            .join(links.select(F.col("src").alias("mid"), "dst"), "mid")
            .select("src", "dst")
            .distinct()
            .join(reached.select("src", "dst"), ["src", "dst"], "left_anti")
            .select("src", "dst", F.lit(hop).alias("hops"))
        )
        frontier = _checkpoint(step)
        reached = _checkpoint(reached.unionByName(frontier))
    return reached
