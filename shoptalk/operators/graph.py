"""Graph algorithms on DataFrames of edges.

Every round is a join of an edge table with a per-node table followed by an
aggregation, so the work spreads over the cluster by node id; a node with
many edges is combined map-side by the aggregation.  Node tables are written to
the session's shared folder (``spark.checkpoint.dir``) and read back, so a lost
executor costs one round, not the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptalk.session import scratch_path


def _settle(df: DataFrame) -> DataFrame:
    """Write a round's node table and read it back, which cuts its lineage.

    The planner then sees the table's real size.  A checkpoint keeps the estimate of
    the plan behind it, and joins multiply estimates, so it would get twice as
    many digits every round.
    """
    path = scratch_path(df.sparkSession, "graph-round")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, self-loops and duplicates dropped."""
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: each node with the smallest node id of its component.

    Minimum-label propagation with pointer jumping: each round a node takes
    the smallest label among itself and its neighbours, then the label of its
    label.  Rounds stop when no label changes.

    Once a large component forms, most nodes share one label.  Labels are
    therefore looked up from a table of the distinct labels in use, so a common
    label is one row on one side of the join, and adaptive execution can split
    the other side.
    """
    links = _settle(undirected(edges))
    labels = _settle(
        links.groupBy(F.col("src").alias("node")).agg(F.least("node", F.min("dst")).alias("label"))
    )
    kind = labels.schema["label"].dataType
    while True:
        offers = links.join(labels, links.src == labels.node).select(
            F.col("dst").alias("node"), "label", F.lit(None).cast(kind).alias("own")
        )
        nearest = (
            labels.select("node", "label", F.col("label").alias("own"))
            .unionByName(offers)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("own").alias("own"))
        )
        tops = (
            nearest.select("label")
            .distinct()
            .join(nearest.select(F.col("node").alias("label"), F.col("label").alias("top")), "label")
        )
        labels = _settle(
            nearest.join(tops, "label", "left").select(
                "node", F.least("label", "top").alias("label"), "own"
            )
        )
        if labels.where("label != own").isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """``(node, score)``: weighted PageRank with scores summing to 1.

    ``edges`` holds ``(src, dst, weight)``.  A node without out-edges spreads
    its score evenly over all nodes.  Rounds stop when the total absolute
    change of the scores falls below ``tolerance``.
    """
    spark = edges.sparkSession
    weighted = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out_weight = weighted.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (
        weighted.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
        .persist()
    )
    nodes = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, score double")
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = _settle(
        nodes.join(has_out, "node", "left").select(
            "node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("score")
        )
    )
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    while True:
        received = (
            links.join(ranks.select(F.col("node").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        updated = _settle(
            ranks.join(received, "node", "left").select(
                "node",
                "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
                F.col("score").alias("previous"),
            )
        )
        stats = updated.agg(
            F.sum(F.abs(F.col("score") - F.col("previous"))).alias("change"),
            F.sum(F.when(~F.col("has_out"), F.col("score")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = updated.drop("previous")
        dangling = stats["dangling"] or 0.0
        if stats["change"] < tolerance:
            links.unpersist()
            return ranks.select("node", "score")


def tree_roots(parents: DataFrame) -> DataFrame:
    """``(node, root, depth)`` for every node of ``(node, parent)``; ``parent`` null at a root.

    Pointer jumping: each round a node's ancestor becomes its ancestor's
    ancestor and the hop counts add, so a chain of length ``d`` resolves in
    about ``log2(d)`` rounds.  Nodes on a cycle never reach a root and are
    left out.
    """
    state = _settle(
        parents.select(
            "node",
            F.coalesce("parent", "node").alias("anc"),
            F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"),
            F.col("parent").isNull().alias("done"),
        )
    )
    pending = None
    while True:
        step = state.alias("s").join(
            state.alias("a"), F.col("s.anc") == F.col("a.node"), "left"
        ).select(
            F.col("s.node").alias("node"),
            F.when(F.col("s.done"), F.col("s.anc")).otherwise(F.col("a.anc")).alias("anc"),
            F.when(F.col("s.done"), F.col("s.depth"))
            .otherwise(F.col("s.depth") + F.col("a.depth"))
            .alias("depth"),
            (F.col("s.done") | F.coalesce(F.col("a.done"), F.lit(False))).alias("done"),
        )
        updated = _settle(step)
        left = updated.where(~F.col("done")).count()
        state = updated
        # Stop when every node is resolved, or when a round resolves nothing:
        # the rest lie on or lead into a cycle.
        if left == 0 or left == pending:
            break
        pending = left
    return state.where(F.col("done")).select("node", F.col("anc").alias("root"), "depth")


def core_numbers(edges: DataFrame) -> DataFrame:
    """``(node, neighbours, core)`` of the graph taken as undirected.

    A node's core number is the largest ``k`` for which it belongs to a group whose members
    all have ``k`` neighbours inside the group.  It starts as the number of neighbours and falls, round
    by round, to the largest ``k`` for which ``k`` neighbours still have ``k`` or more,
    until nothing changes.  Neighbours are counted by their value first, none above
    the node's own, so a hub reaches a task as a few counts.
    """
    links = _settle(undirected(edges))
    cores = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("neighbours"))
    cores = _settle(cores.withColumn("core", F.col("neighbours")).withColumn("changed", F.lit(True)))
    falling = Window.partitionBy("node").orderBy(F.desc("core"))
    while not cores.where("changed").isEmpty():
        own = cores.select(F.col("node").alias("src"), F.col("core").alias("own"))
        others = cores.select(F.col("node").alias("dst"), "core")
        values = links.join(others, "dst").join(own, "src")
        counts = values.groupBy(F.col("src").alias("node"), F.least("core", "own").alias("core")).agg(
            F.count(F.lit(1)).alias("n")
        )
        held = counts.select("node", F.least("core", F.sum("n").over(falling)).alias("held"))
        held = held.groupBy("node").agg(F.max("held").alias("held"))
        cores = _settle(
            cores.join(held, "node").select(
                "node", "neighbours", F.col("held").alias("core"), (F.col("held") < F.col("core")).alias("changed")
            )
        )
    return cores.select("node", "neighbours", F.col("core").cast("int"))
