"""Least-cost routes from many origins at once, as rounds of joins over DataFrames.

Each round extends only the paths that improved in the previous round
(Bellman-Ford with a frontier) and keeps, per origin and node, the cheapest
``struct(cost, hops, prev)``.  The graph stays hash-partitioned by start node and
the state by (origin, node): both are cached as they were dealt, so a round shuffles
the frontier and its candidates only.  Every few rounds the state is checkpointed, which
cuts the lineage (a lost executor recomputes at most those rounds), and dealt again.  Costs must be positive; the loop ends when nothing improves.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cheapest_edges(edges: DataFrame) -> DataFrame:
    """One edge per (src, dst): the cheapest of parallel and repeated segments."""
    return (edges.groupBy("src", "dst").agg(F.min("cost").alias("cost"))
            .select("src", "dst", "cost", F.lit(1).alias("hops"), F.col("src").alias("last")))


def with_two_hop_shortcuts(graph: DataFrame) -> DataFrame:
    """The graph plus, per node pair, its cheapest two-segment path as one shortcut edge.

    Every shortcut is a real path with its true cost, segment count and last
    node before the destination, so least costs are unchanged while the
    rounds needed to reach them halve.  Roads meet a few others at each node, so
    the shortcuts are a small multiple of the edges.
    """
    a, b = graph.alias("a"), graph.alias("b")
    two = (a.join(b, F.col("a.dst") == F.col("b.src"))
           .where(F.col("a.src") != F.col("b.dst"))
           .select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst"),
                   (F.col("a.cost") + F.col("b.cost")).alias("cost"), F.lit(2).alias("hops"),
                   F.col("a.dst").alias("last"))
           .groupBy("src", "dst").agg(F.min(F.struct("cost", "hops", "last")).alias("_p"))
           .select("src", "dst", "_p.cost", "_p.hops", "_p.last"))
    both = graph.unionByName(two)
    return (both.groupBy("src", "dst").agg(F.min(F.struct("cost", "hops", "last")).alias("_p"))
            .select("src", "dst", "_p.cost", "_p.hops", "_p.last"))


def lowest_costs(start: DataFrame, extend: Callable[[DataFrame], DataFrame], keys: list[str], dealt_by: list[str],
                 partitions: int, checkpoint_every: int = 4) -> DataFrame:
    """The row of least ``cost`` per ``keys`` that ``extend`` can reach from the rows of ``start``, checkpointed.

    ``extend`` turns the rows that improved in the last round into new ones with the same columns.  ``dealt_by`` are
    those of the keys that the rows are partitioned by.
    """
    others = [c for c in start.columns if c not in (*keys, "cost")]
    state = start.checkpoint().repartition(partitions, *dealt_by).persist()
    frontier, cached = state, [state]
    for step in count(1):
        # Both sides are dealt alike, so their union is grouped where it lies.  At equal cost the known row stays.
        found = extend(frontier).select(*start.columns).repartition(partitions, *dealt_by)
        both = state.withColumn("_improved", F.lit(False)).unionByName(found.withColumn("_improved", F.lit(True)))
        nxt = both.groupBy(*keys).agg(F.min(F.struct("cost", "_improved", *others)).alias("_b")).select(*keys, "_b.*")
        if step % checkpoint_every == 0:
            nxt = nxt.checkpoint().repartition(partitions, *dealt_by)
            for old in cached:
                old.unpersist()
            cached = []
        nxt = nxt.persist()
        cached.append(nxt)
        frontier, state = nxt.where("_improved").drop("_improved"), nxt.drop("_improved")
        if frontier.isEmpty():
            break
    state = state.checkpoint()
    for old in cached:
        old.unpersist()
    return state


def cheapest_paths(edges: DataFrame, origins: DataFrame, partitions: int | None = None,
                   checkpoint_every: int = 4, doublings: int = 1) -> DataFrame:
    """``(origin, destination, travel_s, hops, prev_node)`` for every node reachable from an origin.

    ``edges(src, dst, cost)`` with positive costs of any type that adds up and compares; ``origins(node)``.  Nodes may
    be of any type that compares.  The origin itself is not a destination.
    """
    spark = edges.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    graph = cheapest_edges(edges)
    for _ in range(doublings):
        graph = with_two_hop_shortcuts(graph.checkpoint())
    graph = graph.where("cost is not null").select(
        F.col("src").alias("_src"), F.col("dst").alias("_dst"), F.col("cost").alias("_ecost"),
        F.col("hops").alias("_ehops"), F.col("last").alias("_elast")).checkpoint().repartition(n, "_src").persist()
    start = origins.select(F.col("node").alias("origin"), F.col("node"),
                           F.lit(0).cast(edges.schema["cost"].dataType).alias("cost"), F.lit(0).alias("hops"),
                           F.lit(None).cast(edges.schema["src"].dataType).alias("prev")).distinct()

    def extend(frontier: DataFrame) -> DataFrame:
        return (frontier.join(graph, F.col("node") == F.col("_src"))
                .select("origin", F.col("_dst").alias("node"), (F.col("cost") + F.col("_ecost")).alias("cost"),
                        (F.col("hops") + F.col("_ehops")).alias("hops"), F.col("_elast").alias("prev")))

    state = lowest_costs(start, extend, ["origin", "node"], ["origin", "node"], n, checkpoint_every)
    graph.unpersist()
    return (state.where(F.col("node") != F.col("origin"))
            .select("origin", F.col("node").alias("destination"), F.col("cost").alias("travel_s"),
                    F.col("hops").cast("int").alias("hops"), F.col("prev").alias("prev_node")))


def node_lists(paths: DataFrame, pairs: DataFrame, steps: int = 8) -> DataFrame:
    """``pairs(origin, destination)``, with any other columns, and ``route``: the nodes of its cheapest path, both ends included.

    Follows ``prev_node`` of ``cheapest_paths`` back from each destination, ``steps`` nodes
    between checkpoints.  Every step is cheaper than the one before, so the walk ends.
    """
    n = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    back = paths.select("origin", F.col("destination").alias("_at"), "prev_node").repartition(n, "origin", "_at").persist()
    walk = pairs.select("*", F.col("destination").alias("_at"), F.array("destination").alias("route"))
    while True:
        for _ in range(steps):
            walk = walk.join(back, ["origin", "_at"], "left").select(
                *pairs.columns, F.coalesce("prev_node", "_at").alias("_at"),
                F.when(F.col("prev_node").isNull(), F.col("route"))
                .otherwise(F.concat(F.array("prev_node"), F.col("route"))).alias("route"))
        walk = walk.checkpoint()
        if walk.where(F.col("_at") != F.col("origin")).isEmpty():
            back.unpersist()
            return walk.drop("_at")
