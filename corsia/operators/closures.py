"""What closing one road at a time does to all trips, without routing the whole graph again for each road.

The cheapest paths from one origin form a tree, so a closed road that they use cuts off the nodes behind its end, and
only these are routed again: from the nodes that keep their path, over roads into this part, and on within it.  A
case is named by its origin and the closed road's end; for a node behind it, by the end's place in the node's route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corsia.operators.routing import cheapest_paths, lowest_costs, node_lists


def closure_impact(edges: DataFrame, origins: DataFrame, least_s: float = 0.001) -> DataFrame:
    """``(src, dst, cut_off, slowed, extra_s)`` for every road of ``edges(src, dst, cost)``, closed alone.

    ``cut_off`` counts the trips from ``origins(node)`` that become impossible, ``slowed`` those that take over
    ``least_s`` longer, and ``extra_s`` adds up by how much.  Parallel edges are one road and close together.
    """
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    roads = edges.where("src is not null and dst is not null").groupBy("src", "dst").agg(F.min("cost").alias("cost")).checkpoint()
    paths = cheapest_paths(roads, origins)
    trips = node_lists(paths, paths.select("origin", "destination", "travel_s")).select(
        "origin", F.col("destination").alias("node"), F.col("travel_s").alias("before"), "route")
    start = origins.where("node is not null").distinct().select(
        F.col("node").alias("origin"), "node", F.lit(0.0).alias("before"), F.array("node").alias("route"))
    reached = trips.unionByName(start).repartition(n, "origin", "node").persist()

    # Every road as each origin sees it.  Two routes share their first nodes: a case up to there has both ends behind it.
    ends = reached.select("origin", F.col("node").alias("dst"), F.col("route").alias("_to"))
    seen = (reached.withColumnRenamed("node", "src").join(roads, "src").join(ends, ["origin", "dst"])
            .select("origin", "src", "dst", "cost", (F.col("before") + F.col("cost")).alias("via"), F.size("_to").alias("length"),
                    F.size(F.array_intersect("route", "_to")).alias("shared"), (F.get("_to", F.size("_to") - 2) == F.col("src")).alias("used"))
            .where("length > 1").persist())
    inside = seen.where("shared > 1").select("origin", F.col("src").alias("node"), F.col("dst").alias("_next"), "cost", "shared")
    inside = inside.withColumnRenamed("cost", "_cost").repartition(n, "origin", "node").persist()
    # From outside a node is entered over roads that its own route does not take.
    entries = (seen.where("not used and shared < length")
               .select("origin", F.col("dst").alias("node"), F.explode(F.sequence(F.col("shared") + 1, "length")).alias("place"), "via")
               .groupBy("origin", "node", "place").agg(F.min("via").alias("cost")))

    def within(frontier: DataFrame) -> DataFrame:
        return (frontier.join(inside, ["origin", "node"]).where("place <= shared")
                .select("origin", F.col("_next").alias("node"), "place", (F.col("cost") + F.col("_cost")).alias("cost")))

    after = lowest_costs(entries, within, ["origin", "node", "place"], ["origin", "node"], n).withColumnRenamed("cost", "after")
    behind = reached.where(F.size("route") > 1).select(
        "origin", "node", "before", "route", F.explode(F.sequence(F.lit(2), F.size("route"))).alias("place"))
    extra = F.col("after") - F.col("before")
    impact = (behind.select("origin", "node", "place", "before", F.get("route", F.col("place") - 2).alias("src"), F.get("route", F.col("place") - 1).alias("dst"))
              .join(after, ["origin", "node", "place"], "left").groupBy("src", "dst")
              .agg(F.count_if(F.col("after").isNull()).alias("cut_off"), F.count_if(extra > least_s).alias("slowed"),
                   F.sum(F.when(extra > least_s, extra)).alias("extra_s"))).checkpoint()
    for rows in (reached, seen, inside):
        rows.unpersist()
    return roads.select("src", "dst").join(impact, ["src", "dst"], "left").fillna(0, ["cut_off", "slowed", "extra_s"])
