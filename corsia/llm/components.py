"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corsia.llm.texts import stored


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Per node 0..size-1, the smallest node of its component; for the links one task holds."""
    root = np.arange(size)
    while (apart := root[left] != root[right]).any():
        left, right = left[apart], right[apart]
        a, b = root[left], root[right]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (src, dst: long) with the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest one, then hands its smaller neighbours and itself to the smallest.  The
    links become stars around the smallest node.  Each step is a grouped minimum and a
    join, so a node with very many links is never gathered in one place.  Returns node,
    component; nodes without links to others are absent, an empty table gives an empty one.
    """
    links = (links.where("src <> dst")
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        handed = (both.where("dst > src").join(low, "src")
                  .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        low = handed.groupBy("src").agg(F.min("dst").alias("low"))
        links = stored(handed.join(low, "src")
                       .select(F.when(F.col("dst") == F.col("low"), F.col("src")).otherwise(F.col("dst")).alias("src"),
                               F.col("low").alias("dst"))
                       .distinct(), "component_links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            smallest = links.select("dst", "dst").distinct()
            return links.union(smallest).toDF("node", "component")
        state = now
