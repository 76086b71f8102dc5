"""Link near-duplicate vectors with a similarity join over the epsilon grid order."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corsia.llm.components import connected_components, local_roots
from corsia.llm.texts import stored

#: Principal dimensions of the grid, vectors in a stored block, and in a piece that is compared whole.
GRID_DIMS = 4
BLOCK = 1024
PIECE = 128


def usable(vector: Column) -> Column:
    """True for a vector whose components are all finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(column: pd.Series) -> np.ndarray:
    """Rows scaled to length one, in double precision; first by the largest component, so nothing overflows."""
    rows = np.stack(column.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """The leading principal axes of the unit vectors, one per column; tasks send back only sums."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = _units(batch["vector"])
                yield pd.DataFrame({"n": [len(rows)], "total": [rows.sum(axis=0)], "square": [(rows.T @ rows).ravel()]})

    sums = vectors.select("vector").mapInPandas(moments, "n long, total array<double>, square array<double>")
    size = vectors.select(F.size("vector").alias("n")).first()
    if size is None:
        return np.zeros((0, 0))
    added = (sums.select(F.posexplode(F.concat("total", "square", F.array(F.col("n").cast("double")))))
             .groupBy("pos").agg(F.sum("col").alias("col")).orderBy("pos").collect())
    added, d = np.array([r["col"] for r in added]), size[0]
    mean = added[:d] / added[-1]
    spread = added[d:-1].reshape(d, d) / added[-1] - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :dims]


def _pairs(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, width: float, least: float,
           i: int = 0, j: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` with a cosine of ``least`` or more, joining intervals of the grid order.

    ``x`` and ``y`` are their grid coordinates.  Intervals whose boxes lie further apart than ``width``
    hold no pair; others are halved until both are small, then compared.
    """
    gap = np.maximum(0, np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)))
    if (gap * gap).sum() > width * width * (1 + 1e-9):
        return
    if len(a) <= PIECE and len(b) <= PIECE:
        left, right = np.nonzero(a @ b.T >= least)
        yield left + i, right + j
    elif len(a) >= len(b):
        half = len(a) // 2
        yield from _pairs(a[:half], b, x[:half], y, width, least, i, j)
        yield from _pairs(a[half:], b, x[half:], y, width, least, i + half, j)
    else:
        half = len(b) // 2
        yield from _pairs(a, b[:half], x, y[:half], width, least, i, j)
        yield from _pairs(a, b[half:], x, y[half:], width, least, i, j + half)


def linked_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    ``vectors`` has vec_id, embedding and label.  Returns vec_id, n_links (other vectors linked
    directly) and component_id (smallest vec_id reachable), for every row.  A vector without label,
    or that is null, zero or not finite, links with nothing.  A vector shorter than the longest is filled up with zeros.
    Repeated rows link with each other; rows of one id but different vectors all get the most links and the smallest component.

    Equal vectors are compared once.  Unit vectors are sorted by label and by the cells of a grid
    over the leading principal axes, cells as wide as the largest distance of a link; runs of them
    form blocks, and only blocks whose boxes come that near are joined, by halving.  A task
    returns counts and a spanning forest, never all pairs.
    """
    width = math.sqrt(2 - 2 * least)
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    fit = F.col("label").isNotNull() & usable(F.col("vector"))
    kept = rows.where(fit).withColumn("vector", F.transform("vector", lambda x: x.cast("double")))
    missing = kept.agg(F.max(F.size("vector"))).scalar() - F.size("vector")
    kept = kept.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), missing)))
    classes = stored(kept.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector_classes")
    axes = principal_axes(classes, GRID_DIMS)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch["grid"] = list(_units(batch["vector"]) @ axes)
            else:
                batch["grid"] = []
            yield batch

    placed = classes.mapInPandas(place, "label " + classes.schema["label"].dataType.simpleString()
                                 + ", vector array<double>, node long, copies long, grid array<double>")
    cells = F.transform("grid", lambda x: F.floor(x / width))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.withColumn("cells", cells).repartitionByRange(tasks, "label", "cells", "node").sortWithinPartitions("label", "cells", "node")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, own in batch.groupby("label", sort=False):
                for k in range(0, len(own), BLOCK):
                    part = own.iloc[k:k + BLOCK]
                    grid = np.stack(part["grid"].to_numpy())
                    yield pd.DataFrame({"label": [label], "block": [int(part["node"].iloc[0])], "low": [grid.min(axis=0)], "high": [grid.max(axis=0)],
                                        "nodes": [part["node"].to_numpy()], "copies": [part["copies"].to_numpy()],
                                        "units": [_units(part["vector"]).ravel()], "grid": [grid.ravel()]})

    kind = "label " + classes.schema["label"].dataType.simpleString()
    blocks = stored(placed.drop("cells").mapInPandas(
        cut, kind + ", block long, low array<double>, high array<double>, nodes array<long>, copies array<long>, units array<double>, grid array<double>"), "vector_blocks")
    boxes = blocks.select("label", "block", "low", "high")
    other = boxes.select("label", F.col("block").alias("other"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    gaps = F.transform(F.arrays_zip("low", "high", "low2", "high2"), lambda b: F.greatest(F.lit(0.0), b["low"] - b["high2"], b["low2"] - b["high"]))
    near = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap) <= width * width * (1 + 1e-9)
    pairs = boxes.join(other, "label").where((F.col("block") <= F.col("other")) & near).select("block", "other")
    load = ["nodes", "copies", "units", "grid"]
    pairs = (pairs.join(blocks.select("block", *load), "block")
             .join(blocks.select(F.col("block").alias("other"), *(F.col(c).alias(f"{c}2") for c in load)), "other"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                n, m = len(row.nodes), len(row.nodes2)
                a, b = row.units.reshape(n, -1), row.units2.reshape(m, -1)
                found = list(_pairs(a, b, row.grid.reshape(n, -1), row.grid2.reshape(m, -1), width, least))
                left, right = (np.concatenate([np.zeros(0, np.int64), *(f[k] for f in found)]) for k in (0, 1))
                if row.block == row.other:
                    nodes, links = row.nodes, np.bincount(left, row.copies[right], n)
                    links = np.maximum(links, row.copies) - 1  # a vector and its copies always match
                else:
                    nodes = np.concatenate([row.nodes, row.nodes2])
                    links = np.concatenate([np.bincount(left, row.copies2[right], n), np.bincount(right, row.copies[left], m)])
                    right = right + n
                root = local_roots(len(nodes), left, right)
                yield pd.DataFrame({"node": nodes, "links": links.astype(np.int64), "root": nodes[root]})

    found = stored(pairs.mapInPandas(compare, "node long, links long, root long"), "vector_links")
    groups = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.join(counts, "node").join(groups, "node", "left").select(
        F.col("label").alias("label2"), F.col("vector").alias("vector2"), "links", F.coalesce("component", "node").alias("component"))
    known = (kept.join(named, (F.col("label") == F.col("label2")) & (F.col("vector") == F.col("vector2")))
             .groupBy("vec_id").agg(F.max("links").alias("links"), F.min("component").alias("component")))
    return rows.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
