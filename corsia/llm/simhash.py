"""Near-duplicate documents by SimHash fingerprints and a meet-in-the-middle ball search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corsia.llm.components import connected_components, local_roots
from corsia.llm.texts import slices, stored, utf8

SEED = 42
#: Variants that one task sorts at once.
TASK_VARIANTS = 1 << 22


def fingerprint(text: bytes, shingle: int) -> bytes:
    """64 bits, most significant first: 1 where over half the shingles' XXH64 values have a 1.

    Words are lower-cased (A-Z) and split at ASCII white space; repeated shingles count each
    time.  A text of fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), 8192):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[k:k + 8192], ends[k:k + 8192], strict=True)],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(starts)).tobytes()


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and the fingerprint of its whole text as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = b"".join(fingerprint(t, shingle) for t in utf8(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.frombuffer(prints, ">i8").astype("i8"))],
                                  names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def masks(width: int, most: int) -> list[int]:
    """All numbers of ``width`` bits with at most ``most`` ones."""
    return [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(width), n)]


def _linked(distance: int, lead: int):
    """The links among fingerprints that share a variant in one slice of the variants."""
    half, low = (distance + 1) // 2, 64 - lead

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        prints, nodes = group["bits"].to_numpy().view(np.uint64), group["node"].to_numpy()
        bucket, part, parts = (int(group[c].iloc[0]) for c in ("bucket", "part", "parts"))
        away = (prints >> np.uint64(low)) ^ np.uint64(bucket) if lead else np.zeros(len(prints), np.uint64)
        moved = prints ^ (away << np.uint64(low)) if lead else prints
        values, owners = [], []
        for spent in range(half + 1):
            own = np.nonzero(np.bitwise_count(away) == spent)[0]
            flips = np.array(masks(low, half - spent), dtype=np.uint64)
            for k in range(0, len(own), 1024):
                found = (moved[own[k:k + 1024], None] ^ flips).ravel()
                owner = np.repeat(own[k:k + 1024], len(flips))
                if parts > 1:
                    mine = (found * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts) == part
                    found, owner = found[mine], owner[mine]
                values.append(found)
                owners.append(owner.astype(np.int32))
        values, owners = np.concatenate(values), np.concatenate(owners)
        # With an odd distance two fingerprints that are both half of it away can be too far apart, but the closest is near all others.
        order = np.lexsort((np.bitwise_count(prints[owners] ^ values), values)) if distance % 2 else np.argsort(values)
        equal = np.diff(values[order]) == 0
        same = np.nonzero(equal)[0]
        first = np.maximum.accumulate(np.where(np.concatenate(([True], ~equal)), np.arange(len(order)), 0))[same] if distance % 2 else same
        a, b = owners[order[first]], owners[order[same + 1]]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        root = local_roots(len(nodes), a[near], b[near])
        child = np.nonzero(root != np.arange(len(root)))[0]
        return pd.DataFrame({"src": nodes[child], "dst": nodes[root[child]]})

    return run


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has distinct ``bits``, each with a ``node``.  Two fingerprints within the
    distance have a common variant within half of it, so each one emits all variants within
    half the distance and equal variants meet.  Variants are dealt out by their leading bits:
    a fingerprint travels once to each group of variants it can reach, and the task writes
    the variants down itself.  A group with very many fingerprints is split over tasks by a
    hash of the variant.  Colliding pairs are verified; a task returns a spanning forest of its
    links rather than all pairs.
    """
    half = (distance + 1) // 2
    lead = max(0, math.ceil(math.log2(max(1, prints.count() * len(masks(64, half))) / TASK_VARIANTS)))
    home = F.shiftrightunsigned("bits", 64 - lead) if lead else F.lit(0).cast("long")
    placed = prints.select("bits", "node", F.explode(F.lit(masks(lead, half)).cast("array<long>")).alias("flip"), home.alias("home"))
    placed = placed.select("bits", "node", F.col("home").bitwiseXOR(F.col("flip")).alias("bucket"),
                           F.bit_count("flip").alias("spent"))
    each = F.element_at(F.lit([len(masks(64 - lead, half - k)) for k in range(half + 1)]), F.col("spent") + 1)
    parts = placed.groupBy("bucket").agg(F.ceil(F.sum(each) / (2 * TASK_VARIANTS)).alias("parts"))
    placed = placed.join(parts, "bucket").select(
        "bits", "node", "bucket", "parts", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return placed.groupBy("bucket", "part").applyInPandas(_linked(distance, lead), "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns doc_id, bits (long) and component_id, the smallest doc_id reachable.  Texts that
    are null or have no word have fingerprint zero and are linked like any other.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint_nodes")
    groups = connected_components(fingerprint_links(nodes, distance))
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")
