"""Remove long passages that occur more than once, with a suffix array over anchors of the text.

Every window of ``length`` bytes has an anchor: the place of its smallest hash of a short gram.
Equal windows have equal anchors, so a repeated passage is found among the places that
share a gram.  Their suffixes are sorted, the tree of common-prefix intervals is read off with a
stack, and members of an interval that also agree to the left are repeats as long as both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corsia.llm.texts import slices, small_batches, stored, utf8

GRAM = 64
#: Different surroundings that one suffix array holds; a larger group is first parted by longer shared text.
MOST_VARIANTS = 512
#: Into how many parts the windows around a place are dealt each time its group is too large.
_PARTS = 3
#: A key with over this part of all rows is joined by broadcast: there are fewer than a thousand such keys.
_BUSY = 0.001
_STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def anchors(text: bytes, length: int, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: their places, and the first and last window start that each one serves."""
    found, windows, span = [], len(text) - length + 1, length - GRAM + 1
    for start in range(0, max(windows, 0), _STEP):
        part = np.frombuffer(text, np.uint8, min(_STEP, windows - start) + length - 1, start)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * powers[0][:len(part)], out=sums[1:])
        grams = (sums[GRAM:] - sums[:-GRAM]) * powers[1][:len(part) - GRAM + 1]
        grams ^= grams >> np.uint64(29)
        order = (grams * np.uint64(_BASE) & ~np.uint64(0x1FFFFF)) | np.arange(len(grams), dtype=np.uint64)
        rows = -(-len(order) // span)
        table = np.full(rows * span, ~np.uint64(0))
        table[:len(order)] = order
        table = table.reshape(rows, span)
        ahead = np.minimum.accumulate(table, axis=1).ravel()
        behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(order) - span + 1
        low = np.minimum(behind[:count], ahead[span - 1:span - 1 + count])
        found.append((low & np.uint64(0x1FFFFF)).astype(np.int64) + start)
    if not found:
        return (np.zeros(0, np.int64),) * 3
    at = np.concatenate(found)
    first = np.concatenate(([0], np.nonzero(np.diff(at))[0] + 1))
    return at[first], first, np.concatenate((first[1:], [len(at)])) - 1


def _common(a: bytes, b: bytes) -> int:
    """How many leading bytes two texts share."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def repeat_spans(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Maximal repeats of at least ``length`` bytes around places with a common gram.

    ``before`` and ``after`` hold the text on both sides of each place.  Returns (place, bytes before
    it, bytes after it) for every occurrence of every maximal repeat, all occurrences included.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    backwards = [b[::-1] for b in before]
    heights = [_common(after[a], after[b]) for a, b in zip(order, order[1:])] + [0]
    spans, stack = [], []
    for i, height in enumerate(heights):
        start = i
        while stack and stack[-1][0] > height:
            right, start = stack.pop()
            members = sorted(order[start:i + 1], key=backwards.__getitem__)
            shared = [0, *(_common(backwards[a], backwards[b]) for a, b in zip(members, members[1:])), 0]
            for k, place in enumerate(members):
                left = max(shared[k], shared[k + 1])
                if left + right >= length:
                    spans.append((place, left, right))
        if height and (not stack or stack[-1][0] < height):
            stack.append((height, start))
    return spans


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold all rows of each key, from batches sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if len(keys) and held and keys[-1] != held[0].column(key)[0].as_py():
            cut = int(np.argmax(keys == keys[-1]))
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        elif len(keys):
            cut = int(np.argmax(keys == keys[-1])) if not held else 0
            if cut:
                yield pa.Table.from_batches([batch.slice(0, cut)])
            held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def narrowed(before: bytes, after: bytes, length: int, width: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Deal the windows around a place into parts of ``width`` starts: (key, before, after) of each.

    The key stands for the text that all windows of the part have in common, so places that share a
    window share the key of its part, and the longer the common text, the fewer places share it.
    """
    nearest, farthest = length - len(after), len(before)
    for low in range(nearest - nearest % width, farthest + 1, width):
        high = min(low + width - 1, length - GRAM)
        core = before[farthest - low:] + after[:length - high]
        yield (xxhash.xxh3_64_intdigest(core, low) - (1 << 63),
               before[farthest - min(high, farthest):], after[:length - max(low, nearest)])


def _joined(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Inner join with ``keys``, whose column n says how many rows each has; no task gets all rows of a busy key."""
    most = rows.count() * _BUSY
    busy = F.broadcast(keys.where(F.col("n") > most))
    others = rows.join(busy.select(*on), on, "left_anti")
    return rows.join(busy, on).unionByName(others.join(keys.where(F.col("n") <= most), on))


_PLACE = "doc_id long, mark long, at long"
_SPAN = "doc_id long, mark long, start long, stop long"


def _tree_spans(sides: DataFrame, length: int) -> DataFrame:
    """Repeats among the places of each gram; places with copies are known to be repeats and only compared with."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "gram"):
            grams, ids, marks, copies, at = (table.column(c).to_numpy() for c in ("gram", "doc_id", "mark", "copies", "at"))
            before, after = table.column("before").to_pylist(), table.column("after").to_pylist()
            edges = [0, *(np.nonzero(np.diff(grams))[0] + 1).tolist(), len(grams)]
            found = [(a + k, left, right) for a, b in zip(edges, edges[1:]) if b - a > 1
                     for k, left, right in repeat_spans(before[a:b], after[a:b], length) if copies[a + k] == 1]
            k, left, right = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.record_batch([ids[k], marks[k], at[k] - left, at[k] + right], names=["doc_id", "mark", "start", "stop"])

    return (sides.select("gram", "doc_id", "mark", "copies", "at", "before", "after").repartition("gram")
            .sortWithinPartitions("gram").mapInArrow(compare, _SPAN))


def _crowded_spans(crowded: DataFrame, length: int) -> Iterator[DataFrame]:
    """Repeats among places whose grams have too many different surroundings for one suffix array.

    Their windows are dealt into ever smaller parts until each group fits.  Equal parts are merged
    and counted first.  A part of one window is its own key, so the last groups have one member.
    """
    width = length - GRAM + 1
    while width > 1 and not crowded.isEmpty():
        width = -(-width // _PARTS)

        def deal(batches: Iterator[pa.RecordBatch], width: int = width) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "after", 1_000_000):
                rows = [(gram, doc_id, mark, at, b, a)
                        for doc_id, mark, at, before, after in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "mark", "at", "before", "after")), strict=True)
                        for gram, b, a in narrowed(before, after, length, width)]
                types = (*[pa.int64()] * 4, pa.binary(), pa.binary())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=["gram", "doc_id", "mark", "at", "before", "after"])

        parts = crowded.select("doc_id", "mark", "at", "before", "after").mapInArrow(deal, f"gram long, {_PLACE}, before binary, after binary")
        parts = stored(parts.withColumn("body", F.xxhash64("before", "after")), "repeat_parts")
        bodies = stored(parts.groupBy("gram", "body").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc_id", "mark", "at", "before", "after")).alias("one")), "repeat_part_bodies")
        spans = parts.select("gram", "body", "doc_id", "mark", (F.col("at") - F.octet_length("before")).alias("start"),
                             (F.col("at") + F.octet_length("after")).alias("stop"))
        yield _joined(spans, bodies.where("copies > 1").select("gram", "body", F.col("copies").alias("n")), ["gram", "body"])
        groups = stored(bodies.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "repeat_part_groups")
        sides = stored(_joined(bodies, groups, ["gram"]).select("gram", "copies", "n", "one.*"), "repeat_part_sides")
        yield _tree_spans(sides.where(F.col("n") <= MOST_VARIANTS), length)
        crowded = sides.where(F.col("n") > MOST_VARIANTS)


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, mark, start, stop of byte ranges that cover every ``length``-byte string found twice or more.

    Texts are UTF-8 bytes; matches never cross documents, and may overlap within one.  ``mark`` is a hash
    of the text, so different texts under one id keep their own ranges; a null id counts as 0.  Places with
    equal surroundings are counted, not compared: only one of them takes part in the comparison.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _powers(_BASE, _STEP + length), _powers(_INVERSE, _STEP + length)
        for batch in slices(batches, "text"):
            ids, grams, bodies, columns = [], [], [], [[], [], []]
            for doc_id, mark, text in zip(batch.column("doc_id").to_pylist(), batch.column("mark").to_pylist(), utf8(batch.column("text")), strict=True):
                if len(text) >= length:
                    at, first, last = anchors(text, length, powers)
                    for column, values in zip(columns, (at, first, last), strict=True):
                        column.append(values)
                    ids.append(np.tile(np.array([[doc_id], [mark]], np.int64), len(at)))
                    grams += [xxhash.xxh64_intdigest(text[a:a + GRAM]) for a in at.tolist()]
                    bodies += [xxhash.xxh3_64_intdigest(text[a:b + length]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            if ids:
                yield pa.record_batch([*np.concatenate(ids, axis=1), np.array(grams, np.uint64).view(np.int64), np.array(bodies, np.uint64).view(np.int64),
                                       *(np.concatenate(c) for c in columns)], names=["doc_id", "mark", "gram", "body", "at", "first", "last"])

    small_batches(docs.sparkSession)
    rows = marked(docs)
    places = stored(rows.mapInArrow(place, "doc_id long, mark long, gram long, body long, at long, first long, last long"), "repeat_places")
    often = places.groupBy("gram").agg(F.count("*").alias("n"), F.min("body").alias("low"), F.max("body").alias("high")).where("n > 1")
    often = stored(often.select("gram", "n", (F.col("low") == F.col("high")).alias("alike")), "repeat_grams")
    places = stored(_joined(places, often, ["gram"]).drop("n"), "repeat_candidates")
    varied = places.where("not alike")
    bodies = stored(varied.groupBy("gram", "body").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "mark", "at", "first", "last")).alias("one")), "repeat_bodies")
    copied = _joined(varied, bodies.where("copies > 1").select("gram", "body", F.col("copies").alias("n")), ["gram", "body"])
    span = ["doc_id", "mark", F.col("first").alias("start"), (F.col("last") + length).alias("stop")]
    same = places.where("alike").select(*span).union(copied.select(*span))

    groups = stored(bodies.groupBy("gram").agg(F.count("*").alias("n")), "repeat_groups")
    wanted = _joined(bodies, groups, ["gram"]).select("gram", "copies", "n", "one.*")
    wanted = wanted.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("gram", "copies", "n", "at", "first", "last")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            out = [(w["gram"], doc_id, mark, w["copies"], w["n"], w["at"], text[w["first"]:w["at"]], text[w["at"]:w["last"] + length])
                   for doc_id, mark, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("mark").to_pylist(),
                                                         utf8(batch.column("text")), batch.column("wanted").to_pylist(), strict=True)
                   for w in places]
            types = (*[pa.int64()] * 6, pa.binary(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                                  names=["gram", "doc_id", "mark", "copies", "n", "at", "before", "after"])

    sides = stored(rows.join(wanted, ["doc_id", "mark"]).mapInArrow(
        cut, "gram long, doc_id long, mark long, copies long, n long, at long, before binary, after binary"), "repeat_sides")
    found = same.union(_tree_spans(sides.where(F.col("n") <= MOST_VARIANTS), length))
    for spans in _crowded_spans(sides.where(F.col("n") > MOST_VARIANTS), length):
        found = found.unionByName(spans.select("doc_id", "mark", "start", "stop"))
    return found


def marked(docs: DataFrame) -> DataFrame:
    """doc_id (0 if null), a hash of the text as mark, and text."""
    return docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), "text")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every repeated passage of at least ``length`` bytes out of all documents that have it.

    Returns doc_id, n_bytes, removed (array of start, stop: the maximal removed runs) and kept, the
    remaining bytes.  A null text is empty; a text shorter than ``length`` stays whole.  Every row counts:
    a repeated row, also one under the same id or without an id, is a copy and loses what it shares.
    """
    spans = repeated_passages(docs, length).groupBy("doc_id", "mark").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    spans = spans.withColumnsRenamed({"doc_id": "known_id"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            runs, kept, sizes = [], [], []
            for text, found in zip(utf8(batch.column("text")), batch.column("spans").to_pylist(), strict=True):
                own: list[dict] = []
                for start, stop in sorted((s["start"], s["stop"]) for s in found or ()):
                    if own and start <= own[-1]["stop"]:
                        own[-1]["stop"] = max(stop, own[-1]["stop"])
                    else:
                        own.append({"start": start, "stop": stop})
                edges = [0, *(x for r in own for x in r.values()), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                runs.append(own)
                sizes.append(len(text))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary())],
                                  names=["doc_id", "n_bytes", "removed", "kept"])

    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).cast("long").alias("known_id"), F.xxhash64("text").alias("mark"))
    return rows.join(spans, ["known_id", "mark"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary")
