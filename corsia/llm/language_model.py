"""Score texts by a weighted backoff automaton over every n-gram of its training texts."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corsia.llm.texts import utf8

#: Stands for the end of a text; no word holds white space.
END = b"\n"
#: How many occurrences the estimate after a shorter context is worth beside a context's own.  Of 2 to 500 it
#: gives training texts the highest probability when each word is left out of the counts that predict it.
PRIOR = 50.0
#: Bits of an n-gram's hash: ten billion different n-grams leave one in 30 million sharing its hash.
HASH_BITS = 58
#: Bytes of text whose n-grams one task looks up at once.
BLOCK_BYTES = 12_000_000


class Grams(NamedTuple):
    """The n-grams of some texts, one after the other, shortest n first."""

    keys: np.ndarray  # HASH_BITS of a hash, then 1 for single words, then 0
    ends: list[np.ndarray]  # for each n, the positions of the last words of its n-grams
    starts: np.ndarray  # position of each text's first word
    sizes: np.ndarray  # words of each text


def tokens_of(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space, then the end."""
    return [*text.lower().split(), END]


def grams_of(texts: list[bytes], order: int) -> Grams:
    """All n-grams of up to ``order`` words that lie within one text."""
    hashed = []
    for text in texts:
        words = tokens_of(text)
        hashed.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    sizes = np.array([len(h) for h in hashed], np.int64)
    words, starts = np.concatenate(hashed), np.cumsum(sizes) - sizes
    place = np.arange(len(words)) - np.repeat(starts, sizes)
    spare = np.uint64(64 - HASH_BITS)
    last, keys, ends = words, [words >> spare << np.uint64(2) | np.uint64(2)], [np.arange(len(words))]
    for n in range(2, order + 1):
        longer = np.zeros_like(words)
        longer[1:] = last[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
        longer = (longer ^ longer >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        last = longer ^ longer >> np.uint64(32)
        ends.append(np.flatnonzero(place >= n - 1))
        keys.append(last[ends[-1]] >> spare << np.uint64(2))
    return Grams(np.concatenate(keys), ends, starts, sizes)


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))


def packed(values: np.ndarray) -> bytes:
    """Unsigned longs, compressed with their bytes of equal weight side by side."""
    return pa.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8").ravel()


def _asked(order: int, shards: int):
    """Each different n-gram of a block, with its count in the block's training texts, dealt out by hash."""
    bounds = np.array([(s << HASH_BITS + 1) // shards for s in range(shards + 1)], np.uint64)

    def run(block: pa.Table) -> pa.Table:
        grams = grams_of(utf8(block["text"].combine_chunks()), order)
        learned = np.repeat(block["learned"].to_numpy().astype(np.uint64), grams.sizes)
        keys = np.sort(grams.keys | np.concatenate([learned[e] for e in grams.ends]))
        own = keys >> np.uint64(1)
        first = runs(own)
        own, counts = own[first], np.add.reduceat(keys & np.uint64(1), first)
        cuts = np.searchsorted(own, bounds).tolist()
        spans = list(zip(cuts[:-1], cuts[1:], strict=True))
        return pa.table({
            "block": pa.array([block["block"][0].as_py()] * shards, pa.int64()), "shard": pa.array(range(shards), pa.int64()),
            "size": pa.array([b - a for a, b in spans], pa.int64()),
            "grams": pa.array([packed(np.diff(own[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            "counts": pa.array([packed(counts[a:b]) for a, b in spans], pa.binary())})

    return run


def _answered(shard: pa.Table) -> pa.Table:
    """The counts over all blocks of the n-grams that each block asked for, and the shard's words and kinds of word."""
    sizes = shard["size"].to_pylist()
    grams = np.concatenate([np.cumsum(unpacked(g, n), dtype=np.uint64) for g, n in zip(shard["grams"].to_pylist(), sizes, strict=True)])
    counts = np.concatenate([unpacked(c, n) for c, n in zip(shard["counts"].to_pylist(), sizes, strict=True)])
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    first = runs(grams)
    totals = np.add.reduceat(counts[order], first) if len(first) else counts
    words = totals[grams[first] & np.uint64(1) == 1]
    counts[order] = np.repeat(totals, np.diff(first, append=len(grams)))
    cuts = np.cumsum(sizes)[:-1]
    return pa.table({
        "block": shard["block"], "shard": shard["shard"], "size": shard["size"],
        "counts": pa.array([packed(c) for c in np.split(counts, cuts)], pa.binary()),
        "tokens": pa.array([int(words.sum())] * len(sizes), pa.int64()), "kinds": pa.array([int((words > 0).sum())] * len(sizes), pa.int64())})


class Automaton(NamedTuple):
    """The part of the model that a block of texts can reach; n-grams are numbered from 1.

    A state is an n-gram seen in training that the last words match, and 0 stands for no words.  A state
    has an arc for each word seen after it; for other words its failure arc leads to the state without the
    first word.  State 0 has an arc for every word.
    """

    arcs: list[np.ndarray]  # by words of the state, then by position: the n-gram that the word there completes, 0 for none
    weight: np.ndarray  # log10 probability that an n-gram's arc adds
    target: np.ndarray  # the state an n-gram's arc leads to
    failure: np.ndarray  # log10 weight of a state's failure arc
    shorter: np.ndarray  # the state that the failure arc leads to


def automaton_of(grams: Grams, totals: np.ndarray, tokens: int, kinds: int) -> Automaton:
    """Build states and arcs from the training counts of the different n-grams, in the order of their keys."""
    order = np.argsort(grams.keys)
    numbers = np.empty(len(order), np.int32)
    numbers[order] = np.repeat(np.arange(1, len(totals) + 1, dtype=np.int32), np.diff(runs(grams.keys[order]), append=len(order)))
    del order
    counts = np.zeros(len(totals) + 1)
    counts[1:] = totals
    weight = np.zeros(len(counts))
    target, shorter = np.zeros(len(counts), np.int32), np.zeros(len(counts), np.int32)
    size, arcs = int(grams.sizes.sum()), []
    before = np.zeros(size, np.int32)
    for n, (ends, own) in enumerate(zip(grams.ends, np.split(numbers, np.cumsum([len(e) for e in grams.ends])[:-1]), strict=True)):
        seen = counts[own] > 0
        if n:
            context = counts[before[ends - 1]]
            chance[ends] = (counts[own] + PRIOR * chance[ends]) / (context + PRIOR)
        else:
            chance = (counts[own] + 1) / (tokens + kinds + 1)
        weight[own], shorter[own] = np.log10(chance[ends]), before[ends]
        target[own] = np.where(seen, own if n + 1 < len(grams.ends) else before[ends], 0)
        before = np.zeros(size, np.int32)
        before[ends] = own
        arcs.append(before if n == 0 else np.where(counts[before] > 0, before, 0).astype(np.int32))
    counts += PRIOR
    np.divide(PRIOR, counts, out=counts)
    return Automaton(arcs, weight, target, np.log10(counts, out=counts), shorter)


def walked(automaton: Automaton, starts: np.ndarray, sizes: np.ndarray) -> list[float]:
    """log10 probability of each text: one walk from left to right that carries the state."""
    arcs = [memoryview(a) for a in automaton.arcs]
    weight, target, failure, shorter = map(memoryview, automaton[1:])
    scores, most = [], len(arcs) - 1
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        state, words, score = 0, 0, 0.0
        for i in range(start, start + size):
            arc = arcs[words][i]
            while not arc:
                score += failure[state]
                state = shorter[state]
                words -= 1
                arc = arcs[words][i]
            score += weight[arc]
            state = target[arc]
            words = 0 if not state else words + 1 if words < most else most
        scores.append(score)
    return scores


def _scored(order: int):
    """The scores of a block's texts, from the counts of its n-grams."""
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams, answers = grams_of(utf8(block["text"].combine_chunks()), order), answers.sort_by("shard")
        totals = np.concatenate([unpacked(c, n) for c, n in zip(answers["counts"].to_pylist(), answers["size"].to_pylist(), strict=True)])
        tokens, kinds = (sum(answers[c].to_pylist()) for c in ("tokens", "kinds"))
        model = automaton_of(grams, totals, tokens, kinds)
        words = model.arcs[0]
        each = lambda values: np.add.reduceat(values, grams.starts)
        return pa.table({"doc_id": block["doc_id"], "n_tokens": grams.sizes, "n_known": each((totals[words - 1] > 0).astype(np.int64)),
                         "train_tokens": np.full(len(grams.sizes), tokens, np.int64), "base_score": each(model.weight[words]),
                         "score": pa.array(walked(model, grams.starts, grams.sizes), pa.float64())})

    return run


def score_texts(docs: DataFrame, learned: Column, order: int = 3, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every whole text.

    The model learns from the texts where ``learned`` is true.  ``score`` is its log10 probability of
    the text, ``base_score`` that of single words alone.  One word's probability is (count + 1) /
    (tokens + kinds + 1), so unseen words have their part.  After a context it is (count of the n-gram +
    PRIOR * probability after the context without its first word) / (count of the context + PRIOR); all
    probabilities after a context add up to one.  A null or empty text is only its end.  Repeated rows and
    rows of one id are scored, and learned from, each on its own.

    Every n-gram counts, however rare.  The table of n-grams is spread over tasks by hash.  Blocks of
    texts send it each different n-gram once with their own count, so a very common one costs a row's
    part per block, and get the counts over all texts back.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    rows = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    asked = rows.groupBy("block").applyInArrow(_asked(order, blocks), "block long, shard long, size long, grams binary, counts binary")
    answers = asked.groupBy("shard").applyInArrow(_answered, "block long, shard long, size long, counts binary, tokens long, kinds long")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scored(order), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
