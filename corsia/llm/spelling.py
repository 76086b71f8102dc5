"""Group spelling variants: words that differ by one character, found through Bloom filters.

Tasks generate the one-character edits of every word and probe them against filters of the whole
vocabulary.  Only edits that a filter knows are shuffled to the vocabulary itself, which removes the false
ones.  A fingerprint is a sum over the characters, so that of an edit takes one addition, and edits that no
filter knows never become strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corsia.llm.texts import stored

WORD = "[A-Za-zÀ-ÿ]"
#: The characters of words once A-Z is lower case.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
#: Filter bits per word; a word sets PROBES of them, all within one block of 64 bytes.
BITS_PER_WORD, PROBES = 20, 5
SEGMENT = 4096
#: Blocks that are broadcast at once, 32 MB.  A larger vocabulary is probed in several passes.
MOST_BLOCKS = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_EDITS_AT_ONCE = 20_000


def _mixed(numbers: np.ndarray) -> np.ndarray:
    for _ in range(2):
        numbers = (numbers ^ numbers >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ numbers >> np.uint64(32)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of equal length together: the length, their places in ``words``, and their code points as rows."""
    lengths = np.array(list(map(len, words)))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        joined = "".join(words[i] for i in places).encode("utf-32-le")
        yield int(length), places, np.frombuffer(joined, np.uint32).reshape(len(places), length).astype(np.uint64)


def _terms(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each character adds to its word's sum, and the factors of the positions."""
    factors = np.full(points.shape[1], _BASE, np.uint64)
    factors = np.multiply.accumulate(factors)
    return _mixed(points) * factors, factors


def _places(prints: np.ndarray, blocks: int, probe: int) -> np.ndarray:
    """The bit that each fingerprint sets as its ``probe`` in a filter of ``blocks`` blocks."""
    block = (prints >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    return ((block << np.uint64(9)) + (prints >> np.uint64(9 * probe) & np.uint64(511))).astype(np.int64)


def _filters(vocabulary: DataFrame, blocks: dict[int, int], share: int, shares: int) -> dict[int, np.ndarray]:
    """A filter for each word length, of the words whose fingerprint falls in ``share``; tasks fill their segments."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, points in _by_length(batch.column(0).to_pylist()):
                own = _mixed(_terms(points)[0].sum(axis=1, dtype=np.uint64))
                own = own[own % np.uint64(shares) == share]
                segment = _places(own, blocks[length], 0) // (512 * SEGMENT)
                yield pa.record_batch([pa.array(np.full(len(own), length, np.int32)), pa.array(segment.astype(np.int32)), pa.array(own.view(np.int64))],
                                      names=["length", "segment", "print"])

    def fill(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, segment = (k.as_py() for k in key)
        bits = np.zeros(512 * SEGMENT, bool)
        for part in parts:
            for probe in range(PROBES):
                places = _places(part.column("print").to_numpy().view(np.uint64), blocks[length], probe)
                bits[places - segment * len(bits)] = True
        yield pa.record_batch([[length], [segment], [np.packbits(bits[:512 * (blocks[length] - segment * SEGMENT)]).tobytes()]],
                              schema=pa.schema([("length", pa.int32()), ("segment", pa.int32()), ("bits", pa.binary())]))

    filled = (vocabulary.select("word").mapInArrow(prints, "length int, segment int, print long")
              .groupBy("length", "segment").applyInArrow(fill, "length int, segment int, bits binary"))
    filters = {length: np.zeros(64 * n, np.uint8) for length, n in blocks.items()}
    for row in filled.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        filters[row["length"]][row["segment"] * SEGMENT * 64:][:len(part)] = part
    return filters


def known_edits(words: list[str], known) -> Iterator[tuple[int, str]]:
    """Edits of ``words`` for which ``known(length, sums)`` holds, with the place of their word.

    A pair of words is met once: the longer one drops a character (of equal neighbours the first), or the
    smaller one puts a larger character in a place.
    """
    for length, places, points in _by_length(words):
        terms, factors = _terms(points)
        before = np.cumsum(terms, axis=1, dtype=np.uint64)
        total = before[:, -1]
        shorter = before - terms + (total[:, None] - before) * np.uint64(pow(_BASE, -1, 1 << 64))
        first = np.ones(points.shape, bool)
        first[:, 1:] = points[:, 1:] != points[:, :-1]
        for i, at in zip(*(p.tolist() for p in np.nonzero(known(length - 1, shorter) & first))):
            word = words[places[i]]
            yield int(places[i]), word[:at] + word[at + 1:]
        without, old = (total[:, None] - terms).ravel(), points.ravel()
        letters = _mixed(LETTERS)
        for start in range(0, len(old), _EDITS_AT_ONCE):
            some = slice(start, start + _EDITS_AT_ONCE)
            factor = factors[np.arange(start, min(start + _EDITS_AT_ONCE, len(old))) % length]
            found = known(length, without[some, None] + letters * factor[:, None]) & (LETTERS > old[some, None])
            for k, letter in zip(*(p.tolist() for p in np.nonzero(found))):
                i, at = divmod(start + k, length)
                word = words[places[i]]
                yield int(places[i]), word[:at] + chr(int(LETTERS[letter])) + word[at + 1:]


def _near_pairs(vocabulary: DataFrame, most_blocks: int) -> DataFrame:
    """word, n, edit, edit_n for every two words one edit apart, each pair once."""
    spark = vocabulary.sparkSession
    counts = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    shares = max(1, ceil(sum(counts.values()) * BITS_PER_WORD / 512 / most_blocks))
    blocks = {length: ceil(n * BITS_PER_WORD / 512 / shares) for length, n in counts.items()}
    found = []
    for share in range(shares):
        filters = spark.sparkContext.broadcast(_filters(vocabulary, blocks, share, shares))

        def run(batches: Iterator[pa.RecordBatch], filters=filters, share=share) -> Iterator[pa.RecordBatch]:
            def known(length: int, sums: np.ndarray) -> np.ndarray:
                out = np.zeros(sums.shape, bool)
                if length in blocks:
                    prints = _mixed(sums)
                    at = np.flatnonzero(prints % np.uint64(shares) == share) if shares > 1 else np.arange(prints.size)
                    bits = filters.value[length]
                    for probe in range(PROBES):
                        # Most edits fail the first probes; only the others go on.
                        places = _places(prints.ravel()[at], blocks[length], probe)
                        at = at[(bits[places >> 3] << (places & 7).astype(np.uint8) & 128).astype(bool)]
                    out.ravel()[at] = True
                return out

            for batch in batches:
                edits = list(known_edits(batch.column(0).to_pylist(), known))
                chosen = batch.take(pa.array([i for i, _ in edits], pa.int64()))
                yield pa.record_batch([*chosen.columns, pa.array([e for _, e in edits], pa.string())], names=["word", "n", "edit"])

        found.append(vocabulary.select("word", "n").mapInArrow(run, "word string, n long, edit string"))
    return reduce(DataFrame.union, found).join(vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")


def count_words(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """word and n: runs of Latin letters in the whole texts, A-Z in lower case, that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{WORD}{{{least_length},}}"), F.lit(0))).alias("run"))
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    # Letters change case after the first count, when each spelling is there once.
    return (runs.groupBy("run").agg(F.count("*").alias("n")).groupBy(F.translate("run", upper, upper.lower()).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """word and root for the words that have a form; paths of up to ``steps`` forms are halved until they end."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    for _ in range(ceil(log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
    return roots


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5,
                      most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """word, n, n_near, form, form_n and root for every frequent word of ``docs``.

    Two words are near if one inserted, deleted or replaced character turns one into the other; ``n_near``
    counts them.  The most frequent near word (of equals the first in code-point order) is the word's ``form`` if it occurs
    at least ``ratio`` times (more than 1) as often as the word itself.  ``root`` is the last form reached from form
    to form, or the word itself.  Null and empty texts have no words; a repeated row counts again; only the text is read.
    """
    if ratio <= 1 or least_length < 2:
        raise ValueError("ratio must exceed 1, and words need two characters at least")
    vocabulary = stored(count_words(docs, least_length, least_count), "vocabulary")
    most = vocabulary.agg(F.max("n")).first()[0] or least_count
    pair = F.explode(F.array(F.struct("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")),
                             F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    near = (_near_pairs(vocabulary, most_blocks).select(pair.alias("pair")).select("pair.*").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    chosen = -F.col("best.less") >= ratio * F.col("n")
    words = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.less")).alias("form_n")), "spelling_forms")
    roots = _roots(words.where("form is not null"), int(log(most / least_count, ratio)) + 1)
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
