"""Language identification by a small byte convolutional network, trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corsia.llm.texts import slices, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"


class Network(NamedTuple):
    """Filters of several widths over bytes, the largest answer of each, and a softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]  # per width: (width, 256, FILTERS), a weight for each byte at each place
    weights: np.ndarray  # (filters, languages)
    bias: np.ndarray


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def windows_of(text: bytes) -> np.ndarray:
    """The whole text in rows of WINDOW bytes; the last row is filled up with spaces."""
    rows = -(-len(text) // WINDOW)
    return np.frombuffer(text.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


def train(texts: list[bytes], languages: list[str], epochs: int = 4, batch: int = 64, rate: float = 0.01) -> Network:
    """Fit the network to texts with known languages, by Adam on the cross-entropy of windows.

    Only the place of a filter's largest answer gets a gradient, so a step touches few weights.
    """
    draw, names = np.random.default_rng(0), sorted(set(languages))
    parts = [windows_of(t) for t in texts]
    x = np.concatenate(parts)
    y = np.repeat([names.index(n) for n in languages], [len(p) for p in parts])
    share = np.bincount(y, minlength=len(names))
    importance = len(y) / (len(names) * share[y])
    values = [draw.normal(0, 0.3, (w, 256, FILTERS)) for w in WIDTHS] + [draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))), np.zeros(len(names))]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    unit, step = np.arange(FILTERS), 0
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(len(x)), -(-len(x) // batch)):
            seen, n = x[rows], len(rows)
            answers, places = [], []
            for w, f in zip(WIDTHS, values, strict=False):
                out = sum(f[k][seen[:, k:WINDOW - w + 1 + k]] for k in range(w))
                places.append(out.argmax(axis=1))
                answers.append(out.max(axis=1))
            pooled = np.tanh(np.concatenate(answers, axis=1))
            error = _softmax(pooled @ values[-2] + values[-1])
            error[np.arange(n), y[rows]] -= 1
            error *= importance[rows, None] / n
            back = error @ values[-2].T * (1 - pooled ** 2)
            slopes = []
            for i, w in enumerate(WIDTHS):
                slope = np.zeros_like(values[i])
                for k in range(w):
                    np.add.at(slope[k], (seen[np.arange(n)[:, None], places[i] + k], unit), back[:, i * FILTERS:(i + 1) * FILTERS])
                slopes.append(slope)
            step += 1
            for v, (m, s), slope in zip(values, moments, [*slopes, pooled.T @ error, error.sum(axis=0)], strict=True):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope ** 2 - s)
                v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return Network(names, [v.astype(np.float32) for v in values[:-2]], values[-2].astype(np.float32), values[-1].astype(np.float32))


def predict(network: Network, pairs: list[tuple[np.ndarray, ...]], windows: np.ndarray) -> np.ndarray:
    """Language probabilities of each window.  ``pairs``: from ``pair_tables``."""
    answers = []
    two = windows[:, :-1].astype(np.int32) << 8 | windows[:, 1:]
    for w, (head, tail) in zip(WIDTHS, pairs, strict=True):
        places = WINDOW - w + 1
        out = head[two[:, :places]]
        if w == 3:
            out += tail[windows[:, 2:]]
        elif w == 4:
            out += tail[two[:, 2:]]
        answers.append(out.max(axis=1))
    return _softmax(np.tanh(np.concatenate(answers, axis=1)) @ network.weights + network.bias)


def pair_tables(network: Network) -> list[tuple[np.ndarray, ...]]:
    """Filter weights summed for all pairs of neighbouring bytes: one look-up instead of two."""
    both = lambda f, k: (f[k][:, None] + f[k + 1][None]).reshape(1 << 16, FILTERS)
    two, three, four = network.filters
    return [(both(two, 0), two[1]), (both(three, 0), three[2]), (both(four, 0), both(four, 2))]


def training_texts(docs: DataFrame, per_language: int, piece: int = 1024) -> tuple[list[bytes], list[str]]:
    """A bounded sample to learn from: a piece of ``per_language`` documents of each language.

    The documents with the smallest hashes are taken, and a hashed place in each.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang is not null and text is not null").select("doc_id", "lang")
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language).select("doc_id"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - piece, F.lit(1))) + 1
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", F.substr("text", place.cast("int"), F.lit(piece)).alias("text"))
    rows = sorted((r for r in rows.collect() if r["text"].strip()), key=lambda r: r["doc_id"])
    return [r["text"].encode() for r in rows], [r["lang"] for r in rows]


def identify_languages(docs: DataFrame, known: DataFrame, per_language: int = 500) -> DataFrame:
    """doc_id, lang_pred and score for every document of ``docs``, learned from ``known``.

    ``known`` has doc_id, text and lang; at most ``per_language`` documents of each language are
    used, and only their text.  A text is cut into fixed windows, all of it; the language with the
    highest mean probability wins and that mean is the score.  A text that is null or has no letter
    is ``und`` with score 0, and so is every text if nothing is known.
    """
    texts, languages = training_texts(known, per_language)
    network = train(texts, languages) if texts else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pair_tables(network) if network else []
        for batch in slices(batches, "text", 1_000_000):
            found = []
            for text in utf8(batch.column("text")):
                if not network or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
                    found.append((UNKNOWN, 0.0))
                    continue
                rows = windows_of(text)
                total = sum(predict(network, pairs, rows[k:k + 64]).sum(axis=0, dtype=np.float64) for k in range(0, len(rows), 64)) / len(rows)
                found.append((network.languages[int(total.argmax())], min(float(total.max()), 1.0)))
            names, scores = zip(*found, strict=True)
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
